-- The second acquirer's report summed per merchant id, legal name and day.
SELECT merchant_tax_id, legal_name, (CASE WHEN regexp_extract(metric_date, '^([0-9]{1,2}/[0-9]{1,2}/[0-9]{4})( |$)', 1) <> '' THEN try_strptime(regexp_extract(metric_date, '^([0-9]{1,2}/[0-9]{1,2}/[0-9]{4})( |$)', 1), '%d/%m/%Y')::DATE END) AS date,
  sum((CASE WHEN regexp_full_match(replace(replace(trim(regexp_replace(amount_text, '^\s*R\$\s*', '')), '.', ''), ',', '.'), '-?[0-9]+(\.[0-9]+)?') THEN replace(replace(trim(regexp_replace(amount_text, '^\s*R\$\s*', '')), '.', ''), ',', '.')::DECIMAL(18,2) END))::DECIMAL(28,2) AS amount, count(*)::BIGINT AS rows
FROM acquirer_report GROUP BY ALL
