-- The second acquirer's merchant-by-day sheet with totals, active days and row numbers.
WITH daily AS (
  SELECT (CASE length((CASE WHEN length(nullif(regexp_replace(merchant_tax_id, '[^0-9]', '', 'g'), '')) <= 11 THEN lpad(nullif(regexp_replace(merchant_tax_id, '[^0-9]', '', 'g'), ''), 11, '0') WHEN length(nullif(regexp_replace(merchant_tax_id, '[^0-9]', '', 'g'), '')) <= 14 THEN lpad(nullif(regexp_replace(merchant_tax_id, '[^0-9]', '', 'g'), ''), 14, '0') ELSE nullif(regexp_replace(merchant_tax_id, '[^0-9]', '', 'g'), '') END)) WHEN 11 THEN substr((CASE WHEN length(nullif(regexp_replace(merchant_tax_id, '[^0-9]', '', 'g'), '')) <= 11 THEN lpad(nullif(regexp_replace(merchant_tax_id, '[^0-9]', '', 'g'), ''), 11, '0') WHEN length(nullif(regexp_replace(merchant_tax_id, '[^0-9]', '', 'g'), '')) <= 14 THEN lpad(nullif(regexp_replace(merchant_tax_id, '[^0-9]', '', 'g'), ''), 14, '0') ELSE nullif(regexp_replace(merchant_tax_id, '[^0-9]', '', 'g'), '') END),1,3)||'.'||substr((CASE WHEN length(nullif(regexp_replace(merchant_tax_id, '[^0-9]', '', 'g'), '')) <= 11 THEN lpad(nullif(regexp_replace(merchant_tax_id, '[^0-9]', '', 'g'), ''), 11, '0') WHEN length(nullif(regexp_replace(merchant_tax_id, '[^0-9]', '', 'g'), '')) <= 14 THEN lpad(nullif(regexp_replace(merchant_tax_id, '[^0-9]', '', 'g'), ''), 14, '0') ELSE nullif(regexp_replace(merchant_tax_id, '[^0-9]', '', 'g'), '') END),4,3)||'.'||substr((CASE WHEN length(nullif(regexp_replace(merchant_tax_id, '[^0-9]', '', 'g'), '')) <= 11 THEN lpad(nullif(regexp_replace(merchant_tax_id, '[^0-9]', '', 'g'), ''), 11, '0') WHEN length(nullif(regexp_replace(merchant_tax_id, '[^0-9]', '', 'g'), '')) <= 14 THEN lpad(nullif(regexp_replace(merchant_tax_id, '[^0-9]', '', 'g'), ''), 14, '0') ELSE nullif(regexp_replace(merchant_tax_id, '[^0-9]', '', 'g'), '') END),7,3)||'-'||substr((CASE WHEN length(nullif(regexp_replace(merchant_tax_id, '[^0-9]', '', 'g'), '')) <= 11 THEN lpad(nullif(regexp_replace(merchant_tax_id, '[^0-9]', '', 'g'), ''), 11, '0') WHEN length(nullif(regexp_replace(merchant_tax_id, '[^0-9]', '', 'g'), '')) <= 14 THEN lpad(nullif(regexp_replace(merchant_tax_id, '[^0-9]', '', 'g'), ''), 14, '0') ELSE nullif(regexp_replace(merchant_tax_id, '[^0-9]', '', 'g'), '') END),10,2) WHEN 14 THEN substr((CASE WHEN length(nullif(regexp_replace(merchant_tax_id, '[^0-9]', '', 'g'), '')) <= 11 THEN lpad(nullif(regexp_replace(merchant_tax_id, '[^0-9]', '', 'g'), ''), 11, '0') WHEN length(nullif(regexp_replace(merchant_tax_id, '[^0-9]', '', 'g'), '')) <= 14 THEN lpad(nullif(regexp_replace(merchant_tax_id, '[^0-9]', '', 'g'), ''), 14, '0') ELSE nullif(regexp_replace(merchant_tax_id, '[^0-9]', '', 'g'), '') END),1,2)||'.'||substr((CASE WHEN length(nullif(regexp_replace(merchant_tax_id, '[^0-9]', '', 'g'), '')) <= 11 THEN lpad(nullif(regexp_replace(merchant_tax_id, '[^0-9]', '', 'g'), ''), 11, '0') WHEN length(nullif(regexp_replace(merchant_tax_id, '[^0-9]', '', 'g'), '')) <= 14 THEN lpad(nullif(regexp_replace(merchant_tax_id, '[^0-9]', '', 'g'), ''), 14, '0') ELSE nullif(regexp_replace(merchant_tax_id, '[^0-9]', '', 'g'), '') END),3,3)||'.'||substr((CASE WHEN length(nullif(regexp_replace(merchant_tax_id, '[^0-9]', '', 'g'), '')) <= 11 THEN lpad(nullif(regexp_replace(merchant_tax_id, '[^0-9]', '', 'g'), ''), 11, '0') WHEN length(nullif(regexp_replace(merchant_tax_id, '[^0-9]', '', 'g'), '')) <= 14 THEN lpad(nullif(regexp_replace(merchant_tax_id, '[^0-9]', '', 'g'), ''), 14, '0') ELSE nullif(regexp_replace(merchant_tax_id, '[^0-9]', '', 'g'), '') END),6,3)||'/'||substr((CASE WHEN length(nullif(regexp_replace(merchant_tax_id, '[^0-9]', '', 'g'), '')) <= 11 THEN lpad(nullif(regexp_replace(merchant_tax_id, '[^0-9]', '', 'g'), ''), 11, '0') WHEN length(nullif(regexp_replace(merchant_tax_id, '[^0-9]', '', 'g'), '')) <= 14 THEN lpad(nullif(regexp_replace(merchant_tax_id, '[^0-9]', '', 'g'), ''), 14, '0') ELSE nullif(regexp_replace(merchant_tax_id, '[^0-9]', '', 'g'), '') END),9,4)||'-'||substr((CASE WHEN length(nullif(regexp_replace(merchant_tax_id, '[^0-9]', '', 'g'), '')) <= 11 THEN lpad(nullif(regexp_replace(merchant_tax_id, '[^0-9]', '', 'g'), ''), 11, '0') WHEN length(nullif(regexp_replace(merchant_tax_id, '[^0-9]', '', 'g'), '')) <= 14 THEN lpad(nullif(regexp_replace(merchant_tax_id, '[^0-9]', '', 'g'), ''), 14, '0') ELSE nullif(regexp_replace(merchant_tax_id, '[^0-9]', '', 'g'), '') END),13,2) ELSE (CASE WHEN length(nullif(regexp_replace(merchant_tax_id, '[^0-9]', '', 'g'), '')) <= 11 THEN lpad(nullif(regexp_replace(merchant_tax_id, '[^0-9]', '', 'g'), ''), 11, '0') WHEN length(nullif(regexp_replace(merchant_tax_id, '[^0-9]', '', 'g'), '')) <= 14 THEN lpad(nullif(regexp_replace(merchant_tax_id, '[^0-9]', '', 'g'), ''), 14, '0') ELSE nullif(regexp_replace(merchant_tax_id, '[^0-9]', '', 'g'), '') END) END) AS tax_id, (CASE WHEN regexp_extract(metric_date, '^([0-9]{1,2}/[0-9]{1,2}/[0-9]{4})( |$)', 1) <> '' THEN try_strptime(regexp_extract(metric_date, '^([0-9]{1,2}/[0-9]{1,2}/[0-9]{4})( |$)', 1), '%d/%m/%Y')::DATE END) AS date, (CASE WHEN regexp_full_match(replace(replace(trim(regexp_replace(amount_text, '^\s*R\$\s*', '')), '.', ''), ',', '.'), '-?[0-9]+(\.[0-9]+)?') THEN replace(replace(trim(regexp_replace(amount_text, '^\s*R\$\s*', '')), '.', ''), ',', '.')::DECIMAL(18,2) END) AS amount FROM acquirer_report),
names AS (
  SELECT tax_id, min(legal_name) AS legal_name, min(trade_name) AS trade_name
  FROM (SELECT (CASE length((CASE WHEN length(nullif(regexp_replace(merchant_tax_id, '[^0-9]', '', 'g'), '')) <= 11 THEN lpad(nullif(regexp_replace(merchant_tax_id, '[^0-9]', '', 'g'), ''), 11, '0') WHEN length(nullif(regexp_replace(merchant_tax_id, '[^0-9]', '', 'g'), '')) <= 14 THEN lpad(nullif(regexp_replace(merchant_tax_id, '[^0-9]', '', 'g'), ''), 14, '0') ELSE nullif(regexp_replace(merchant_tax_id, '[^0-9]', '', 'g'), '') END)) WHEN 11 THEN substr((CASE WHEN length(nullif(regexp_replace(merchant_tax_id, '[^0-9]', '', 'g'), '')) <= 11 THEN lpad(nullif(regexp_replace(merchant_tax_id, '[^0-9]', '', 'g'), ''), 11, '0') WHEN length(nullif(regexp_replace(merchant_tax_id, '[^0-9]', '', 'g'), '')) <= 14 THEN lpad(nullif(regexp_replace(merchant_tax_id, '[^0-9]', '', 'g'), ''), 14, '0') ELSE nullif(regexp_replace(merchant_tax_id, '[^0-9]', '', 'g'), '') END),1,3)||'.'||substr((CASE WHEN length(nullif(regexp_replace(merchant_tax_id, '[^0-9]', '', 'g'), '')) <= 11 THEN lpad(nullif(regexp_replace(merchant_tax_id, '[^0-9]', '', 'g'), ''), 11, '0') WHEN length(nullif(regexp_replace(merchant_tax_id, '[^0-9]', '', 'g'), '')) <= 14 THEN lpad(nullif(regexp_replace(merchant_tax_id, '[^0-9]', '', 'g'), ''), 14, '0') ELSE nullif(regexp_replace(merchant_tax_id, '[^0-9]', '', 'g'), '') END),4,3)||'.'||substr((CASE WHEN length(nullif(regexp_replace(merchant_tax_id, '[^0-9]', '', 'g'), '')) <= 11 THEN lpad(nullif(regexp_replace(merchant_tax_id, '[^0-9]', '', 'g'), ''), 11, '0') WHEN length(nullif(regexp_replace(merchant_tax_id, '[^0-9]', '', 'g'), '')) <= 14 THEN lpad(nullif(regexp_replace(merchant_tax_id, '[^0-9]', '', 'g'), ''), 14, '0') ELSE nullif(regexp_replace(merchant_tax_id, '[^0-9]', '', 'g'), '') END),7,3)||'-'||substr((CASE WHEN length(nullif(regexp_replace(merchant_tax_id, '[^0-9]', '', 'g'), '')) <= 11 THEN lpad(nullif(regexp_replace(merchant_tax_id, '[^0-9]', '', 'g'), ''), 11, '0') WHEN length(nullif(regexp_replace(merchant_tax_id, '[^0-9]', '', 'g'), '')) <= 14 THEN lpad(nullif(regexp_replace(merchant_tax_id, '[^0-9]', '', 'g'), ''), 14, '0') ELSE nullif(regexp_replace(merchant_tax_id, '[^0-9]', '', 'g'), '') END),10,2) WHEN 14 THEN substr((CASE WHEN length(nullif(regexp_replace(merchant_tax_id, '[^0-9]', '', 'g'), '')) <= 11 THEN lpad(nullif(regexp_replace(merchant_tax_id, '[^0-9]', '', 'g'), ''), 11, '0') WHEN length(nullif(regexp_replace(merchant_tax_id, '[^0-9]', '', 'g'), '')) <= 14 THEN lpad(nullif(regexp_replace(merchant_tax_id, '[^0-9]', '', 'g'), ''), 14, '0') ELSE nullif(regexp_replace(merchant_tax_id, '[^0-9]', '', 'g'), '') END),1,2)||'.'||substr((CASE WHEN length(nullif(regexp_replace(merchant_tax_id, '[^0-9]', '', 'g'), '')) <= 11 THEN lpad(nullif(regexp_replace(merchant_tax_id, '[^0-9]', '', 'g'), ''), 11, '0') WHEN length(nullif(regexp_replace(merchant_tax_id, '[^0-9]', '', 'g'), '')) <= 14 THEN lpad(nullif(regexp_replace(merchant_tax_id, '[^0-9]', '', 'g'), ''), 14, '0') ELSE nullif(regexp_replace(merchant_tax_id, '[^0-9]', '', 'g'), '') END),3,3)||'.'||substr((CASE WHEN length(nullif(regexp_replace(merchant_tax_id, '[^0-9]', '', 'g'), '')) <= 11 THEN lpad(nullif(regexp_replace(merchant_tax_id, '[^0-9]', '', 'g'), ''), 11, '0') WHEN length(nullif(regexp_replace(merchant_tax_id, '[^0-9]', '', 'g'), '')) <= 14 THEN lpad(nullif(regexp_replace(merchant_tax_id, '[^0-9]', '', 'g'), ''), 14, '0') ELSE nullif(regexp_replace(merchant_tax_id, '[^0-9]', '', 'g'), '') END),6,3)||'/'||substr((CASE WHEN length(nullif(regexp_replace(merchant_tax_id, '[^0-9]', '', 'g'), '')) <= 11 THEN lpad(nullif(regexp_replace(merchant_tax_id, '[^0-9]', '', 'g'), ''), 11, '0') WHEN length(nullif(regexp_replace(merchant_tax_id, '[^0-9]', '', 'g'), '')) <= 14 THEN lpad(nullif(regexp_replace(merchant_tax_id, '[^0-9]', '', 'g'), ''), 14, '0') ELSE nullif(regexp_replace(merchant_tax_id, '[^0-9]', '', 'g'), '') END),9,4)||'-'||substr((CASE WHEN length(nullif(regexp_replace(merchant_tax_id, '[^0-9]', '', 'g'), '')) <= 11 THEN lpad(nullif(regexp_replace(merchant_tax_id, '[^0-9]', '', 'g'), ''), 11, '0') WHEN length(nullif(regexp_replace(merchant_tax_id, '[^0-9]', '', 'g'), '')) <= 14 THEN lpad(nullif(regexp_replace(merchant_tax_id, '[^0-9]', '', 'g'), ''), 14, '0') ELSE nullif(regexp_replace(merchant_tax_id, '[^0-9]', '', 'g'), '') END),13,2) ELSE (CASE WHEN length(nullif(regexp_replace(merchant_tax_id, '[^0-9]', '', 'g'), '')) <= 11 THEN lpad(nullif(regexp_replace(merchant_tax_id, '[^0-9]', '', 'g'), ''), 11, '0') WHEN length(nullif(regexp_replace(merchant_tax_id, '[^0-9]', '', 'g'), '')) <= 14 THEN lpad(nullif(regexp_replace(merchant_tax_id, '[^0-9]', '', 'g'), ''), 14, '0') ELSE nullif(regexp_replace(merchant_tax_id, '[^0-9]', '', 'g'), '') END) END) AS tax_id, legal_name, trade_name FROM acquirer_report)
  WHERE tax_id IS NOT NULL GROUP BY tax_id),
numbered AS (SELECT tax_id, row_number() OVER (ORDER BY legal_name NULLS LAST, tax_id) AS row_no FROM names),
days AS (SELECT DISTINCT (CASE WHEN regexp_extract(metric_date, '^([0-9]{1,2}/[0-9]{1,2}/[0-9]{4})( |$)', 1) <> '' THEN try_strptime(regexp_extract(metric_date, '^([0-9]{1,2}/[0-9]{1,2}/[0-9]{4})( |$)', 1), '%d/%m/%Y')::DATE END) AS date FROM acquirer_report),
v AS (
  SELECT n.tax_id, d.date, coalesce((SELECT sum(x.amount) FROM daily x WHERE x.tax_id = n.tax_id AND x.date = d.date), 0)::DECIMAL(28,2) AS amount
  FROM names n, days d WHERE d.date IS NOT NULL)
SELECT v.tax_id, n.legal_name, n.trade_name, v.date, v.amount,
  sum(v.amount) OVER (PARTITION BY v.tax_id)::DECIMAL(28,2) AS total,
  (count(*) FILTER (WHERE v.amount > 0) OVER (PARTITION BY v.tax_id))::INTEGER AS active_days,
  r.row_no::INTEGER AS row_no
FROM v JOIN names n USING (tax_id) JOIN numbered r USING (tax_id)
