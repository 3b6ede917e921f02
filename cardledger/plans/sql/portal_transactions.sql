-- Approved portal export rows in the canonical transaction shape.
SELECT (CASE WHEN regexp_extract(date_time, '^([0-9]{1,2}/[0-9]{1,2}/[0-9]{4})( |$)', 1) <> '' THEN try_strptime(regexp_extract(date_time, '^([0-9]{1,2}/[0-9]{1,2}/[0-9]{4})( |$)', 1), '%d/%m/%Y')::DATE END) AS date, brand, (CASE WHEN regexp_full_match(replace(replace(trim(regexp_replace(amount_text, '^\s*R\$\s*', '')), '.', ''), ',', '.'), '-?[0-9]+(\.[0-9]+)?') THEN replace(replace(trim(regexp_replace(amount_text, '^\s*R\$\s*', '')), '.', ''), ',', '.')::DECIMAL(18,2) END) AS amount,
  split_part(source_file, '_', 1) AS tax_id, split_part(source_file, '_', 2) AS name,
  CASE WHEN contains(method_text, 'Debito') THEN 'Débito' WHEN contains(method_text, 'Credito') THEN 'Crédito' ELSE 'Não se aplica' END AS method, (CASE WHEN instalments_text IS NULL OR trim(instalments_text) = '' THEN 0 ELSE (CASE WHEN regexp_full_match(trim(instalments_text), '-?[0-9]+(\.[0-9]*)?') THEN trunc(trim(instalments_text)::DECIMAL(20,4))::INTEGER END) END)::INTEGER AS instalments, sale_id AS txn_id
FROM portal_sales WHERE status = 'Aprovada'
