-- Stored volume sheet refreshed so each batch day replaces that day for all merchants.
WITH stored AS (
  SELECT (CASE length((CASE WHEN length(nullif(regexp_replace(tax_id, '[^0-9]', '', 'g'), '')) <= 11 THEN lpad(nullif(regexp_replace(tax_id, '[^0-9]', '', 'g'), ''), 11, '0') WHEN length(nullif(regexp_replace(tax_id, '[^0-9]', '', 'g'), '')) <= 14 THEN lpad(nullif(regexp_replace(tax_id, '[^0-9]', '', 'g'), ''), 14, '0') ELSE nullif(regexp_replace(tax_id, '[^0-9]', '', 'g'), '') END)) WHEN 11 THEN substr((CASE WHEN length(nullif(regexp_replace(tax_id, '[^0-9]', '', 'g'), '')) <= 11 THEN lpad(nullif(regexp_replace(tax_id, '[^0-9]', '', 'g'), ''), 11, '0') WHEN length(nullif(regexp_replace(tax_id, '[^0-9]', '', 'g'), '')) <= 14 THEN lpad(nullif(regexp_replace(tax_id, '[^0-9]', '', 'g'), ''), 14, '0') ELSE nullif(regexp_replace(tax_id, '[^0-9]', '', 'g'), '') END),1,3)||'.'||substr((CASE WHEN length(nullif(regexp_replace(tax_id, '[^0-9]', '', 'g'), '')) <= 11 THEN lpad(nullif(regexp_replace(tax_id, '[^0-9]', '', 'g'), ''), 11, '0') WHEN length(nullif(regexp_replace(tax_id, '[^0-9]', '', 'g'), '')) <= 14 THEN lpad(nullif(regexp_replace(tax_id, '[^0-9]', '', 'g'), ''), 14, '0') ELSE nullif(regexp_replace(tax_id, '[^0-9]', '', 'g'), '') END),4,3)||'.'||substr((CASE WHEN length(nullif(regexp_replace(tax_id, '[^0-9]', '', 'g'), '')) <= 11 THEN lpad(nullif(regexp_replace(tax_id, '[^0-9]', '', 'g'), ''), 11, '0') WHEN length(nullif(regexp_replace(tax_id, '[^0-9]', '', 'g'), '')) <= 14 THEN lpad(nullif(regexp_replace(tax_id, '[^0-9]', '', 'g'), ''), 14, '0') ELSE nullif(regexp_replace(tax_id, '[^0-9]', '', 'g'), '') END),7,3)||'-'||substr((CASE WHEN length(nullif(regexp_replace(tax_id, '[^0-9]', '', 'g'), '')) <= 11 THEN lpad(nullif(regexp_replace(tax_id, '[^0-9]', '', 'g'), ''), 11, '0') WHEN length(nullif(regexp_replace(tax_id, '[^0-9]', '', 'g'), '')) <= 14 THEN lpad(nullif(regexp_replace(tax_id, '[^0-9]', '', 'g'), ''), 14, '0') ELSE nullif(regexp_replace(tax_id, '[^0-9]', '', 'g'), '') END),10,2) WHEN 14 THEN substr((CASE WHEN length(nullif(regexp_replace(tax_id, '[^0-9]', '', 'g'), '')) <= 11 THEN lpad(nullif(regexp_replace(tax_id, '[^0-9]', '', 'g'), ''), 11, '0') WHEN length(nullif(regexp_replace(tax_id, '[^0-9]', '', 'g'), '')) <= 14 THEN lpad(nullif(regexp_replace(tax_id, '[^0-9]', '', 'g'), ''), 14, '0') ELSE nullif(regexp_replace(tax_id, '[^0-9]', '', 'g'), '') END),1,2)||'.'||substr((CASE WHEN length(nullif(regexp_replace(tax_id, '[^0-9]', '', 'g'), '')) <= 11 THEN lpad(nullif(regexp_replace(tax_id, '[^0-9]', '', 'g'), ''), 11, '0') WHEN length(nullif(regexp_replace(tax_id, '[^0-9]', '', 'g'), '')) <= 14 THEN lpad(nullif(regexp_replace(tax_id, '[^0-9]', '', 'g'), ''), 14, '0') ELSE nullif(regexp_replace(tax_id, '[^0-9]', '', 'g'), '') END),3,3)||'.'||substr((CASE WHEN length(nullif(regexp_replace(tax_id, '[^0-9]', '', 'g'), '')) <= 11 THEN lpad(nullif(regexp_replace(tax_id, '[^0-9]', '', 'g'), ''), 11, '0') WHEN length(nullif(regexp_replace(tax_id, '[^0-9]', '', 'g'), '')) <= 14 THEN lpad(nullif(regexp_replace(tax_id, '[^0-9]', '', 'g'), ''), 14, '0') ELSE nullif(regexp_replace(tax_id, '[^0-9]', '', 'g'), '') END),6,3)||'/'||substr((CASE WHEN length(nullif(regexp_replace(tax_id, '[^0-9]', '', 'g'), '')) <= 11 THEN lpad(nullif(regexp_replace(tax_id, '[^0-9]', '', 'g'), ''), 11, '0') WHEN length(nullif(regexp_replace(tax_id, '[^0-9]', '', 'g'), '')) <= 14 THEN lpad(nullif(regexp_replace(tax_id, '[^0-9]', '', 'g'), ''), 14, '0') ELSE nullif(regexp_replace(tax_id, '[^0-9]', '', 'g'), '') END),9,4)||'-'||substr((CASE WHEN length(nullif(regexp_replace(tax_id, '[^0-9]', '', 'g'), '')) <= 11 THEN lpad(nullif(regexp_replace(tax_id, '[^0-9]', '', 'g'), ''), 11, '0') WHEN length(nullif(regexp_replace(tax_id, '[^0-9]', '', 'g'), '')) <= 14 THEN lpad(nullif(regexp_replace(tax_id, '[^0-9]', '', 'g'), ''), 14, '0') ELSE nullif(regexp_replace(tax_id, '[^0-9]', '', 'g'), '') END),13,2) ELSE (CASE WHEN length(nullif(regexp_replace(tax_id, '[^0-9]', '', 'g'), '')) <= 11 THEN lpad(nullif(regexp_replace(tax_id, '[^0-9]', '', 'g'), ''), 11, '0') WHEN length(nullif(regexp_replace(tax_id, '[^0-9]', '', 'g'), '')) <= 14 THEN lpad(nullif(regexp_replace(tax_id, '[^0-9]', '', 'g'), ''), 14, '0') ELSE nullif(regexp_replace(tax_id, '[^0-9]', '', 'g'), '') END) END) AS tax_id, name, strptime(substr(day, 5), '%Y%m%d')::DATE AS date, amount::DECIMAL(18,2) AS amount
  FROM (FROM volume_history UNPIVOT INCLUDE NULLS (amount FOR day IN (COLUMNS('^day_'))))),
batch AS (
  SELECT * FROM (
    SELECT tax_id, date, sum(amount)::DECIMAL(18,2) AS amount, min(name) AS name
    FROM (SELECT (CASE length((CASE WHEN length(nullif(regexp_replace(tax_id, '[^0-9]', '', 'g'), '')) <= 11 THEN lpad(nullif(regexp_replace(tax_id, '[^0-9]', '', 'g'), ''), 11, '0') WHEN length(nullif(regexp_replace(tax_id, '[^0-9]', '', 'g'), '')) <= 14 THEN lpad(nullif(regexp_replace(tax_id, '[^0-9]', '', 'g'), ''), 14, '0') ELSE nullif(regexp_replace(tax_id, '[^0-9]', '', 'g'), '') END)) WHEN 11 THEN substr((CASE WHEN length(nullif(regexp_replace(tax_id, '[^0-9]', '', 'g'), '')) <= 11 THEN lpad(nullif(regexp_replace(tax_id, '[^0-9]', '', 'g'), ''), 11, '0') WHEN length(nullif(regexp_replace(tax_id, '[^0-9]', '', 'g'), '')) <= 14 THEN lpad(nullif(regexp_replace(tax_id, '[^0-9]', '', 'g'), ''), 14, '0') ELSE nullif(regexp_replace(tax_id, '[^0-9]', '', 'g'), '') END),1,3)||'.'||substr((CASE WHEN length(nullif(regexp_replace(tax_id, '[^0-9]', '', 'g'), '')) <= 11 THEN lpad(nullif(regexp_replace(tax_id, '[^0-9]', '', 'g'), ''), 11, '0') WHEN length(nullif(regexp_replace(tax_id, '[^0-9]', '', 'g'), '')) <= 14 THEN lpad(nullif(regexp_replace(tax_id, '[^0-9]', '', 'g'), ''), 14, '0') ELSE nullif(regexp_replace(tax_id, '[^0-9]', '', 'g'), '') END),4,3)||'.'||substr((CASE WHEN length(nullif(regexp_replace(tax_id, '[^0-9]', '', 'g'), '')) <= 11 THEN lpad(nullif(regexp_replace(tax_id, '[^0-9]', '', 'g'), ''), 11, '0') WHEN length(nullif(regexp_replace(tax_id, '[^0-9]', '', 'g'), '')) <= 14 THEN lpad(nullif(regexp_replace(tax_id, '[^0-9]', '', 'g'), ''), 14, '0') ELSE nullif(regexp_replace(tax_id, '[^0-9]', '', 'g'), '') END),7,3)||'-'||substr((CASE WHEN length(nullif(regexp_replace(tax_id, '[^0-9]', '', 'g'), '')) <= 11 THEN lpad(nullif(regexp_replace(tax_id, '[^0-9]', '', 'g'), ''), 11, '0') WHEN length(nullif(regexp_replace(tax_id, '[^0-9]', '', 'g'), '')) <= 14 THEN lpad(nullif(regexp_replace(tax_id, '[^0-9]', '', 'g'), ''), 14, '0') ELSE nullif(regexp_replace(tax_id, '[^0-9]', '', 'g'), '') END),10,2) WHEN 14 THEN substr((CASE WHEN length(nullif(regexp_replace(tax_id, '[^0-9]', '', 'g'), '')) <= 11 THEN lpad(nullif(regexp_replace(tax_id, '[^0-9]', '', 'g'), ''), 11, '0') WHEN length(nullif(regexp_replace(tax_id, '[^0-9]', '', 'g'), '')) <= 14 THEN lpad(nullif(regexp_replace(tax_id, '[^0-9]', '', 'g'), ''), 14, '0') ELSE nullif(regexp_replace(tax_id, '[^0-9]', '', 'g'), '') END),1,2)||'.'||substr((CASE WHEN length(nullif(regexp_replace(tax_id, '[^0-9]', '', 'g'), '')) <= 11 THEN lpad(nullif(regexp_replace(tax_id, '[^0-9]', '', 'g'), ''), 11, '0') WHEN length(nullif(regexp_replace(tax_id, '[^0-9]', '', 'g'), '')) <= 14 THEN lpad(nullif(regexp_replace(tax_id, '[^0-9]', '', 'g'), ''), 14, '0') ELSE nullif(regexp_replace(tax_id, '[^0-9]', '', 'g'), '') END),3,3)||'.'||substr((CASE WHEN length(nullif(regexp_replace(tax_id, '[^0-9]', '', 'g'), '')) <= 11 THEN lpad(nullif(regexp_replace(tax_id, '[^0-9]', '', 'g'), ''), 11, '0') WHEN length(nullif(regexp_replace(tax_id, '[^0-9]', '', 'g'), '')) <= 14 THEN lpad(nullif(regexp_replace(tax_id, '[^0-9]', '', 'g'), ''), 14, '0') ELSE nullif(regexp_replace(tax_id, '[^0-9]', '', 'g'), '') END),6,3)||'/'||substr((CASE WHEN length(nullif(regexp_replace(tax_id, '[^0-9]', '', 'g'), '')) <= 11 THEN lpad(nullif(regexp_replace(tax_id, '[^0-9]', '', 'g'), ''), 11, '0') WHEN length(nullif(regexp_replace(tax_id, '[^0-9]', '', 'g'), '')) <= 14 THEN lpad(nullif(regexp_replace(tax_id, '[^0-9]', '', 'g'), ''), 14, '0') ELSE nullif(regexp_replace(tax_id, '[^0-9]', '', 'g'), '') END),9,4)||'-'||substr((CASE WHEN length(nullif(regexp_replace(tax_id, '[^0-9]', '', 'g'), '')) <= 11 THEN lpad(nullif(regexp_replace(tax_id, '[^0-9]', '', 'g'), ''), 11, '0') WHEN length(nullif(regexp_replace(tax_id, '[^0-9]', '', 'g'), '')) <= 14 THEN lpad(nullif(regexp_replace(tax_id, '[^0-9]', '', 'g'), ''), 14, '0') ELSE nullif(regexp_replace(tax_id, '[^0-9]', '', 'g'), '') END),13,2) ELSE (CASE WHEN length(nullif(regexp_replace(tax_id, '[^0-9]', '', 'g'), '')) <= 11 THEN lpad(nullif(regexp_replace(tax_id, '[^0-9]', '', 'g'), ''), 11, '0') WHEN length(nullif(regexp_replace(tax_id, '[^0-9]', '', 'g'), '')) <= 14 THEN lpad(nullif(regexp_replace(tax_id, '[^0-9]', '', 'g'), ''), 14, '0') ELSE nullif(regexp_replace(tax_id, '[^0-9]', '', 'g'), '') END) END) AS tax_id, name, date, amount FROM (SELECT (CASE WHEN regexp_extract(date_time, '^([0-9]{1,2}/[0-9]{1,2}/[0-9]{4})( |$)', 1) <> '' THEN try_strptime(regexp_extract(date_time, '^([0-9]{1,2}/[0-9]{1,2}/[0-9]{4})( |$)', 1), '%d/%m/%Y')::DATE END) AS date, brand, (CASE WHEN regexp_full_match(replace(replace(trim(regexp_replace(amount_text, '^\s*R\$\s*', '')), '.', ''), ',', '.'), '-?[0-9]+(\.[0-9]+)?') THEN replace(replace(trim(regexp_replace(amount_text, '^\s*R\$\s*', '')), '.', ''), ',', '.')::DECIMAL(18,2) END) AS amount,
  split_part(source_file, '_', 1) AS tax_id, split_part(source_file, '_', 2) AS name,
  CASE WHEN contains(method_text, 'Debito') THEN 'Débito' WHEN contains(method_text, 'Credito') THEN 'Crédito' ELSE 'Não se aplica' END AS method, (CASE WHEN instalments_text IS NULL OR trim(instalments_text) = '' THEN 0 ELSE (CASE WHEN regexp_full_match(trim(instalments_text), '-?[0-9]+(\.[0-9]*)?') THEN trunc(trim(instalments_text)::DECIMAL(20,4))::INTEGER END) END)::INTEGER AS instalments, sale_id AS txn_id
FROM portal_sales WHERE status = 'Aprovada'))
    WHERE tax_id IS NOT NULL AND date IS NOT NULL GROUP BY tax_id, date)
  WHERE amount > 0 AND date <= DATE '2025-06-30'),
names AS (
  SELECT tax_id, coalesce(min(name) FILTER (WHERE p = 0), min(name) FILTER (WHERE p = 1)) AS name FROM (
    SELECT tax_id, 0 AS p, name FROM stored UNION ALL SELECT tax_id, 1, upper(name) FROM batch)
  WHERE tax_id IS NOT NULL GROUP BY tax_id),
numbered AS (SELECT tax_id, name, row_number() OVER (ORDER BY name NULLS LAST, tax_id) AS row_no FROM names),
days AS (SELECT DISTINCT date FROM stored UNION SELECT DISTINCT date FROM batch),
grid AS (SELECT tax_id, date FROM names, days),
cells AS (
  SELECT tax_id, date, amount FROM stored WHERE tax_id IS NOT NULL AND date NOT IN (SELECT date FROM batch)
  UNION ALL SELECT tax_id, date, amount FROM batch),
v AS (
  SELECT g.tax_id, g.date, max(c.amount)::DECIMAL(18,2) AS amount
  FROM grid g LEFT JOIN cells c ON g.tax_id = c.tax_id AND g.date = c.date GROUP BY g.tax_id, g.date)
SELECT v.tax_id, n.name, v.date, v.amount,
  coalesce(sum(v.amount) OVER (PARTITION BY v.tax_id), 0)::DECIMAL(28,2) AS total,
  (count(*) FILTER (WHERE v.amount > 0) OVER (PARTITION BY v.tax_id))::INTEGER AS active_days,
  n.row_no::INTEGER AS row_no
FROM v JOIN numbered n USING (tax_id)
