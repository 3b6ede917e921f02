-- Approved volume per merchant and day over 2025-01-01..2025-06-30, gaps as zero.
WITH registry AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY ntax ORDER BY pos) AS rn,
           count(*) OVER (PARTITION BY ntax) AS registry_rows
    FROM (SELECT *, (CASE length((CASE WHEN length(nullif(regexp_replace(tax_id, '[^0-9]', '', 'g'), '')) <= 11 THEN lpad(nullif(regexp_replace(tax_id, '[^0-9]', '', 'g'), ''), 11, '0') WHEN length(nullif(regexp_replace(tax_id, '[^0-9]', '', 'g'), '')) <= 14 THEN lpad(nullif(regexp_replace(tax_id, '[^0-9]', '', 'g'), ''), 14, '0') ELSE nullif(regexp_replace(tax_id, '[^0-9]', '', 'g'), '') END)) WHEN 11 THEN substr((CASE WHEN length(nullif(regexp_replace(tax_id, '[^0-9]', '', 'g'), '')) <= 11 THEN lpad(nullif(regexp_replace(tax_id, '[^0-9]', '', 'g'), ''), 11, '0') WHEN length(nullif(regexp_replace(tax_id, '[^0-9]', '', 'g'), '')) <= 14 THEN lpad(nullif(regexp_replace(tax_id, '[^0-9]', '', 'g'), ''), 14, '0') ELSE nullif(regexp_replace(tax_id, '[^0-9]', '', 'g'), '') END),1,3)||'.'||substr((CASE WHEN length(nullif(regexp_replace(tax_id, '[^0-9]', '', 'g'), '')) <= 11 THEN lpad(nullif(regexp_replace(tax_id, '[^0-9]', '', 'g'), ''), 11, '0') WHEN length(nullif(regexp_replace(tax_id, '[^0-9]', '', 'g'), '')) <= 14 THEN lpad(nullif(regexp_replace(tax_id, '[^0-9]', '', 'g'), ''), 14, '0') ELSE nullif(regexp_replace(tax_id, '[^0-9]', '', 'g'), '') END),4,3)||'.'||substr((CASE WHEN length(nullif(regexp_replace(tax_id, '[^0-9]', '', 'g'), '')) <= 11 THEN lpad(nullif(regexp_replace(tax_id, '[^0-9]', '', 'g'), ''), 11, '0') WHEN length(nullif(regexp_replace(tax_id, '[^0-9]', '', 'g'), '')) <= 14 THEN lpad(nullif(regexp_replace(tax_id, '[^0-9]', '', 'g'), ''), 14, '0') ELSE nullif(regexp_replace(tax_id, '[^0-9]', '', 'g'), '') END),7,3)||'-'||substr((CASE WHEN length(nullif(regexp_replace(tax_id, '[^0-9]', '', 'g'), '')) <= 11 THEN lpad(nullif(regexp_replace(tax_id, '[^0-9]', '', 'g'), ''), 11, '0') WHEN length(nullif(regexp_replace(tax_id, '[^0-9]', '', 'g'), '')) <= 14 THEN lpad(nullif(regexp_replace(tax_id, '[^0-9]', '', 'g'), ''), 14, '0') ELSE nullif(regexp_replace(tax_id, '[^0-9]', '', 'g'), '') END),10,2) WHEN 14 THEN substr((CASE WHEN length(nullif(regexp_replace(tax_id, '[^0-9]', '', 'g'), '')) <= 11 THEN lpad(nullif(regexp_replace(tax_id, '[^0-9]', '', 'g'), ''), 11, '0') WHEN length(nullif(regexp_replace(tax_id, '[^0-9]', '', 'g'), '')) <= 14 THEN lpad(nullif(regexp_replace(tax_id, '[^0-9]', '', 'g'), ''), 14, '0') ELSE nullif(regexp_replace(tax_id, '[^0-9]', '', 'g'), '') END),1,2)||'.'||substr((CASE WHEN length(nullif(regexp_replace(tax_id, '[^0-9]', '', 'g'), '')) <= 11 THEN lpad(nullif(regexp_replace(tax_id, '[^0-9]', '', 'g'), ''), 11, '0') WHEN length(nullif(regexp_replace(tax_id, '[^0-9]', '', 'g'), '')) <= 14 THEN lpad(nullif(regexp_replace(tax_id, '[^0-9]', '', 'g'), ''), 14, '0') ELSE nullif(regexp_replace(tax_id, '[^0-9]', '', 'g'), '') END),3,3)||'.'||substr((CASE WHEN length(nullif(regexp_replace(tax_id, '[^0-9]', '', 'g'), '')) <= 11 THEN lpad(nullif(regexp_replace(tax_id, '[^0-9]', '', 'g'), ''), 11, '0') WHEN length(nullif(regexp_replace(tax_id, '[^0-9]', '', 'g'), '')) <= 14 THEN lpad(nullif(regexp_replace(tax_id, '[^0-9]', '', 'g'), ''), 14, '0') ELSE nullif(regexp_replace(tax_id, '[^0-9]', '', 'g'), '') END),6,3)||'/'||substr((CASE WHEN length(nullif(regexp_replace(tax_id, '[^0-9]', '', 'g'), '')) <= 11 THEN lpad(nullif(regexp_replace(tax_id, '[^0-9]', '', 'g'), ''), 11, '0') WHEN length(nullif(regexp_replace(tax_id, '[^0-9]', '', 'g'), '')) <= 14 THEN lpad(nullif(regexp_replace(tax_id, '[^0-9]', '', 'g'), ''), 14, '0') ELSE nullif(regexp_replace(tax_id, '[^0-9]', '', 'g'), '') END),9,4)||'-'||substr((CASE WHEN length(nullif(regexp_replace(tax_id, '[^0-9]', '', 'g'), '')) <= 11 THEN lpad(nullif(regexp_replace(tax_id, '[^0-9]', '', 'g'), ''), 11, '0') WHEN length(nullif(regexp_replace(tax_id, '[^0-9]', '', 'g'), '')) <= 14 THEN lpad(nullif(regexp_replace(tax_id, '[^0-9]', '', 'g'), ''), 14, '0') ELSE nullif(regexp_replace(tax_id, '[^0-9]', '', 'g'), '') END),13,2) ELSE (CASE WHEN length(nullif(regexp_replace(tax_id, '[^0-9]', '', 'g'), '')) <= 11 THEN lpad(nullif(regexp_replace(tax_id, '[^0-9]', '', 'g'), ''), 11, '0') WHEN length(nullif(regexp_replace(tax_id, '[^0-9]', '', 'g'), '')) <= 14 THEN lpad(nullif(regexp_replace(tax_id, '[^0-9]', '', 'g'), ''), 14, '0') ELSE nullif(regexp_replace(tax_id, '[^0-9]', '', 'g'), '') END) END) AS ntax, row_number() OVER () AS pos FROM merchants)
    WHERE ntax IS NOT NULL) WHERE rn = 1
),
s AS (SELECT (CASE length((CASE WHEN length(nullif(regexp_replace(tax_id, '[^0-9]', '', 'g'), '')) <= 11 THEN lpad(nullif(regexp_replace(tax_id, '[^0-9]', '', 'g'), ''), 11, '0') WHEN length(nullif(regexp_replace(tax_id, '[^0-9]', '', 'g'), '')) <= 14 THEN lpad(nullif(regexp_replace(tax_id, '[^0-9]', '', 'g'), ''), 14, '0') ELSE nullif(regexp_replace(tax_id, '[^0-9]', '', 'g'), '') END)) WHEN 11 THEN substr((CASE WHEN length(nullif(regexp_replace(tax_id, '[^0-9]', '', 'g'), '')) <= 11 THEN lpad(nullif(regexp_replace(tax_id, '[^0-9]', '', 'g'), ''), 11, '0') WHEN length(nullif(regexp_replace(tax_id, '[^0-9]', '', 'g'), '')) <= 14 THEN lpad(nullif(regexp_replace(tax_id, '[^0-9]', '', 'g'), ''), 14, '0') ELSE nullif(regexp_replace(tax_id, '[^0-9]', '', 'g'), '') END),1,3)||'.'||substr((CASE WHEN length(nullif(regexp_replace(tax_id, '[^0-9]', '', 'g'), '')) <= 11 THEN lpad(nullif(regexp_replace(tax_id, '[^0-9]', '', 'g'), ''), 11, '0') WHEN length(nullif(regexp_replace(tax_id, '[^0-9]', '', 'g'), '')) <= 14 THEN lpad(nullif(regexp_replace(tax_id, '[^0-9]', '', 'g'), ''), 14, '0') ELSE nullif(regexp_replace(tax_id, '[^0-9]', '', 'g'), '') END),4,3)||'.'||substr((CASE WHEN length(nullif(regexp_replace(tax_id, '[^0-9]', '', 'g'), '')) <= 11 THEN lpad(nullif(regexp_replace(tax_id, '[^0-9]', '', 'g'), ''), 11, '0') WHEN length(nullif(regexp_replace(tax_id, '[^0-9]', '', 'g'), '')) <= 14 THEN lpad(nullif(regexp_replace(tax_id, '[^0-9]', '', 'g'), ''), 14, '0') ELSE nullif(regexp_replace(tax_id, '[^0-9]', '', 'g'), '') END),7,3)||'-'||substr((CASE WHEN length(nullif(regexp_replace(tax_id, '[^0-9]', '', 'g'), '')) <= 11 THEN lpad(nullif(regexp_replace(tax_id, '[^0-9]', '', 'g'), ''), 11, '0') WHEN length(nullif(regexp_replace(tax_id, '[^0-9]', '', 'g'), '')) <= 14 THEN lpad(nullif(regexp_replace(tax_id, '[^0-9]', '', 'g'), ''), 14, '0') ELSE nullif(regexp_replace(tax_id, '[^0-9]', '', 'g'), '') END),10,2) WHEN 14 THEN substr((CASE WHEN length(nullif(regexp_replace(tax_id, '[^0-9]', '', 'g'), '')) <= 11 THEN lpad(nullif(regexp_replace(tax_id, '[^0-9]', '', 'g'), ''), 11, '0') WHEN length(nullif(regexp_replace(tax_id, '[^0-9]', '', 'g'), '')) <= 14 THEN lpad(nullif(regexp_replace(tax_id, '[^0-9]', '', 'g'), ''), 14, '0') ELSE nullif(regexp_replace(tax_id, '[^0-9]', '', 'g'), '') END),1,2)||'.'||substr((CASE WHEN length(nullif(regexp_replace(tax_id, '[^0-9]', '', 'g'), '')) <= 11 THEN lpad(nullif(regexp_replace(tax_id, '[^0-9]', '', 'g'), ''), 11, '0') WHEN length(nullif(regexp_replace(tax_id, '[^0-9]', '', 'g'), '')) <= 14 THEN lpad(nullif(regexp_replace(tax_id, '[^0-9]', '', 'g'), ''), 14, '0') ELSE nullif(regexp_replace(tax_id, '[^0-9]', '', 'g'), '') END),3,3)||'.'||substr((CASE WHEN length(nullif(regexp_replace(tax_id, '[^0-9]', '', 'g'), '')) <= 11 THEN lpad(nullif(regexp_replace(tax_id, '[^0-9]', '', 'g'), ''), 11, '0') WHEN length(nullif(regexp_replace(tax_id, '[^0-9]', '', 'g'), '')) <= 14 THEN lpad(nullif(regexp_replace(tax_id, '[^0-9]', '', 'g'), ''), 14, '0') ELSE nullif(regexp_replace(tax_id, '[^0-9]', '', 'g'), '') END),6,3)||'/'||substr((CASE WHEN length(nullif(regexp_replace(tax_id, '[^0-9]', '', 'g'), '')) <= 11 THEN lpad(nullif(regexp_replace(tax_id, '[^0-9]', '', 'g'), ''), 11, '0') WHEN length(nullif(regexp_replace(tax_id, '[^0-9]', '', 'g'), '')) <= 14 THEN lpad(nullif(regexp_replace(tax_id, '[^0-9]', '', 'g'), ''), 14, '0') ELSE nullif(regexp_replace(tax_id, '[^0-9]', '', 'g'), '') END),9,4)||'-'||substr((CASE WHEN length(nullif(regexp_replace(tax_id, '[^0-9]', '', 'g'), '')) <= 11 THEN lpad(nullif(regexp_replace(tax_id, '[^0-9]', '', 'g'), ''), 11, '0') WHEN length(nullif(regexp_replace(tax_id, '[^0-9]', '', 'g'), '')) <= 14 THEN lpad(nullif(regexp_replace(tax_id, '[^0-9]', '', 'g'), ''), 14, '0') ELSE nullif(regexp_replace(tax_id, '[^0-9]', '', 'g'), '') END),13,2) ELSE (CASE WHEN length(nullif(regexp_replace(tax_id, '[^0-9]', '', 'g'), '')) <= 11 THEN lpad(nullif(regexp_replace(tax_id, '[^0-9]', '', 'g'), ''), 11, '0') WHEN length(nullif(regexp_replace(tax_id, '[^0-9]', '', 'g'), '')) <= 14 THEN lpad(nullif(regexp_replace(tax_id, '[^0-9]', '', 'g'), ''), 14, '0') ELSE nullif(regexp_replace(tax_id, '[^0-9]', '', 'g'), '') END) END) AS tax_id, name, date, amount FROM (SELECT (CASE WHEN regexp_extract(date_time, '^([0-9]{1,2}/[0-9]{1,2}/[0-9]{4})( |$)', 1) <> '' THEN try_strptime(regexp_extract(date_time, '^([0-9]{1,2}/[0-9]{1,2}/[0-9]{4})( |$)', 1), '%d/%m/%Y')::DATE END) AS date, brand, (CASE WHEN regexp_full_match(replace(replace(trim(regexp_replace(amount_text, '^\s*R\$\s*', '')), '.', ''), ',', '.'), '-?[0-9]+(\.[0-9]+)?') THEN replace(replace(trim(regexp_replace(amount_text, '^\s*R\$\s*', '')), '.', ''), ',', '.')::DECIMAL(18,2) END) AS amount,
  split_part(source_file, '_', 1) AS tax_id, split_part(source_file, '_', 2) AS name,
  CASE WHEN contains(method_text, 'Debito') THEN 'Débito' WHEN contains(method_text, 'Credito') THEN 'Crédito' ELSE 'Não se aplica' END AS method, (CASE WHEN instalments_text IS NULL OR trim(instalments_text) = '' THEN 0 ELSE (CASE WHEN regexp_full_match(trim(instalments_text), '-?[0-9]+(\.[0-9]*)?') THEN trunc(trim(instalments_text)::DECIMAL(20,4))::INTEGER END) END)::INTEGER AS instalments, sale_id AS txn_id
FROM portal_sales WHERE status = 'Aprovada')),
names AS (
  SELECT tax_id, min(name) AS name FROM s WHERE tax_id IS NOT NULL GROUP BY tax_id
  UNION ALL
  SELECT ntax, name FROM registry WHERE ntax NOT IN (SELECT tax_id FROM s WHERE tax_id IS NOT NULL)),
grid AS (SELECT tax_id, unnest(generate_series(DATE '2025-01-01', DATE '2025-06-30', INTERVAL 1 DAY))::DATE AS date FROM names),
cells AS (
  SELECT tax_id, date, 0::DECIMAL(18,2) AS amount FROM grid
  UNION ALL SELECT tax_id, date, amount FROM s WHERE tax_id IS NOT NULL AND date IS NOT NULL)
SELECT c.tax_id, n.name, c.date, coalesce(sum(c.amount), 0)::DECIMAL(28,2) AS amount
FROM cells c JOIN names n USING (tax_id) GROUP BY c.tax_id, n.name, c.date
