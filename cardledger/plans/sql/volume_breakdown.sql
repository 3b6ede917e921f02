-- Approved volume per merchant, day, method, brand and instalments; null keys dropped.
WITH s AS (
  SELECT (CASE length((CASE WHEN length(nullif(regexp_replace(split_part(source_file, '_', 1), '[^0-9]', '', 'g'), '')) <= 11 THEN lpad(nullif(regexp_replace(split_part(source_file, '_', 1), '[^0-9]', '', 'g'), ''), 11, '0') WHEN length(nullif(regexp_replace(split_part(source_file, '_', 1), '[^0-9]', '', 'g'), '')) <= 14 THEN lpad(nullif(regexp_replace(split_part(source_file, '_', 1), '[^0-9]', '', 'g'), ''), 14, '0') ELSE nullif(regexp_replace(split_part(source_file, '_', 1), '[^0-9]', '', 'g'), '') END)) WHEN 11 THEN substr((CASE WHEN length(nullif(regexp_replace(split_part(source_file, '_', 1), '[^0-9]', '', 'g'), '')) <= 11 THEN lpad(nullif(regexp_replace(split_part(source_file, '_', 1), '[^0-9]', '', 'g'), ''), 11, '0') WHEN length(nullif(regexp_replace(split_part(source_file, '_', 1), '[^0-9]', '', 'g'), '')) <= 14 THEN lpad(nullif(regexp_replace(split_part(source_file, '_', 1), '[^0-9]', '', 'g'), ''), 14, '0') ELSE nullif(regexp_replace(split_part(source_file, '_', 1), '[^0-9]', '', 'g'), '') END),1,3)||'.'||substr((CASE WHEN length(nullif(regexp_replace(split_part(source_file, '_', 1), '[^0-9]', '', 'g'), '')) <= 11 THEN lpad(nullif(regexp_replace(split_part(source_file, '_', 1), '[^0-9]', '', 'g'), ''), 11, '0') WHEN length(nullif(regexp_replace(split_part(source_file, '_', 1), '[^0-9]', '', 'g'), '')) <= 14 THEN lpad(nullif(regexp_replace(split_part(source_file, '_', 1), '[^0-9]', '', 'g'), ''), 14, '0') ELSE nullif(regexp_replace(split_part(source_file, '_', 1), '[^0-9]', '', 'g'), '') END),4,3)||'.'||substr((CASE WHEN length(nullif(regexp_replace(split_part(source_file, '_', 1), '[^0-9]', '', 'g'), '')) <= 11 THEN lpad(nullif(regexp_replace(split_part(source_file, '_', 1), '[^0-9]', '', 'g'), ''), 11, '0') WHEN length(nullif(regexp_replace(split_part(source_file, '_', 1), '[^0-9]', '', 'g'), '')) <= 14 THEN lpad(nullif(regexp_replace(split_part(source_file, '_', 1), '[^0-9]', '', 'g'), ''), 14, '0') ELSE nullif(regexp_replace(split_part(source_file, '_', 1), '[^0-9]', '', 'g'), '') END),7,3)||'-'||substr((CASE WHEN length(nullif(regexp_replace(split_part(source_file, '_', 1), '[^0-9]', '', 'g'), '')) <= 11 THEN lpad(nullif(regexp_replace(split_part(source_file, '_', 1), '[^0-9]', '', 'g'), ''), 11, '0') WHEN length(nullif(regexp_replace(split_part(source_file, '_', 1), '[^0-9]', '', 'g'), '')) <= 14 THEN lpad(nullif(regexp_replace(split_part(source_file, '_', 1), '[^0-9]', '', 'g'), ''), 14, '0') ELSE nullif(regexp_replace(split_part(source_file, '_', 1), '[^0-9]', '', 'g'), '') END),10,2) WHEN 14 THEN substr((CASE WHEN length(nullif(regexp_replace(split_part(source_file, '_', 1), '[^0-9]', '', 'g'), '')) <= 11 THEN lpad(nullif(regexp_replace(split_part(source_file, '_', 1), '[^0-9]', '', 'g'), ''), 11, '0') WHEN length(nullif(regexp_replace(split_part(source_file, '_', 1), '[^0-9]', '', 'g'), '')) <= 14 THEN lpad(nullif(regexp_replace(split_part(source_file, '_', 1), '[^0-9]', '', 'g'), ''), 14, '0') ELSE nullif(regexp_replace(split_part(source_file, '_', 1), '[^0-9]', '', 'g'), '') END),1,2)||'.'||substr((CASE WHEN length(nullif(regexp_replace(split_part(source_file, '_', 1), '[^0-9]', '', 'g'), '')) <= 11 THEN lpad(nullif(regexp_replace(split_part(source_file, '_', 1), '[^0-9]', '', 'g'), ''), 11, '0') WHEN length(nullif(regexp_replace(split_part(source_file, '_', 1), '[^0-9]', '', 'g'), '')) <= 14 THEN lpad(nullif(regexp_replace(split_part(source_file, '_', 1), '[^0-9]', '', 'g'), ''), 14, '0') ELSE nullif(regexp_replace(split_part(source_file, '_', 1), '[^0-9]', '', 'g'), '') END),3,3)||'.'||substr((CASE WHEN length(nullif(regexp_replace(split_part(source_file, '_', 1), '[^0-9]', '', 'g'), '')) <= 11 THEN lpad(nullif(regexp_replace(split_part(source_file, '_', 1), '[^0-9]', '', 'g'), ''), 11, '0') WHEN length(nullif(regexp_replace(split_part(source_file, '_', 1), '[^0-9]', '', 'g'), '')) <= 14 THEN lpad(nullif(regexp_replace(split_part(source_file, '_', 1), '[^0-9]', '', 'g'), ''), 14, '0') ELSE nullif(regexp_replace(split_part(source_file, '_', 1), '[^0-9]', '', 'g'), '') END),6,3)||'/'||substr((CASE WHEN length(nullif(regexp_replace(split_part(source_file, '_', 1), '[^0-9]', '', 'g'), '')) <= 11 THEN lpad(nullif(regexp_replace(split_part(source_file, '_', 1), '[^0-9]', '', 'g'), ''), 11, '0') WHEN length(nullif(regexp_replace(split_part(source_file, '_', 1), '[^0-9]', '', 'g'), '')) <= 14 THEN lpad(nullif(regexp_replace(split_part(source_file, '_', 1), '[^0-9]', '', 'g'), ''), 14, '0') ELSE nullif(regexp_replace(split_part(source_file, '_', 1), '[^0-9]', '', 'g'), '') END),9,4)||'-'||substr((CASE WHEN length(nullif(regexp_replace(split_part(source_file, '_', 1), '[^0-9]', '', 'g'), '')) <= 11 THEN lpad(nullif(regexp_replace(split_part(source_file, '_', 1), '[^0-9]', '', 'g'), ''), 11, '0') WHEN length(nullif(regexp_replace(split_part(source_file, '_', 1), '[^0-9]', '', 'g'), '')) <= 14 THEN lpad(nullif(regexp_replace(split_part(source_file, '_', 1), '[^0-9]', '', 'g'), ''), 14, '0') ELSE nullif(regexp_replace(split_part(source_file, '_', 1), '[^0-9]', '', 'g'), '') END),13,2) ELSE (CASE WHEN length(nullif(regexp_replace(split_part(source_file, '_', 1), '[^0-9]', '', 'g'), '')) <= 11 THEN lpad(nullif(regexp_replace(split_part(source_file, '_', 1), '[^0-9]', '', 'g'), ''), 11, '0') WHEN length(nullif(regexp_replace(split_part(source_file, '_', 1), '[^0-9]', '', 'g'), '')) <= 14 THEN lpad(nullif(regexp_replace(split_part(source_file, '_', 1), '[^0-9]', '', 'g'), ''), 14, '0') ELSE nullif(regexp_replace(split_part(source_file, '_', 1), '[^0-9]', '', 'g'), '') END) END) AS tax_id, split_part(source_file, '_', 2) AS name,
    (CASE WHEN regexp_extract(date_time, '^([0-9]{1,2}/[0-9]{1,2}/[0-9]{4})( |$)', 1) <> '' THEN try_strptime(regexp_extract(date_time, '^([0-9]{1,2}/[0-9]{1,2}/[0-9]{4})( |$)', 1), '%d/%m/%Y')::DATE END) AS date, method_text AS method, brand, (CASE WHEN regexp_full_match(trim(instalments_text), '-?[0-9]+(\.[0-9]*)?') THEN trunc(trim(instalments_text)::DECIMAL(20,4))::INTEGER END) AS instalments,
    (CASE WHEN regexp_full_match(replace(replace(trim(regexp_replace(amount_text, '^\s*R\$\s*', '')), '.', ''), ',', '.'), '-?[0-9]+(\.[0-9]+)?') THEN replace(replace(trim(regexp_replace(amount_text, '^\s*R\$\s*', '')), '.', ''), ',', '.')::DECIMAL(18,2) END) AS amount
  FROM portal_sales WHERE status = 'Aprovada'),
k AS (SELECT * FROM s WHERE date IS NOT NULL AND method IS NOT NULL AND brand IS NOT NULL AND instalments IS NOT NULL),
g AS (SELECT tax_id, date, method, brand, instalments, coalesce(sum(amount), 0)::DECIMAL(28,2) AS amount, min(name) AS nm
      FROM k GROUP BY tax_id, date, method, brand, instalments)
SELECT tax_id, min(nm) OVER (PARTITION BY tax_id) AS name, date, method, brand, instalments::INTEGER AS instalments, amount FROM g
