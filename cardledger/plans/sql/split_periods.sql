-- Each merchant's sale date range cut into 30-day periods sharing boundary days.
WITH r AS (
  SELECT tax_id, min(d) AS lo, max(d) AS hi FROM (
    SELECT (CASE length((CASE WHEN length(nullif(regexp_replace(split_part(source_file, '_', 1), '[^0-9]', '', 'g'), '')) <= 11 THEN lpad(nullif(regexp_replace(split_part(source_file, '_', 1), '[^0-9]', '', 'g'), ''), 11, '0') WHEN length(nullif(regexp_replace(split_part(source_file, '_', 1), '[^0-9]', '', 'g'), '')) <= 14 THEN lpad(nullif(regexp_replace(split_part(source_file, '_', 1), '[^0-9]', '', 'g'), ''), 14, '0') ELSE nullif(regexp_replace(split_part(source_file, '_', 1), '[^0-9]', '', 'g'), '') END)) WHEN 11 THEN substr((CASE WHEN length(nullif(regexp_replace(split_part(source_file, '_', 1), '[^0-9]', '', 'g'), '')) <= 11 THEN lpad(nullif(regexp_replace(split_part(source_file, '_', 1), '[^0-9]', '', 'g'), ''), 11, '0') WHEN length(nullif(regexp_replace(split_part(source_file, '_', 1), '[^0-9]', '', 'g'), '')) <= 14 THEN lpad(nullif(regexp_replace(split_part(source_file, '_', 1), '[^0-9]', '', 'g'), ''), 14, '0') ELSE nullif(regexp_replace(split_part(source_file, '_', 1), '[^0-9]', '', 'g'), '') END),1,3)||'.'||substr((CASE WHEN length(nullif(regexp_replace(split_part(source_file, '_', 1), '[^0-9]', '', 'g'), '')) <= 11 THEN lpad(nullif(regexp_replace(split_part(source_file, '_', 1), '[^0-9]', '', 'g'), ''), 11, '0') WHEN length(nullif(regexp_replace(split_part(source_file, '_', 1), '[^0-9]', '', 'g'), '')) <= 14 THEN lpad(nullif(regexp_replace(split_part(source_file, '_', 1), '[^0-9]', '', 'g'), ''), 14, '0') ELSE nullif(regexp_replace(split_part(source_file, '_', 1), '[^0-9]', '', 'g'), '') END),4,3)||'.'||substr((CASE WHEN length(nullif(regexp_replace(split_part(source_file, '_', 1), '[^0-9]', '', 'g'), '')) <= 11 THEN lpad(nullif(regexp_replace(split_part(source_file, '_', 1), '[^0-9]', '', 'g'), ''), 11, '0') WHEN length(nullif(regexp_replace(split_part(source_file, '_', 1), '[^0-9]', '', 'g'), '')) <= 14 THEN lpad(nullif(regexp_replace(split_part(source_file, '_', 1), '[^0-9]', '', 'g'), ''), 14, '0') ELSE nullif(regexp_replace(split_part(source_file, '_', 1), '[^0-9]', '', 'g'), '') END),7,3)||'-'||substr((CASE WHEN length(nullif(regexp_replace(split_part(source_file, '_', 1), '[^0-9]', '', 'g'), '')) <= 11 THEN lpad(nullif(regexp_replace(split_part(source_file, '_', 1), '[^0-9]', '', 'g'), ''), 11, '0') WHEN length(nullif(regexp_replace(split_part(source_file, '_', 1), '[^0-9]', '', 'g'), '')) <= 14 THEN lpad(nullif(regexp_replace(split_part(source_file, '_', 1), '[^0-9]', '', 'g'), ''), 14, '0') ELSE nullif(regexp_replace(split_part(source_file, '_', 1), '[^0-9]', '', 'g'), '') END),10,2) WHEN 14 THEN substr((CASE WHEN length(nullif(regexp_replace(split_part(source_file, '_', 1), '[^0-9]', '', 'g'), '')) <= 11 THEN lpad(nullif(regexp_replace(split_part(source_file, '_', 1), '[^0-9]', '', 'g'), ''), 11, '0') WHEN length(nullif(regexp_replace(split_part(source_file, '_', 1), '[^0-9]', '', 'g'), '')) <= 14 THEN lpad(nullif(regexp_replace(split_part(source_file, '_', 1), '[^0-9]', '', 'g'), ''), 14, '0') ELSE nullif(regexp_replace(split_part(source_file, '_', 1), '[^0-9]', '', 'g'), '') END),1,2)||'.'||substr((CASE WHEN length(nullif(regexp_replace(split_part(source_file, '_', 1), '[^0-9]', '', 'g'), '')) <= 11 THEN lpad(nullif(regexp_replace(split_part(source_file, '_', 1), '[^0-9]', '', 'g'), ''), 11, '0') WHEN length(nullif(regexp_replace(split_part(source_file, '_', 1), '[^0-9]', '', 'g'), '')) <= 14 THEN lpad(nullif(regexp_replace(split_part(source_file, '_', 1), '[^0-9]', '', 'g'), ''), 14, '0') ELSE nullif(regexp_replace(split_part(source_file, '_', 1), '[^0-9]', '', 'g'), '') END),3,3)||'.'||substr((CASE WHEN length(nullif(regexp_replace(split_part(source_file, '_', 1), '[^0-9]', '', 'g'), '')) <= 11 THEN lpad(nullif(regexp_replace(split_part(source_file, '_', 1), '[^0-9]', '', 'g'), ''), 11, '0') WHEN length(nullif(regexp_replace(split_part(source_file, '_', 1), '[^0-9]', '', 'g'), '')) <= 14 THEN lpad(nullif(regexp_replace(split_part(source_file, '_', 1), '[^0-9]', '', 'g'), ''), 14, '0') ELSE nullif(regexp_replace(split_part(source_file, '_', 1), '[^0-9]', '', 'g'), '') END),6,3)||'/'||substr((CASE WHEN length(nullif(regexp_replace(split_part(source_file, '_', 1), '[^0-9]', '', 'g'), '')) <= 11 THEN lpad(nullif(regexp_replace(split_part(source_file, '_', 1), '[^0-9]', '', 'g'), ''), 11, '0') WHEN length(nullif(regexp_replace(split_part(source_file, '_', 1), '[^0-9]', '', 'g'), '')) <= 14 THEN lpad(nullif(regexp_replace(split_part(source_file, '_', 1), '[^0-9]', '', 'g'), ''), 14, '0') ELSE nullif(regexp_replace(split_part(source_file, '_', 1), '[^0-9]', '', 'g'), '') END),9,4)||'-'||substr((CASE WHEN length(nullif(regexp_replace(split_part(source_file, '_', 1), '[^0-9]', '', 'g'), '')) <= 11 THEN lpad(nullif(regexp_replace(split_part(source_file, '_', 1), '[^0-9]', '', 'g'), ''), 11, '0') WHEN length(nullif(regexp_replace(split_part(source_file, '_', 1), '[^0-9]', '', 'g'), '')) <= 14 THEN lpad(nullif(regexp_replace(split_part(source_file, '_', 1), '[^0-9]', '', 'g'), ''), 14, '0') ELSE nullif(regexp_replace(split_part(source_file, '_', 1), '[^0-9]', '', 'g'), '') END),13,2) ELSE (CASE WHEN length(nullif(regexp_replace(split_part(source_file, '_', 1), '[^0-9]', '', 'g'), '')) <= 11 THEN lpad(nullif(regexp_replace(split_part(source_file, '_', 1), '[^0-9]', '', 'g'), ''), 11, '0') WHEN length(nullif(regexp_replace(split_part(source_file, '_', 1), '[^0-9]', '', 'g'), '')) <= 14 THEN lpad(nullif(regexp_replace(split_part(source_file, '_', 1), '[^0-9]', '', 'g'), ''), 14, '0') ELSE nullif(regexp_replace(split_part(source_file, '_', 1), '[^0-9]', '', 'g'), '') END) END) AS tax_id, (CASE WHEN regexp_extract(date_time, '^([0-9]{1,2}/[0-9]{1,2}/[0-9]{4})( |$)', 1) <> '' THEN try_strptime(regexp_extract(date_time, '^([0-9]{1,2}/[0-9]{1,2}/[0-9]{4})( |$)', 1), '%d/%m/%Y')::DATE END) AS d FROM portal_sales)
  WHERE d IS NOT NULL GROUP BY tax_id),
k AS (SELECT tax_id, lo, hi, unnest(range(0, CAST(ceil((hi - lo) / 30.0) AS BIGINT))) AS k FROM r WHERE hi > lo)
SELECT tax_id, (k + 1)::INTEGER AS period_no, (lo + (k * 30)::INTEGER)::DATE AS start_date,
  least(lo + ((k + 1) * 30)::INTEGER, hi)::DATE AS end_date
FROM k
