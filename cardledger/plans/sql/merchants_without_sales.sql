-- Registry merchants with no row in the collected portal exports.
WITH registry AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY ntax ORDER BY pos) AS rn,
           count(*) OVER (PARTITION BY ntax) AS registry_rows
    FROM (SELECT *, (CASE length((CASE WHEN length(nullif(regexp_replace(tax_id, '[^0-9]', '', 'g'), '')) <= 11 THEN lpad(nullif(regexp_replace(tax_id, '[^0-9]', '', 'g'), ''), 11, '0') WHEN length(nullif(regexp_replace(tax_id, '[^0-9]', '', 'g'), '')) <= 14 THEN lpad(nullif(regexp_replace(tax_id, '[^0-9]', '', 'g'), ''), 14, '0') ELSE nullif(regexp_replace(tax_id, '[^0-9]', '', 'g'), '') END)) WHEN 11 THEN substr((CASE WHEN length(nullif(regexp_replace(tax_id, '[^0-9]', '', 'g'), '')) <= 11 THEN lpad(nullif(regexp_replace(tax_id, '[^0-9]', '', 'g'), ''), 11, '0') WHEN length(nullif(regexp_replace(tax_id, '[^0-9]', '', 'g'), '')) <= 14 THEN lpad(nullif(regexp_replace(tax_id, '[^0-9]', '', 'g'), ''), 14, '0') ELSE nullif(regexp_replace(tax_id, '[^0-9]', '', 'g'), '') END),1,3)||'.'||substr((CASE WHEN length(nullif(regexp_replace(tax_id, '[^0-9]', '', 'g'), '')) <= 11 THEN lpad(nullif(regexp_replace(tax_id, '[^0-9]', '', 'g'), ''), 11, '0') WHEN length(nullif(regexp_replace(tax_id, '[^0-9]', '', 'g'), '')) <= 14 THEN lpad(nullif(regexp_replace(tax_id, '[^0-9]', '', 'g'), ''), 14, '0') ELSE nullif(regexp_replace(tax_id, '[^0-9]', '', 'g'), '') END),4,3)||'.'||substr((CASE WHEN length(nullif(regexp_replace(tax_id, '[^0-9]', '', 'g'), '')) <= 11 THEN lpad(nullif(regexp_replace(tax_id, '[^0-9]', '', 'g'), ''), 11, '0') WHEN length(nullif(regexp_replace(tax_id, '[^0-9]', '', 'g'), '')) <= 14 THEN lpad(nullif(regexp_replace(tax_id, '[^0-9]', '', 'g'), ''), 14, '0') ELSE nullif(regexp_replace(tax_id, '[^0-9]', '', 'g'), '') END),7,3)||'-'||substr((CASE WHEN length(nullif(regexp_replace(tax_id, '[^0-9]', '', 'g'), '')) <= 11 THEN lpad(nullif(regexp_replace(tax_id, '[^0-9]', '', 'g'), ''), 11, '0') WHEN length(nullif(regexp_replace(tax_id, '[^0-9]', '', 'g'), '')) <= 14 THEN lpad(nullif(regexp_replace(tax_id, '[^0-9]', '', 'g'), ''), 14, '0') ELSE nullif(regexp_replace(tax_id, '[^0-9]', '', 'g'), '') END),10,2) WHEN 14 THEN substr((CASE WHEN length(nullif(regexp_replace(tax_id, '[^0-9]', '', 'g'), '')) <= 11 THEN lpad(nullif(regexp_replace(tax_id, '[^0-9]', '', 'g'), ''), 11, '0') WHEN length(nullif(regexp_replace(tax_id, '[^0-9]', '', 'g'), '')) <= 14 THEN lpad(nullif(regexp_replace(tax_id, '[^0-9]', '', 'g'), ''), 14, '0') ELSE nullif(regexp_replace(tax_id, '[^0-9]', '', 'g'), '') END),1,2)||'.'||substr((CASE WHEN length(nullif(regexp_replace(tax_id, '[^0-9]', '', 'g'), '')) <= 11 THEN lpad(nullif(regexp_replace(tax_id, '[^0-9]', '', 'g'), ''), 11, '0') WHEN length(nullif(regexp_replace(tax_id, '[^0-9]', '', 'g'), '')) <= 14 THEN lpad(nullif(regexp_replace(tax_id, '[^0-9]', '', 'g'), ''), 14, '0') ELSE nullif(regexp_replace(tax_id, '[^0-9]', '', 'g'), '') END),3,3)||'.'||substr((CASE WHEN length(nullif(regexp_replace(tax_id, '[^0-9]', '', 'g'), '')) <= 11 THEN lpad(nullif(regexp_replace(tax_id, '[^0-9]', '', 'g'), ''), 11, '0') WHEN length(nullif(regexp_replace(tax_id, '[^0-9]', '', 'g'), '')) <= 14 THEN lpad(nullif(regexp_replace(tax_id, '[^0-9]', '', 'g'), ''), 14, '0') ELSE nullif(regexp_replace(tax_id, '[^0-9]', '', 'g'), '') END),6,3)||'/'||substr((CASE WHEN length(nullif(regexp_replace(tax_id, '[^0-9]', '', 'g'), '')) <= 11 THEN lpad(nullif(regexp_replace(tax_id, '[^0-9]', '', 'g'), ''), 11, '0') WHEN length(nullif(regexp_replace(tax_id, '[^0-9]', '', 'g'), '')) <= 14 THEN lpad(nullif(regexp_replace(tax_id, '[^0-9]', '', 'g'), ''), 14, '0') ELSE nullif(regexp_replace(tax_id, '[^0-9]', '', 'g'), '') END),9,4)||'-'||substr((CASE WHEN length(nullif(regexp_replace(tax_id, '[^0-9]', '', 'g'), '')) <= 11 THEN lpad(nullif(regexp_replace(tax_id, '[^0-9]', '', 'g'), ''), 11, '0') WHEN length(nullif(regexp_replace(tax_id, '[^0-9]', '', 'g'), '')) <= 14 THEN lpad(nullif(regexp_replace(tax_id, '[^0-9]', '', 'g'), ''), 14, '0') ELSE nullif(regexp_replace(tax_id, '[^0-9]', '', 'g'), '') END),13,2) ELSE (CASE WHEN length(nullif(regexp_replace(tax_id, '[^0-9]', '', 'g'), '')) <= 11 THEN lpad(nullif(regexp_replace(tax_id, '[^0-9]', '', 'g'), ''), 11, '0') WHEN length(nullif(regexp_replace(tax_id, '[^0-9]', '', 'g'), '')) <= 14 THEN lpad(nullif(regexp_replace(tax_id, '[^0-9]', '', 'g'), ''), 14, '0') ELSE nullif(regexp_replace(tax_id, '[^0-9]', '', 'g'), '') END) END) AS ntax, row_number() OVER () AS pos FROM merchants)
    WHERE ntax IS NOT NULL) WHERE rn = 1
)
SELECT ntax AS tax_id, name FROM registry
WHERE ntax NOT IN (SELECT x FROM (SELECT (CASE length((CASE WHEN length(nullif(regexp_replace(split_part(source_file, '_', 1), '[^0-9]', '', 'g'), '')) <= 11 THEN lpad(nullif(regexp_replace(split_part(source_file, '_', 1), '[^0-9]', '', 'g'), ''), 11, '0') WHEN length(nullif(regexp_replace(split_part(source_file, '_', 1), '[^0-9]', '', 'g'), '')) <= 14 THEN lpad(nullif(regexp_replace(split_part(source_file, '_', 1), '[^0-9]', '', 'g'), ''), 14, '0') ELSE nullif(regexp_replace(split_part(source_file, '_', 1), '[^0-9]', '', 'g'), '') END)) WHEN 11 THEN substr((CASE WHEN length(nullif(regexp_replace(split_part(source_file, '_', 1), '[^0-9]', '', 'g'), '')) <= 11 THEN lpad(nullif(regexp_replace(split_part(source_file, '_', 1), '[^0-9]', '', 'g'), ''), 11, '0') WHEN length(nullif(regexp_replace(split_part(source_file, '_', 1), '[^0-9]', '', 'g'), '')) <= 14 THEN lpad(nullif(regexp_replace(split_part(source_file, '_', 1), '[^0-9]', '', 'g'), ''), 14, '0') ELSE nullif(regexp_replace(split_part(source_file, '_', 1), '[^0-9]', '', 'g'), '') END),1,3)||'.'||substr((CASE WHEN length(nullif(regexp_replace(split_part(source_file, '_', 1), '[^0-9]', '', 'g'), '')) <= 11 THEN lpad(nullif(regexp_replace(split_part(source_file, '_', 1), '[^0-9]', '', 'g'), ''), 11, '0') WHEN length(nullif(regexp_replace(split_part(source_file, '_', 1), '[^0-9]', '', 'g'), '')) <= 14 THEN lpad(nullif(regexp_replace(split_part(source_file, '_', 1), '[^0-9]', '', 'g'), ''), 14, '0') ELSE nullif(regexp_replace(split_part(source_file, '_', 1), '[^0-9]', '', 'g'), '') END),4,3)||'.'||substr((CASE WHEN length(nullif(regexp_replace(split_part(source_file, '_', 1), '[^0-9]', '', 'g'), '')) <= 11 THEN lpad(nullif(regexp_replace(split_part(source_file, '_', 1), '[^0-9]', '', 'g'), ''), 11, '0') WHEN length(nullif(regexp_replace(split_part(source_file, '_', 1), '[^0-9]', '', 'g'), '')) <= 14 THEN lpad(nullif(regexp_replace(split_part(source_file, '_', 1), '[^0-9]', '', 'g'), ''), 14, '0') ELSE nullif(regexp_replace(split_part(source_file, '_', 1), '[^0-9]', '', 'g'), '') END),7,3)||'-'||substr((CASE WHEN length(nullif(regexp_replace(split_part(source_file, '_', 1), '[^0-9]', '', 'g'), '')) <= 11 THEN lpad(nullif(regexp_replace(split_part(source_file, '_', 1), '[^0-9]', '', 'g'), ''), 11, '0') WHEN length(nullif(regexp_replace(split_part(source_file, '_', 1), '[^0-9]', '', 'g'), '')) <= 14 THEN lpad(nullif(regexp_replace(split_part(source_file, '_', 1), '[^0-9]', '', 'g'), ''), 14, '0') ELSE nullif(regexp_replace(split_part(source_file, '_', 1), '[^0-9]', '', 'g'), '') END),10,2) WHEN 14 THEN substr((CASE WHEN length(nullif(regexp_replace(split_part(source_file, '_', 1), '[^0-9]', '', 'g'), '')) <= 11 THEN lpad(nullif(regexp_replace(split_part(source_file, '_', 1), '[^0-9]', '', 'g'), ''), 11, '0') WHEN length(nullif(regexp_replace(split_part(source_file, '_', 1), '[^0-9]', '', 'g'), '')) <= 14 THEN lpad(nullif(regexp_replace(split_part(source_file, '_', 1), '[^0-9]', '', 'g'), ''), 14, '0') ELSE nullif(regexp_replace(split_part(source_file, '_', 1), '[^0-9]', '', 'g'), '') END),1,2)||'.'||substr((CASE WHEN length(nullif(regexp_replace(split_part(source_file, '_', 1), '[^0-9]', '', 'g'), '')) <= 11 THEN lpad(nullif(regexp_replace(split_part(source_file, '_', 1), '[^0-9]', '', 'g'), ''), 11, '0') WHEN length(nullif(regexp_replace(split_part(source_file, '_', 1), '[^0-9]', '', 'g'), '')) <= 14 THEN lpad(nullif(regexp_replace(split_part(source_file, '_', 1), '[^0-9]', '', 'g'), ''), 14, '0') ELSE nullif(regexp_replace(split_part(source_file, '_', 1), '[^0-9]', '', 'g'), '') END),3,3)||'.'||substr((CASE WHEN length(nullif(regexp_replace(split_part(source_file, '_', 1), '[^0-9]', '', 'g'), '')) <= 11 THEN lpad(nullif(regexp_replace(split_part(source_file, '_', 1), '[^0-9]', '', 'g'), ''), 11, '0') WHEN length(nullif(regexp_replace(split_part(source_file, '_', 1), '[^0-9]', '', 'g'), '')) <= 14 THEN lpad(nullif(regexp_replace(split_part(source_file, '_', 1), '[^0-9]', '', 'g'), ''), 14, '0') ELSE nullif(regexp_replace(split_part(source_file, '_', 1), '[^0-9]', '', 'g'), '') END),6,3)||'/'||substr((CASE WHEN length(nullif(regexp_replace(split_part(source_file, '_', 1), '[^0-9]', '', 'g'), '')) <= 11 THEN lpad(nullif(regexp_replace(split_part(source_file, '_', 1), '[^0-9]', '', 'g'), ''), 11, '0') WHEN length(nullif(regexp_replace(split_part(source_file, '_', 1), '[^0-9]', '', 'g'), '')) <= 14 THEN lpad(nullif(regexp_replace(split_part(source_file, '_', 1), '[^0-9]', '', 'g'), ''), 14, '0') ELSE nullif(regexp_replace(split_part(source_file, '_', 1), '[^0-9]', '', 'g'), '') END),9,4)||'-'||substr((CASE WHEN length(nullif(regexp_replace(split_part(source_file, '_', 1), '[^0-9]', '', 'g'), '')) <= 11 THEN lpad(nullif(regexp_replace(split_part(source_file, '_', 1), '[^0-9]', '', 'g'), ''), 11, '0') WHEN length(nullif(regexp_replace(split_part(source_file, '_', 1), '[^0-9]', '', 'g'), '')) <= 14 THEN lpad(nullif(regexp_replace(split_part(source_file, '_', 1), '[^0-9]', '', 'g'), ''), 14, '0') ELSE nullif(regexp_replace(split_part(source_file, '_', 1), '[^0-9]', '', 'g'), '') END),13,2) ELSE (CASE WHEN length(nullif(regexp_replace(split_part(source_file, '_', 1), '[^0-9]', '', 'g'), '')) <= 11 THEN lpad(nullif(regexp_replace(split_part(source_file, '_', 1), '[^0-9]', '', 'g'), ''), 11, '0') WHEN length(nullif(regexp_replace(split_part(source_file, '_', 1), '[^0-9]', '', 'g'), '')) <= 14 THEN lpad(nullif(regexp_replace(split_part(source_file, '_', 1), '[^0-9]', '', 'g'), ''), 14, '0') ELSE nullif(regexp_replace(split_part(source_file, '_', 1), '[^0-9]', '', 'g'), '') END) END) AS x FROM portal_sales) WHERE x IS NOT NULL)
