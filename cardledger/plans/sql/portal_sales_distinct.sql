-- Overlapping exports unioned with each sale kept once.
SELECT DISTINCT (CASE length((CASE WHEN length(nullif(regexp_replace(split_part(source_file, '_', 1), '[^0-9]', '', 'g'), '')) <= 11 THEN lpad(nullif(regexp_replace(split_part(source_file, '_', 1), '[^0-9]', '', 'g'), ''), 11, '0') WHEN length(nullif(regexp_replace(split_part(source_file, '_', 1), '[^0-9]', '', 'g'), '')) <= 14 THEN lpad(nullif(regexp_replace(split_part(source_file, '_', 1), '[^0-9]', '', 'g'), ''), 14, '0') ELSE nullif(regexp_replace(split_part(source_file, '_', 1), '[^0-9]', '', 'g'), '') END)) WHEN 11 THEN substr((CASE WHEN length(nullif(regexp_replace(split_part(source_file, '_', 1), '[^0-9]', '', 'g'), '')) <= 11 THEN lpad(nullif(regexp_replace(split_part(source_file, '_', 1), '[^0-9]', '', 'g'), ''), 11, '0') WHEN length(nullif(regexp_replace(split_part(source_file, '_', 1), '[^0-9]', '', 'g'), '')) <= 14 THEN lpad(nullif(regexp_replace(split_part(source_file, '_', 1), '[^0-9]', '', 'g'), ''), 14, '0') ELSE nullif(regexp_replace(split_part(source_file, '_', 1), '[^0-9]', '', 'g'), '') END),1,3)||'.'||substr((CASE WHEN length(nullif(regexp_replace(split_part(source_file, '_', 1), '[^0-9]', '', 'g'), '')) <= 11 THEN lpad(nullif(regexp_replace(split_part(source_file, '_', 1), '[^0-9]', '', 'g'), ''), 11, '0') WHEN length(nullif(regexp_replace(split_part(source_file, '_', 1), '[^0-9]', '', 'g'), '')) <= 14 THEN lpad(nullif(regexp_replace(split_part(source_file, '_', 1), '[^0-9]', '', 'g'), ''), 14, '0') ELSE nullif(regexp_replace(split_part(source_file, '_', 1), '[^0-9]', '', 'g'), '') END),4,3)||'.'||substr((CASE WHEN length(nullif(regexp_replace(split_part(source_file, '_', 1), '[^0-9]', '', 'g'), '')) <= 11 THEN lpad(nullif(regexp_replace(split_part(source_file, '_', 1), '[^0-9]', '', 'g'), ''), 11, '0') WHEN length(nullif(regexp_replace(split_part(source_file, '_', 1), '[^0-9]', '', 'g'), '')) <= 14 THEN lpad(nullif(regexp_replace(split_part(source_file, '_', 1), '[^0-9]', '', 'g'), ''), 14, '0') ELSE nullif(regexp_replace(split_part(source_file, '_', 1), '[^0-9]', '', 'g'), '') END),7,3)||'-'||substr((CASE WHEN length(nullif(regexp_replace(split_part(source_file, '_', 1), '[^0-9]', '', 'g'), '')) <= 11 THEN lpad(nullif(regexp_replace(split_part(source_file, '_', 1), '[^0-9]', '', 'g'), ''), 11, '0') WHEN length(nullif(regexp_replace(split_part(source_file, '_', 1), '[^0-9]', '', 'g'), '')) <= 14 THEN lpad(nullif(regexp_replace(split_part(source_file, '_', 1), '[^0-9]', '', 'g'), ''), 14, '0') ELSE nullif(regexp_replace(split_part(source_file, '_', 1), '[^0-9]', '', 'g'), '') END),10,2) WHEN 14 THEN substr((CASE WHEN length(nullif(regexp_replace(split_part(source_file, '_', 1), '[^0-9]', '', 'g'), '')) <= 11 THEN lpad(nullif(regexp_replace(split_part(source_file, '_', 1), '[^0-9]', '', 'g'), ''), 11, '0') WHEN length(nullif(regexp_replace(split_part(source_file, '_', 1), '[^0-9]', '', 'g'), '')) <= 14 THEN lpad(nullif(regexp_replace(split_part(source_file, '_', 1), '[^0-9]', '', 'g'), ''), 14, '0') ELSE nullif(regexp_replace(split_part(source_file, '_', 1), '[^0-9]', '', 'g'), '') END),1,2)||'.'||substr((CASE WHEN length(nullif(regexp_replace(split_part(source_file, '_', 1), '[^0-9]', '', 'g'), '')) <= 11 THEN lpad(nullif(regexp_replace(split_part(source_file, '_', 1), '[^0-9]', '', 'g'), ''), 11, '0') WHEN length(nullif(regexp_replace(split_part(source_file, '_', 1), '[^0-9]', '', 'g'), '')) <= 14 THEN lpad(nullif(regexp_replace(split_part(source_file, '_', 1), '[^0-9]', '', 'g'), ''), 14, '0') ELSE nullif(regexp_replace(split_part(source_file, '_', 1), '[^0-9]', '', 'g'), '') END),3,3)||'.'||substr((CASE WHEN length(nullif(regexp_replace(split_part(source_file, '_', 1), '[^0-9]', '', 'g'), '')) <= 11 THEN lpad(nullif(regexp_replace(split_part(source_file, '_', 1), '[^0-9]', '', 'g'), ''), 11, '0') WHEN length(nullif(regexp_replace(split_part(source_file, '_', 1), '[^0-9]', '', 'g'), '')) <= 14 THEN lpad(nullif(regexp_replace(split_part(source_file, '_', 1), '[^0-9]', '', 'g'), ''), 14, '0') ELSE nullif(regexp_replace(split_part(source_file, '_', 1), '[^0-9]', '', 'g'), '') END),6,3)||'/'||substr((CASE WHEN length(nullif(regexp_replace(split_part(source_file, '_', 1), '[^0-9]', '', 'g'), '')) <= 11 THEN lpad(nullif(regexp_replace(split_part(source_file, '_', 1), '[^0-9]', '', 'g'), ''), 11, '0') WHEN length(nullif(regexp_replace(split_part(source_file, '_', 1), '[^0-9]', '', 'g'), '')) <= 14 THEN lpad(nullif(regexp_replace(split_part(source_file, '_', 1), '[^0-9]', '', 'g'), ''), 14, '0') ELSE nullif(regexp_replace(split_part(source_file, '_', 1), '[^0-9]', '', 'g'), '') END),9,4)||'-'||substr((CASE WHEN length(nullif(regexp_replace(split_part(source_file, '_', 1), '[^0-9]', '', 'g'), '')) <= 11 THEN lpad(nullif(regexp_replace(split_part(source_file, '_', 1), '[^0-9]', '', 'g'), ''), 11, '0') WHEN length(nullif(regexp_replace(split_part(source_file, '_', 1), '[^0-9]', '', 'g'), '')) <= 14 THEN lpad(nullif(regexp_replace(split_part(source_file, '_', 1), '[^0-9]', '', 'g'), ''), 14, '0') ELSE nullif(regexp_replace(split_part(source_file, '_', 1), '[^0-9]', '', 'g'), '') END),13,2) ELSE (CASE WHEN length(nullif(regexp_replace(split_part(source_file, '_', 1), '[^0-9]', '', 'g'), '')) <= 11 THEN lpad(nullif(regexp_replace(split_part(source_file, '_', 1), '[^0-9]', '', 'g'), ''), 11, '0') WHEN length(nullif(regexp_replace(split_part(source_file, '_', 1), '[^0-9]', '', 'g'), '')) <= 14 THEN lpad(nullif(regexp_replace(split_part(source_file, '_', 1), '[^0-9]', '', 'g'), ''), 14, '0') ELSE nullif(regexp_replace(split_part(source_file, '_', 1), '[^0-9]', '', 'g'), '') END) END) AS merchant_tax_id, pdv, date_time, method_text, amount_text, instalments_text, status, brand, nsu, nsu_host, card, return_code, sale_id, capture_mode, advance_eligible FROM portal_sales
