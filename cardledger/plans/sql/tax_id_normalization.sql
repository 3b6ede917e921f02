-- Every distinct raw tax id text conformed to one masked form.
WITH raw AS (
  SELECT tax_id AS raw FROM merchants UNION SELECT tax_id FROM stock_list
  UNION SELECT merchant_tax_id FROM acquirer_report UNION SELECT tax_id FROM ledger_history)
SELECT raw, nullif(regexp_replace(raw, '[^0-9]', '', 'g'), '') AS digits, (CASE length((CASE WHEN length(nullif(regexp_replace(raw, '[^0-9]', '', 'g'), '')) <= 11 THEN lpad(nullif(regexp_replace(raw, '[^0-9]', '', 'g'), ''), 11, '0') WHEN length(nullif(regexp_replace(raw, '[^0-9]', '', 'g'), '')) <= 14 THEN lpad(nullif(regexp_replace(raw, '[^0-9]', '', 'g'), ''), 14, '0') ELSE nullif(regexp_replace(raw, '[^0-9]', '', 'g'), '') END)) WHEN 11 THEN substr((CASE WHEN length(nullif(regexp_replace(raw, '[^0-9]', '', 'g'), '')) <= 11 THEN lpad(nullif(regexp_replace(raw, '[^0-9]', '', 'g'), ''), 11, '0') WHEN length(nullif(regexp_replace(raw, '[^0-9]', '', 'g'), '')) <= 14 THEN lpad(nullif(regexp_replace(raw, '[^0-9]', '', 'g'), ''), 14, '0') ELSE nullif(regexp_replace(raw, '[^0-9]', '', 'g'), '') END),1,3)||'.'||substr((CASE WHEN length(nullif(regexp_replace(raw, '[^0-9]', '', 'g'), '')) <= 11 THEN lpad(nullif(regexp_replace(raw, '[^0-9]', '', 'g'), ''), 11, '0') WHEN length(nullif(regexp_replace(raw, '[^0-9]', '', 'g'), '')) <= 14 THEN lpad(nullif(regexp_replace(raw, '[^0-9]', '', 'g'), ''), 14, '0') ELSE nullif(regexp_replace(raw, '[^0-9]', '', 'g'), '') END),4,3)||'.'||substr((CASE WHEN length(nullif(regexp_replace(raw, '[^0-9]', '', 'g'), '')) <= 11 THEN lpad(nullif(regexp_replace(raw, '[^0-9]', '', 'g'), ''), 11, '0') WHEN length(nullif(regexp_replace(raw, '[^0-9]', '', 'g'), '')) <= 14 THEN lpad(nullif(regexp_replace(raw, '[^0-9]', '', 'g'), ''), 14, '0') ELSE nullif(regexp_replace(raw, '[^0-9]', '', 'g'), '') END),7,3)||'-'||substr((CASE WHEN length(nullif(regexp_replace(raw, '[^0-9]', '', 'g'), '')) <= 11 THEN lpad(nullif(regexp_replace(raw, '[^0-9]', '', 'g'), ''), 11, '0') WHEN length(nullif(regexp_replace(raw, '[^0-9]', '', 'g'), '')) <= 14 THEN lpad(nullif(regexp_replace(raw, '[^0-9]', '', 'g'), ''), 14, '0') ELSE nullif(regexp_replace(raw, '[^0-9]', '', 'g'), '') END),10,2) WHEN 14 THEN substr((CASE WHEN length(nullif(regexp_replace(raw, '[^0-9]', '', 'g'), '')) <= 11 THEN lpad(nullif(regexp_replace(raw, '[^0-9]', '', 'g'), ''), 11, '0') WHEN length(nullif(regexp_replace(raw, '[^0-9]', '', 'g'), '')) <= 14 THEN lpad(nullif(regexp_replace(raw, '[^0-9]', '', 'g'), ''), 14, '0') ELSE nullif(regexp_replace(raw, '[^0-9]', '', 'g'), '') END),1,2)||'.'||substr((CASE WHEN length(nullif(regexp_replace(raw, '[^0-9]', '', 'g'), '')) <= 11 THEN lpad(nullif(regexp_replace(raw, '[^0-9]', '', 'g'), ''), 11, '0') WHEN length(nullif(regexp_replace(raw, '[^0-9]', '', 'g'), '')) <= 14 THEN lpad(nullif(regexp_replace(raw, '[^0-9]', '', 'g'), ''), 14, '0') ELSE nullif(regexp_replace(raw, '[^0-9]', '', 'g'), '') END),3,3)||'.'||substr((CASE WHEN length(nullif(regexp_replace(raw, '[^0-9]', '', 'g'), '')) <= 11 THEN lpad(nullif(regexp_replace(raw, '[^0-9]', '', 'g'), ''), 11, '0') WHEN length(nullif(regexp_replace(raw, '[^0-9]', '', 'g'), '')) <= 14 THEN lpad(nullif(regexp_replace(raw, '[^0-9]', '', 'g'), ''), 14, '0') ELSE nullif(regexp_replace(raw, '[^0-9]', '', 'g'), '') END),6,3)||'/'||substr((CASE WHEN length(nullif(regexp_replace(raw, '[^0-9]', '', 'g'), '')) <= 11 THEN lpad(nullif(regexp_replace(raw, '[^0-9]', '', 'g'), ''), 11, '0') WHEN length(nullif(regexp_replace(raw, '[^0-9]', '', 'g'), '')) <= 14 THEN lpad(nullif(regexp_replace(raw, '[^0-9]', '', 'g'), ''), 14, '0') ELSE nullif(regexp_replace(raw, '[^0-9]', '', 'g'), '') END),9,4)||'-'||substr((CASE WHEN length(nullif(regexp_replace(raw, '[^0-9]', '', 'g'), '')) <= 11 THEN lpad(nullif(regexp_replace(raw, '[^0-9]', '', 'g'), ''), 11, '0') WHEN length(nullif(regexp_replace(raw, '[^0-9]', '', 'g'), '')) <= 14 THEN lpad(nullif(regexp_replace(raw, '[^0-9]', '', 'g'), ''), 14, '0') ELSE nullif(regexp_replace(raw, '[^0-9]', '', 'g'), '') END),13,2) ELSE (CASE WHEN length(nullif(regexp_replace(raw, '[^0-9]', '', 'g'), '')) <= 11 THEN lpad(nullif(regexp_replace(raw, '[^0-9]', '', 'g'), ''), 11, '0') WHEN length(nullif(regexp_replace(raw, '[^0-9]', '', 'g'), '')) <= 14 THEN lpad(nullif(regexp_replace(raw, '[^0-9]', '', 'g'), ''), 14, '0') ELSE nullif(regexp_replace(raw, '[^0-9]', '', 'g'), '') END) END) AS tax_id,
  CASE WHEN nullif(regexp_replace(raw, '[^0-9]', '', 'g'), '') IS NULL THEN NULL WHEN length((CASE WHEN length(nullif(regexp_replace(raw, '[^0-9]', '', 'g'), '')) <= 11 THEN lpad(nullif(regexp_replace(raw, '[^0-9]', '', 'g'), ''), 11, '0') WHEN length(nullif(regexp_replace(raw, '[^0-9]', '', 'g'), '')) <= 14 THEN lpad(nullif(regexp_replace(raw, '[^0-9]', '', 'g'), ''), 14, '0') ELSE nullif(regexp_replace(raw, '[^0-9]', '', 'g'), '') END)) = 11 THEN 'CPF'
       WHEN length((CASE WHEN length(nullif(regexp_replace(raw, '[^0-9]', '', 'g'), '')) <= 11 THEN lpad(nullif(regexp_replace(raw, '[^0-9]', '', 'g'), ''), 11, '0') WHEN length(nullif(regexp_replace(raw, '[^0-9]', '', 'g'), '')) <= 14 THEN lpad(nullif(regexp_replace(raw, '[^0-9]', '', 'g'), ''), 14, '0') ELSE nullif(regexp_replace(raw, '[^0-9]', '', 'g'), '') END)) = 14 THEN 'CNPJ' ELSE 'other' END AS kind
FROM raw WHERE raw IS NOT NULL
