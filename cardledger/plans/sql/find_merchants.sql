-- Merchants found per search term by id, id fragment or, failing that, name fragment.
WITH terms(term) AS (VALUES ('55123987000909'), ('123987'), ('000001'), ('exemplar'), ('Padaria')),
m AS (SELECT (CASE length((CASE WHEN length(nullif(regexp_replace(tax_id, '[^0-9]', '', 'g'), '')) <= 11 THEN lpad(nullif(regexp_replace(tax_id, '[^0-9]', '', 'g'), ''), 11, '0') WHEN length(nullif(regexp_replace(tax_id, '[^0-9]', '', 'g'), '')) <= 14 THEN lpad(nullif(regexp_replace(tax_id, '[^0-9]', '', 'g'), ''), 14, '0') ELSE nullif(regexp_replace(tax_id, '[^0-9]', '', 'g'), '') END)) WHEN 11 THEN substr((CASE WHEN length(nullif(regexp_replace(tax_id, '[^0-9]', '', 'g'), '')) <= 11 THEN lpad(nullif(regexp_replace(tax_id, '[^0-9]', '', 'g'), ''), 11, '0') WHEN length(nullif(regexp_replace(tax_id, '[^0-9]', '', 'g'), '')) <= 14 THEN lpad(nullif(regexp_replace(tax_id, '[^0-9]', '', 'g'), ''), 14, '0') ELSE nullif(regexp_replace(tax_id, '[^0-9]', '', 'g'), '') END),1,3)||'.'||substr((CASE WHEN length(nullif(regexp_replace(tax_id, '[^0-9]', '', 'g'), '')) <= 11 THEN lpad(nullif(regexp_replace(tax_id, '[^0-9]', '', 'g'), ''), 11, '0') WHEN length(nullif(regexp_replace(tax_id, '[^0-9]', '', 'g'), '')) <= 14 THEN lpad(nullif(regexp_replace(tax_id, '[^0-9]', '', 'g'), ''), 14, '0') ELSE nullif(regexp_replace(tax_id, '[^0-9]', '', 'g'), '') END),4,3)||'.'||substr((CASE WHEN length(nullif(regexp_replace(tax_id, '[^0-9]', '', 'g'), '')) <= 11 THEN lpad(nullif(regexp_replace(tax_id, '[^0-9]', '', 'g'), ''), 11, '0') WHEN length(nullif(regexp_replace(tax_id, '[^0-9]', '', 'g'), '')) <= 14 THEN lpad(nullif(regexp_replace(tax_id, '[^0-9]', '', 'g'), ''), 14, '0') ELSE nullif(regexp_replace(tax_id, '[^0-9]', '', 'g'), '') END),7,3)||'-'||substr((CASE WHEN length(nullif(regexp_replace(tax_id, '[^0-9]', '', 'g'), '')) <= 11 THEN lpad(nullif(regexp_replace(tax_id, '[^0-9]', '', 'g'), ''), 11, '0') WHEN length(nullif(regexp_replace(tax_id, '[^0-9]', '', 'g'), '')) <= 14 THEN lpad(nullif(regexp_replace(tax_id, '[^0-9]', '', 'g'), ''), 14, '0') ELSE nullif(regexp_replace(tax_id, '[^0-9]', '', 'g'), '') END),10,2) WHEN 14 THEN substr((CASE WHEN length(nullif(regexp_replace(tax_id, '[^0-9]', '', 'g'), '')) <= 11 THEN lpad(nullif(regexp_replace(tax_id, '[^0-9]', '', 'g'), ''), 11, '0') WHEN length(nullif(regexp_replace(tax_id, '[^0-9]', '', 'g'), '')) <= 14 THEN lpad(nullif(regexp_replace(tax_id, '[^0-9]', '', 'g'), ''), 14, '0') ELSE nullif(regexp_replace(tax_id, '[^0-9]', '', 'g'), '') END),1,2)||'.'||substr((CASE WHEN length(nullif(regexp_replace(tax_id, '[^0-9]', '', 'g'), '')) <= 11 THEN lpad(nullif(regexp_replace(tax_id, '[^0-9]', '', 'g'), ''), 11, '0') WHEN length(nullif(regexp_replace(tax_id, '[^0-9]', '', 'g'), '')) <= 14 THEN lpad(nullif(regexp_replace(tax_id, '[^0-9]', '', 'g'), ''), 14, '0') ELSE nullif(regexp_replace(tax_id, '[^0-9]', '', 'g'), '') END),3,3)||'.'||substr((CASE WHEN length(nullif(regexp_replace(tax_id, '[^0-9]', '', 'g'), '')) <= 11 THEN lpad(nullif(regexp_replace(tax_id, '[^0-9]', '', 'g'), ''), 11, '0') WHEN length(nullif(regexp_replace(tax_id, '[^0-9]', '', 'g'), '')) <= 14 THEN lpad(nullif(regexp_replace(tax_id, '[^0-9]', '', 'g'), ''), 14, '0') ELSE nullif(regexp_replace(tax_id, '[^0-9]', '', 'g'), '') END),6,3)||'/'||substr((CASE WHEN length(nullif(regexp_replace(tax_id, '[^0-9]', '', 'g'), '')) <= 11 THEN lpad(nullif(regexp_replace(tax_id, '[^0-9]', '', 'g'), ''), 11, '0') WHEN length(nullif(regexp_replace(tax_id, '[^0-9]', '', 'g'), '')) <= 14 THEN lpad(nullif(regexp_replace(tax_id, '[^0-9]', '', 'g'), ''), 14, '0') ELSE nullif(regexp_replace(tax_id, '[^0-9]', '', 'g'), '') END),9,4)||'-'||substr((CASE WHEN length(nullif(regexp_replace(tax_id, '[^0-9]', '', 'g'), '')) <= 11 THEN lpad(nullif(regexp_replace(tax_id, '[^0-9]', '', 'g'), ''), 11, '0') WHEN length(nullif(regexp_replace(tax_id, '[^0-9]', '', 'g'), '')) <= 14 THEN lpad(nullif(regexp_replace(tax_id, '[^0-9]', '', 'g'), ''), 14, '0') ELSE nullif(regexp_replace(tax_id, '[^0-9]', '', 'g'), '') END),13,2) ELSE (CASE WHEN length(nullif(regexp_replace(tax_id, '[^0-9]', '', 'g'), '')) <= 11 THEN lpad(nullif(regexp_replace(tax_id, '[^0-9]', '', 'g'), ''), 11, '0') WHEN length(nullif(regexp_replace(tax_id, '[^0-9]', '', 'g'), '')) <= 14 THEN lpad(nullif(regexp_replace(tax_id, '[^0-9]', '', 'g'), ''), 14, '0') ELSE nullif(regexp_replace(tax_id, '[^0-9]', '', 'g'), '') END) END) AS tax_id, nullif(regexp_replace(tax_id, '[^0-9]', '', 'g'), '') AS d, lower(name) AS lname FROM merchants),
hits AS (
  SELECT term, tax_id, coalesce(contains(d, term), false) AS by_id, coalesce(contains(lname, lower(term)), false) AS by_name
  FROM terms, m),
has_id AS (SELECT term, bool_or(by_id) AS any_id FROM hits GROUP BY term)
SELECT h.term, h.tax_id, count(*)::BIGINT AS hits
FROM hits h JOIN has_id USING (term)
WHERE (any_id AND by_id) OR (NOT any_id AND by_name)
GROUP BY h.term, h.tax_id
