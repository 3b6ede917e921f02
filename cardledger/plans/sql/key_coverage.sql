-- Row counts per tax id on both sides of the enrichment join.
WITH l AS (SELECT tax_id, count(*) AS n FROM (SELECT (CASE length((CASE WHEN length(nullif(regexp_replace(nullif(regexp_replace(tax_id, '[^0-9]', '', 'g'), ''), '^0+', ''), '')) <= 11 THEN lpad(nullif(regexp_replace(nullif(regexp_replace(tax_id, '[^0-9]', '', 'g'), ''), '^0+', ''), ''), 11, '0') WHEN length(nullif(regexp_replace(nullif(regexp_replace(tax_id, '[^0-9]', '', 'g'), ''), '^0+', ''), '')) <= 14 THEN lpad(nullif(regexp_replace(nullif(regexp_replace(tax_id, '[^0-9]', '', 'g'), ''), '^0+', ''), ''), 14, '0') ELSE nullif(regexp_replace(nullif(regexp_replace(tax_id, '[^0-9]', '', 'g'), ''), '^0+', ''), '') END)) WHEN 11 THEN substr((CASE WHEN length(nullif(regexp_replace(nullif(regexp_replace(tax_id, '[^0-9]', '', 'g'), ''), '^0+', ''), '')) <= 11 THEN lpad(nullif(regexp_replace(nullif(regexp_replace(tax_id, '[^0-9]', '', 'g'), ''), '^0+', ''), ''), 11, '0') WHEN length(nullif(regexp_replace(nullif(regexp_replace(tax_id, '[^0-9]', '', 'g'), ''), '^0+', ''), '')) <= 14 THEN lpad(nullif(regexp_replace(nullif(regexp_replace(tax_id, '[^0-9]', '', 'g'), ''), '^0+', ''), ''), 14, '0') ELSE nullif(regexp_replace(nullif(regexp_replace(tax_id, '[^0-9]', '', 'g'), ''), '^0+', ''), '') END),1,3)||'.'||substr((CASE WHEN length(nullif(regexp_replace(nullif(regexp_replace(tax_id, '[^0-9]', '', 'g'), ''), '^0+', ''), '')) <= 11 THEN lpad(nullif(regexp_replace(nullif(regexp_replace(tax_id, '[^0-9]', '', 'g'), ''), '^0+', ''), ''), 11, '0') WHEN length(nullif(regexp_replace(nullif(regexp_replace(tax_id, '[^0-9]', '', 'g'), ''), '^0+', ''), '')) <= 14 THEN lpad(nullif(regexp_replace(nullif(regexp_replace(tax_id, '[^0-9]', '', 'g'), ''), '^0+', ''), ''), 14, '0') ELSE nullif(regexp_replace(nullif(regexp_replace(tax_id, '[^0-9]', '', 'g'), ''), '^0+', ''), '') END),4,3)||'.'||substr((CASE WHEN length(nullif(regexp_replace(nullif(regexp_replace(tax_id, '[^0-9]', '', 'g'), ''), '^0+', ''), '')) <= 11 THEN lpad(nullif(regexp_replace(nullif(regexp_replace(tax_id, '[^0-9]', '', 'g'), ''), '^0+', ''), ''), 11, '0') WHEN length(nullif(regexp_replace(nullif(regexp_replace(tax_id, '[^0-9]', '', 'g'), ''), '^0+', ''), '')) <= 14 THEN lpad(nullif(regexp_replace(nullif(regexp_replace(tax_id, '[^0-9]', '', 'g'), ''), '^0+', ''), ''), 14, '0') ELSE nullif(regexp_replace(nullif(regexp_replace(tax_id, '[^0-9]', '', 'g'), ''), '^0+', ''), '') END),7,3)||'-'||substr((CASE WHEN length(nullif(regexp_replace(nullif(regexp_replace(tax_id, '[^0-9]', '', 'g'), ''), '^0+', ''), '')) <= 11 THEN lpad(nullif(regexp_replace(nullif(regexp_replace(tax_id, '[^0-9]', '', 'g'), ''), '^0+', ''), ''), 11, '0') WHEN length(nullif(regexp_replace(nullif(regexp_replace(tax_id, '[^0-9]', '', 'g'), ''), '^0+', ''), '')) <= 14 THEN lpad(nullif(regexp_replace(nullif(regexp_replace(tax_id, '[^0-9]', '', 'g'), ''), '^0+', ''), ''), 14, '0') ELSE nullif(regexp_replace(nullif(regexp_replace(tax_id, '[^0-9]', '', 'g'), ''), '^0+', ''), '') END),10,2) WHEN 14 THEN substr((CASE WHEN length(nullif(regexp_replace(nullif(regexp_replace(tax_id, '[^0-9]', '', 'g'), ''), '^0+', ''), '')) <= 11 THEN lpad(nullif(regexp_replace(nullif(regexp_replace(tax_id, '[^0-9]', '', 'g'), ''), '^0+', ''), ''), 11, '0') WHEN length(nullif(regexp_replace(nullif(regexp_replace(tax_id, '[^0-9]', '', 'g'), ''), '^0+', ''), '')) <= 14 THEN lpad(nullif(regexp_replace(nullif(regexp_replace(tax_id, '[^0-9]', '', 'g'), ''), '^0+', ''), ''), 14, '0') ELSE nullif(regexp_replace(nullif(regexp_replace(tax_id, '[^0-9]', '', 'g'), ''), '^0+', ''), '') END),1,2)||'.'||substr((CASE WHEN length(nullif(regexp_replace(nullif(regexp_replace(tax_id, '[^0-9]', '', 'g'), ''), '^0+', ''), '')) <= 11 THEN lpad(nullif(regexp_replace(nullif(regexp_replace(tax_id, '[^0-9]', '', 'g'), ''), '^0+', ''), ''), 11, '0') WHEN length(nullif(regexp_replace(nullif(regexp_replace(tax_id, '[^0-9]', '', 'g'), ''), '^0+', ''), '')) <= 14 THEN lpad(nullif(regexp_replace(nullif(regexp_replace(tax_id, '[^0-9]', '', 'g'), ''), '^0+', ''), ''), 14, '0') ELSE nullif(regexp_replace(nullif(regexp_replace(tax_id, '[^0-9]', '', 'g'), ''), '^0+', ''), '') END),3,3)||'.'||substr((CASE WHEN length(nullif(regexp_replace(nullif(regexp_replace(tax_id, '[^0-9]', '', 'g'), ''), '^0+', ''), '')) <= 11 THEN lpad(nullif(regexp_replace(nullif(regexp_replace(tax_id, '[^0-9]', '', 'g'), ''), '^0+', ''), ''), 11, '0') WHEN length(nullif(regexp_replace(nullif(regexp_replace(tax_id, '[^0-9]', '', 'g'), ''), '^0+', ''), '')) <= 14 THEN lpad(nullif(regexp_replace(nullif(regexp_replace(tax_id, '[^0-9]', '', 'g'), ''), '^0+', ''), ''), 14, '0') ELSE nullif(regexp_replace(nullif(regexp_replace(tax_id, '[^0-9]', '', 'g'), ''), '^0+', ''), '') END),6,3)||'/'||substr((CASE WHEN length(nullif(regexp_replace(nullif(regexp_replace(tax_id, '[^0-9]', '', 'g'), ''), '^0+', ''), '')) <= 11 THEN lpad(nullif(regexp_replace(nullif(regexp_replace(tax_id, '[^0-9]', '', 'g'), ''), '^0+', ''), ''), 11, '0') WHEN length(nullif(regexp_replace(nullif(regexp_replace(tax_id, '[^0-9]', '', 'g'), ''), '^0+', ''), '')) <= 14 THEN lpad(nullif(regexp_replace(nullif(regexp_replace(tax_id, '[^0-9]', '', 'g'), ''), '^0+', ''), ''), 14, '0') ELSE nullif(regexp_replace(nullif(regexp_replace(tax_id, '[^0-9]', '', 'g'), ''), '^0+', ''), '') END),9,4)||'-'||substr((CASE WHEN length(nullif(regexp_replace(nullif(regexp_replace(tax_id, '[^0-9]', '', 'g'), ''), '^0+', ''), '')) <= 11 THEN lpad(nullif(regexp_replace(nullif(regexp_replace(tax_id, '[^0-9]', '', 'g'), ''), '^0+', ''), ''), 11, '0') WHEN length(nullif(regexp_replace(nullif(regexp_replace(tax_id, '[^0-9]', '', 'g'), ''), '^0+', ''), '')) <= 14 THEN lpad(nullif(regexp_replace(nullif(regexp_replace(tax_id, '[^0-9]', '', 'g'), ''), '^0+', ''), ''), 14, '0') ELSE nullif(regexp_replace(nullif(regexp_replace(tax_id, '[^0-9]', '', 'g'), ''), '^0+', ''), '') END),13,2) ELSE (CASE WHEN length(nullif(regexp_replace(nullif(regexp_replace(tax_id, '[^0-9]', '', 'g'), ''), '^0+', ''), '')) <= 11 THEN lpad(nullif(regexp_replace(nullif(regexp_replace(tax_id, '[^0-9]', '', 'g'), ''), '^0+', ''), ''), 11, '0') WHEN length(nullif(regexp_replace(nullif(regexp_replace(tax_id, '[^0-9]', '', 'g'), ''), '^0+', ''), '')) <= 14 THEN lpad(nullif(regexp_replace(nullif(regexp_replace(tax_id, '[^0-9]', '', 'g'), ''), '^0+', ''), ''), 14, '0') ELSE nullif(regexp_replace(nullif(regexp_replace(tax_id, '[^0-9]', '', 'g'), ''), '^0+', ''), '') END) END) AS tax_id FROM (WITH rec AS (
  SELECT source_file, line_no, line,
         substr(line, 8, 14) AS f_tax, substr(line, 22, 12) AS f_id, substr(line, 34, 8) AS f_date,
         substr(line, 48, 1) AS f_method, substr(line, 49, 2) AS f_brand, substr(line, 51, 10) AS f_gross,
         substr(line, 91, 2) AS f_inst
  FROM settlement_lines WHERE substr(line, 1, 1) IN ('1', '5')
), typed AS (
  SELECT source_file, line_no,
    CASE WHEN regexp_full_match(f_date, '[0-9]{8}') THEN try_strptime(f_date, '%Y%m%d')::DATE END AS date,
    CASE f_brand WHEN '01' THEN 'VISA' WHEN '02' THEN 'MASTERCARD' WHEN '03' THEN 'VISA ELECTRON'
      WHEN '04' THEN 'MAESTRO' WHEN '12' THEN 'ELO CRÉDITO' WHEN '13' THEN 'ELO DÉBITO'
      WHEN '16' THEN 'AMERICAN EXPRESS' WHEN '19' THEN 'HIPERCARD' WHEN '20' THEN 'HIPER'
      WHEN '55' THEN 'TICKET RESTAURANTE' WHEN '56' THEN 'TICKET ALIMENTACAO' WHEN '57' THEN 'TICKET CULTURA'
      WHEN '58' THEN 'TICKET' WHEN '65' THEN 'VR AUTO' WHEN '66' THEN 'VR ALIMENTACAO' WHEN '67' THEN 'VR REFEICAO'
      WHEN '68' THEN 'VR CULTURA' WHEN '84' THEN 'SODEXO ALIMENTAC' WHEN '85' THEN 'SODEXO REFEICAO'
      WHEN '86' THEN 'SODEXO COMBUSTIVEL' WHEN '87' THEN 'SODEXO CULTURA' WHEN '88' THEN 'SODEXO GIFT'
      WHEN '89' THEN 'SODEXO PREMIUM' ELSE f_brand END AS brand,
    CASE WHEN regexp_full_match(f_gross, '[0-9]{10}') THEN (f_gross::DECIMAL(12,0) / 100)::DECIMAL(18,2) END AS amount,
    trim(f_tax) AS tax_id,
    NULL::VARCHAR AS name,
    CASE f_method WHEN '0' THEN 'Não se aplica' WHEN '1' THEN 'Crédito' WHEN '2' THEN 'Débito' ELSE f_method END AS method,
    CASE WHEN regexp_full_match(f_inst, '[0-9]+') THEN f_inst::INTEGER END AS instalments,
    nullif(regexp_replace(trim(f_id), '^0+', ''), '') AS txn_id
  FROM rec
)
SELECT date, brand, amount, tax_id, name, method, instalments, txn_id
FROM (SELECT *, row_number() OVER (PARTITION BY txn_id ORDER BY source_file, line_no) AS rn FROM typed)
WHERE rn = 1
)) WHERE tax_id IS NOT NULL GROUP BY tax_id),
r AS (SELECT tax_id, count(*) AS n FROM (SELECT (CASE length((CASE WHEN length(nullif(regexp_replace(tax_id, '[^0-9]', '', 'g'), '')) <= 11 THEN lpad(nullif(regexp_replace(tax_id, '[^0-9]', '', 'g'), ''), 11, '0') WHEN length(nullif(regexp_replace(tax_id, '[^0-9]', '', 'g'), '')) <= 14 THEN lpad(nullif(regexp_replace(tax_id, '[^0-9]', '', 'g'), ''), 14, '0') ELSE nullif(regexp_replace(tax_id, '[^0-9]', '', 'g'), '') END)) WHEN 11 THEN substr((CASE WHEN length(nullif(regexp_replace(tax_id, '[^0-9]', '', 'g'), '')) <= 11 THEN lpad(nullif(regexp_replace(tax_id, '[^0-9]', '', 'g'), ''), 11, '0') WHEN length(nullif(regexp_replace(tax_id, '[^0-9]', '', 'g'), '')) <= 14 THEN lpad(nullif(regexp_replace(tax_id, '[^0-9]', '', 'g'), ''), 14, '0') ELSE nullif(regexp_replace(tax_id, '[^0-9]', '', 'g'), '') END),1,3)||'.'||substr((CASE WHEN length(nullif(regexp_replace(tax_id, '[^0-9]', '', 'g'), '')) <= 11 THEN lpad(nullif(regexp_replace(tax_id, '[^0-9]', '', 'g'), ''), 11, '0') WHEN length(nullif(regexp_replace(tax_id, '[^0-9]', '', 'g'), '')) <= 14 THEN lpad(nullif(regexp_replace(tax_id, '[^0-9]', '', 'g'), ''), 14, '0') ELSE nullif(regexp_replace(tax_id, '[^0-9]', '', 'g'), '') END),4,3)||'.'||substr((CASE WHEN length(nullif(regexp_replace(tax_id, '[^0-9]', '', 'g'), '')) <= 11 THEN lpad(nullif(regexp_replace(tax_id, '[^0-9]', '', 'g'), ''), 11, '0') WHEN length(nullif(regexp_replace(tax_id, '[^0-9]', '', 'g'), '')) <= 14 THEN lpad(nullif(regexp_replace(tax_id, '[^0-9]', '', 'g'), ''), 14, '0') ELSE nullif(regexp_replace(tax_id, '[^0-9]', '', 'g'), '') END),7,3)||'-'||substr((CASE WHEN length(nullif(regexp_replace(tax_id, '[^0-9]', '', 'g'), '')) <= 11 THEN lpad(nullif(regexp_replace(tax_id, '[^0-9]', '', 'g'), ''), 11, '0') WHEN length(nullif(regexp_replace(tax_id, '[^0-9]', '', 'g'), '')) <= 14 THEN lpad(nullif(regexp_replace(tax_id, '[^0-9]', '', 'g'), ''), 14, '0') ELSE nullif(regexp_replace(tax_id, '[^0-9]', '', 'g'), '') END),10,2) WHEN 14 THEN substr((CASE WHEN length(nullif(regexp_replace(tax_id, '[^0-9]', '', 'g'), '')) <= 11 THEN lpad(nullif(regexp_replace(tax_id, '[^0-9]', '', 'g'), ''), 11, '0') WHEN length(nullif(regexp_replace(tax_id, '[^0-9]', '', 'g'), '')) <= 14 THEN lpad(nullif(regexp_replace(tax_id, '[^0-9]', '', 'g'), ''), 14, '0') ELSE nullif(regexp_replace(tax_id, '[^0-9]', '', 'g'), '') END),1,2)||'.'||substr((CASE WHEN length(nullif(regexp_replace(tax_id, '[^0-9]', '', 'g'), '')) <= 11 THEN lpad(nullif(regexp_replace(tax_id, '[^0-9]', '', 'g'), ''), 11, '0') WHEN length(nullif(regexp_replace(tax_id, '[^0-9]', '', 'g'), '')) <= 14 THEN lpad(nullif(regexp_replace(tax_id, '[^0-9]', '', 'g'), ''), 14, '0') ELSE nullif(regexp_replace(tax_id, '[^0-9]', '', 'g'), '') END),3,3)||'.'||substr((CASE WHEN length(nullif(regexp_replace(tax_id, '[^0-9]', '', 'g'), '')) <= 11 THEN lpad(nullif(regexp_replace(tax_id, '[^0-9]', '', 'g'), ''), 11, '0') WHEN length(nullif(regexp_replace(tax_id, '[^0-9]', '', 'g'), '')) <= 14 THEN lpad(nullif(regexp_replace(tax_id, '[^0-9]', '', 'g'), ''), 14, '0') ELSE nullif(regexp_replace(tax_id, '[^0-9]', '', 'g'), '') END),6,3)||'/'||substr((CASE WHEN length(nullif(regexp_replace(tax_id, '[^0-9]', '', 'g'), '')) <= 11 THEN lpad(nullif(regexp_replace(tax_id, '[^0-9]', '', 'g'), ''), 11, '0') WHEN length(nullif(regexp_replace(tax_id, '[^0-9]', '', 'g'), '')) <= 14 THEN lpad(nullif(regexp_replace(tax_id, '[^0-9]', '', 'g'), ''), 14, '0') ELSE nullif(regexp_replace(tax_id, '[^0-9]', '', 'g'), '') END),9,4)||'-'||substr((CASE WHEN length(nullif(regexp_replace(tax_id, '[^0-9]', '', 'g'), '')) <= 11 THEN lpad(nullif(regexp_replace(tax_id, '[^0-9]', '', 'g'), ''), 11, '0') WHEN length(nullif(regexp_replace(tax_id, '[^0-9]', '', 'g'), '')) <= 14 THEN lpad(nullif(regexp_replace(tax_id, '[^0-9]', '', 'g'), ''), 14, '0') ELSE nullif(regexp_replace(tax_id, '[^0-9]', '', 'g'), '') END),13,2) ELSE (CASE WHEN length(nullif(regexp_replace(tax_id, '[^0-9]', '', 'g'), '')) <= 11 THEN lpad(nullif(regexp_replace(tax_id, '[^0-9]', '', 'g'), ''), 11, '0') WHEN length(nullif(regexp_replace(tax_id, '[^0-9]', '', 'g'), '')) <= 14 THEN lpad(nullif(regexp_replace(tax_id, '[^0-9]', '', 'g'), ''), 14, '0') ELSE nullif(regexp_replace(tax_id, '[^0-9]', '', 'g'), '') END) END) AS tax_id FROM merchants) WHERE tax_id IS NOT NULL GROUP BY tax_id)
SELECT coalesce(l.tax_id, r.tax_id) AS tax_id, coalesce(l.n, 0)::BIGINT AS txn_rows, coalesce(r.n, 0)::BIGINT AS registry_rows,
  (CASE WHEN coalesce(r.n, 0) > 0 THEN coalesce(l.n, 0) * r.n ELSE coalesce(l.n, 0) END)::BIGINT AS joined_rows
FROM l FULL JOIN r ON l.tax_id = r.tax_id
