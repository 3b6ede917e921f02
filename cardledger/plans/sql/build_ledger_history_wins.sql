-- Settlement feed merged into the stored ledger by id, stored rows staying.
WITH registry AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY ntax ORDER BY pos) AS rn,
           count(*) OVER (PARTITION BY ntax) AS registry_rows
    FROM (SELECT *, (CASE length((CASE WHEN length(nullif(regexp_replace(tax_id, '[^0-9]', '', 'g'), '')) <= 11 THEN lpad(nullif(regexp_replace(tax_id, '[^0-9]', '', 'g'), ''), 11, '0') WHEN length(nullif(regexp_replace(tax_id, '[^0-9]', '', 'g'), '')) <= 14 THEN lpad(nullif(regexp_replace(tax_id, '[^0-9]', '', 'g'), ''), 14, '0') ELSE nullif(regexp_replace(tax_id, '[^0-9]', '', 'g'), '') END)) WHEN 11 THEN substr((CASE WHEN length(nullif(regexp_replace(tax_id, '[^0-9]', '', 'g'), '')) <= 11 THEN lpad(nullif(regexp_replace(tax_id, '[^0-9]', '', 'g'), ''), 11, '0') WHEN length(nullif(regexp_replace(tax_id, '[^0-9]', '', 'g'), '')) <= 14 THEN lpad(nullif(regexp_replace(tax_id, '[^0-9]', '', 'g'), ''), 14, '0') ELSE nullif(regexp_replace(tax_id, '[^0-9]', '', 'g'), '') END),1,3)||'.'||substr((CASE WHEN length(nullif(regexp_replace(tax_id, '[^0-9]', '', 'g'), '')) <= 11 THEN lpad(nullif(regexp_replace(tax_id, '[^0-9]', '', 'g'), ''), 11, '0') WHEN length(nullif(regexp_replace(tax_id, '[^0-9]', '', 'g'), '')) <= 14 THEN lpad(nullif(regexp_replace(tax_id, '[^0-9]', '', 'g'), ''), 14, '0') ELSE nullif(regexp_replace(tax_id, '[^0-9]', '', 'g'), '') END),4,3)||'.'||substr((CASE WHEN length(nullif(regexp_replace(tax_id, '[^0-9]', '', 'g'), '')) <= 11 THEN lpad(nullif(regexp_replace(tax_id, '[^0-9]', '', 'g'), ''), 11, '0') WHEN length(nullif(regexp_replace(tax_id, '[^0-9]', '', 'g'), '')) <= 14 THEN lpad(nullif(regexp_replace(tax_id, '[^0-9]', '', 'g'), ''), 14, '0') ELSE nullif(regexp_replace(tax_id, '[^0-9]', '', 'g'), '') END),7,3)||'-'||substr((CASE WHEN length(nullif(regexp_replace(tax_id, '[^0-9]', '', 'g'), '')) <= 11 THEN lpad(nullif(regexp_replace(tax_id, '[^0-9]', '', 'g'), ''), 11, '0') WHEN length(nullif(regexp_replace(tax_id, '[^0-9]', '', 'g'), '')) <= 14 THEN lpad(nullif(regexp_replace(tax_id, '[^0-9]', '', 'g'), ''), 14, '0') ELSE nullif(regexp_replace(tax_id, '[^0-9]', '', 'g'), '') END),10,2) WHEN 14 THEN substr((CASE WHEN length(nullif(regexp_replace(tax_id, '[^0-9]', '', 'g'), '')) <= 11 THEN lpad(nullif(regexp_replace(tax_id, '[^0-9]', '', 'g'), ''), 11, '0') WHEN length(nullif(regexp_replace(tax_id, '[^0-9]', '', 'g'), '')) <= 14 THEN lpad(nullif(regexp_replace(tax_id, '[^0-9]', '', 'g'), ''), 14, '0') ELSE nullif(regexp_replace(tax_id, '[^0-9]', '', 'g'), '') END),1,2)||'.'||substr((CASE WHEN length(nullif(regexp_replace(tax_id, '[^0-9]', '', 'g'), '')) <= 11 THEN lpad(nullif(regexp_replace(tax_id, '[^0-9]', '', 'g'), ''), 11, '0') WHEN length(nullif(regexp_replace(tax_id, '[^0-9]', '', 'g'), '')) <= 14 THEN lpad(nullif(regexp_replace(tax_id, '[^0-9]', '', 'g'), ''), 14, '0') ELSE nullif(regexp_replace(tax_id, '[^0-9]', '', 'g'), '') END),3,3)||'.'||substr((CASE WHEN length(nullif(regexp_replace(tax_id, '[^0-9]', '', 'g'), '')) <= 11 THEN lpad(nullif(regexp_replace(tax_id, '[^0-9]', '', 'g'), ''), 11, '0') WHEN length(nullif(regexp_replace(tax_id, '[^0-9]', '', 'g'), '')) <= 14 THEN lpad(nullif(regexp_replace(tax_id, '[^0-9]', '', 'g'), ''), 14, '0') ELSE nullif(regexp_replace(tax_id, '[^0-9]', '', 'g'), '') END),6,3)||'/'||substr((CASE WHEN length(nullif(regexp_replace(tax_id, '[^0-9]', '', 'g'), '')) <= 11 THEN lpad(nullif(regexp_replace(tax_id, '[^0-9]', '', 'g'), ''), 11, '0') WHEN length(nullif(regexp_replace(tax_id, '[^0-9]', '', 'g'), '')) <= 14 THEN lpad(nullif(regexp_replace(tax_id, '[^0-9]', '', 'g'), ''), 14, '0') ELSE nullif(regexp_replace(tax_id, '[^0-9]', '', 'g'), '') END),9,4)||'-'||substr((CASE WHEN length(nullif(regexp_replace(tax_id, '[^0-9]', '', 'g'), '')) <= 11 THEN lpad(nullif(regexp_replace(tax_id, '[^0-9]', '', 'g'), ''), 11, '0') WHEN length(nullif(regexp_replace(tax_id, '[^0-9]', '', 'g'), '')) <= 14 THEN lpad(nullif(regexp_replace(tax_id, '[^0-9]', '', 'g'), ''), 14, '0') ELSE nullif(regexp_replace(tax_id, '[^0-9]', '', 'g'), '') END),13,2) ELSE (CASE WHEN length(nullif(regexp_replace(tax_id, '[^0-9]', '', 'g'), '')) <= 11 THEN lpad(nullif(regexp_replace(tax_id, '[^0-9]', '', 'g'), ''), 11, '0') WHEN length(nullif(regexp_replace(tax_id, '[^0-9]', '', 'g'), '')) <= 14 THEN lpad(nullif(regexp_replace(tax_id, '[^0-9]', '', 'g'), ''), 14, '0') ELSE nullif(regexp_replace(tax_id, '[^0-9]', '', 'g'), '') END) END) AS ntax, row_number() OVER () AS pos FROM merchants)
    WHERE ntax IS NOT NULL) WHERE rn = 1
),
batch AS (SELECT (CASE length((CASE WHEN length(nullif(regexp_replace(nullif(regexp_replace(tax_id, '[^0-9]', '', 'g'), ''), '^0+', ''), '')) <= 11 THEN lpad(nullif(regexp_replace(nullif(regexp_replace(tax_id, '[^0-9]', '', 'g'), ''), '^0+', ''), ''), 11, '0') WHEN length(nullif(regexp_replace(nullif(regexp_replace(tax_id, '[^0-9]', '', 'g'), ''), '^0+', ''), '')) <= 14 THEN lpad(nullif(regexp_replace(nullif(regexp_replace(tax_id, '[^0-9]', '', 'g'), ''), '^0+', ''), ''), 14, '0') ELSE nullif(regexp_replace(nullif(regexp_replace(tax_id, '[^0-9]', '', 'g'), ''), '^0+', ''), '') END)) WHEN 11 THEN substr((CASE WHEN length(nullif(regexp_replace(nullif(regexp_replace(tax_id, '[^0-9]', '', 'g'), ''), '^0+', ''), '')) <= 11 THEN lpad(nullif(regexp_replace(nullif(regexp_replace(tax_id, '[^0-9]', '', 'g'), ''), '^0+', ''), ''), 11, '0') WHEN length(nullif(regexp_replace(nullif(regexp_replace(tax_id, '[^0-9]', '', 'g'), ''), '^0+', ''), '')) <= 14 THEN lpad(nullif(regexp_replace(nullif(regexp_replace(tax_id, '[^0-9]', '', 'g'), ''), '^0+', ''), ''), 14, '0') ELSE nullif(regexp_replace(nullif(regexp_replace(tax_id, '[^0-9]', '', 'g'), ''), '^0+', ''), '') END),1,3)||'.'||substr((CASE WHEN length(nullif(regexp_replace(nullif(regexp_replace(tax_id, '[^0-9]', '', 'g'), ''), '^0+', ''), '')) <= 11 THEN lpad(nullif(regexp_replace(nullif(regexp_replace(tax_id, '[^0-9]', '', 'g'), ''), '^0+', ''), ''), 11, '0') WHEN length(nullif(regexp_replace(nullif(regexp_replace(tax_id, '[^0-9]', '', 'g'), ''), '^0+', ''), '')) <= 14 THEN lpad(nullif(regexp_replace(nullif(regexp_replace(tax_id, '[^0-9]', '', 'g'), ''), '^0+', ''), ''), 14, '0') ELSE nullif(regexp_replace(nullif(regexp_replace(tax_id, '[^0-9]', '', 'g'), ''), '^0+', ''), '') END),4,3)||'.'||substr((CASE WHEN length(nullif(regexp_replace(nullif(regexp_replace(tax_id, '[^0-9]', '', 'g'), ''), '^0+', ''), '')) <= 11 THEN lpad(nullif(regexp_replace(nullif(regexp_replace(tax_id, '[^0-9]', '', 'g'), ''), '^0+', ''), ''), 11, '0') WHEN length(nullif(regexp_replace(nullif(regexp_replace(tax_id, '[^0-9]', '', 'g'), ''), '^0+', ''), '')) <= 14 THEN lpad(nullif(regexp_replace(nullif(regexp_replace(tax_id, '[^0-9]', '', 'g'), ''), '^0+', ''), ''), 14, '0') ELSE nullif(regexp_replace(nullif(regexp_replace(tax_id, '[^0-9]', '', 'g'), ''), '^0+', ''), '') END),7,3)||'-'||substr((CASE WHEN length(nullif(regexp_replace(nullif(regexp_replace(tax_id, '[^0-9]', '', 'g'), ''), '^0+', ''), '')) <= 11 THEN lpad(nullif(regexp_replace(nullif(regexp_replace(tax_id, '[^0-9]', '', 'g'), ''), '^0+', ''), ''), 11, '0') WHEN length(nullif(regexp_replace(nullif(regexp_replace(tax_id, '[^0-9]', '', 'g'), ''), '^0+', ''), '')) <= 14 THEN lpad(nullif(regexp_replace(nullif(regexp_replace(tax_id, '[^0-9]', '', 'g'), ''), '^0+', ''), ''), 14, '0') ELSE nullif(regexp_replace(nullif(regexp_replace(tax_id, '[^0-9]', '', 'g'), ''), '^0+', ''), '') END),10,2) WHEN 14 THEN substr((CASE WHEN length(nullif(regexp_replace(nullif(regexp_replace(tax_id, '[^0-9]', '', 'g'), ''), '^0+', ''), '')) <= 11 THEN lpad(nullif(regexp_replace(nullif(regexp_replace(tax_id, '[^0-9]', '', 'g'), ''), '^0+', ''), ''), 11, '0') WHEN length(nullif(regexp_replace(nullif(regexp_replace(tax_id, '[^0-9]', '', 'g'), ''), '^0+', ''), '')) <= 14 THEN lpad(nullif(regexp_replace(nullif(regexp_replace(tax_id, '[^0-9]', '', 'g'), ''), '^0+', ''), ''), 14, '0') ELSE nullif(regexp_replace(nullif(regexp_replace(tax_id, '[^0-9]', '', 'g'), ''), '^0+', ''), '') END),1,2)||'.'||substr((CASE WHEN length(nullif(regexp_replace(nullif(regexp_replace(tax_id, '[^0-9]', '', 'g'), ''), '^0+', ''), '')) <= 11 THEN lpad(nullif(regexp_replace(nullif(regexp_replace(tax_id, '[^0-9]', '', 'g'), ''), '^0+', ''), ''), 11, '0') WHEN length(nullif(regexp_replace(nullif(regexp_replace(tax_id, '[^0-9]', '', 'g'), ''), '^0+', ''), '')) <= 14 THEN lpad(nullif(regexp_replace(nullif(regexp_replace(tax_id, '[^0-9]', '', 'g'), ''), '^0+', ''), ''), 14, '0') ELSE nullif(regexp_replace(nullif(regexp_replace(tax_id, '[^0-9]', '', 'g'), ''), '^0+', ''), '') END),3,3)||'.'||substr((CASE WHEN length(nullif(regexp_replace(nullif(regexp_replace(tax_id, '[^0-9]', '', 'g'), ''), '^0+', ''), '')) <= 11 THEN lpad(nullif(regexp_replace(nullif(regexp_replace(tax_id, '[^0-9]', '', 'g'), ''), '^0+', ''), ''), 11, '0') WHEN length(nullif(regexp_replace(nullif(regexp_replace(tax_id, '[^0-9]', '', 'g'), ''), '^0+', ''), '')) <= 14 THEN lpad(nullif(regexp_replace(nullif(regexp_replace(tax_id, '[^0-9]', '', 'g'), ''), '^0+', ''), ''), 14, '0') ELSE nullif(regexp_replace(nullif(regexp_replace(tax_id, '[^0-9]', '', 'g'), ''), '^0+', ''), '') END),6,3)||'/'||substr((CASE WHEN length(nullif(regexp_replace(nullif(regexp_replace(tax_id, '[^0-9]', '', 'g'), ''), '^0+', ''), '')) <= 11 THEN lpad(nullif(regexp_replace(nullif(regexp_replace(tax_id, '[^0-9]', '', 'g'), ''), '^0+', ''), ''), 11, '0') WHEN length(nullif(regexp_replace(nullif(regexp_replace(tax_id, '[^0-9]', '', 'g'), ''), '^0+', ''), '')) <= 14 THEN lpad(nullif(regexp_replace(nullif(regexp_replace(tax_id, '[^0-9]', '', 'g'), ''), '^0+', ''), ''), 14, '0') ELSE nullif(regexp_replace(nullif(regexp_replace(tax_id, '[^0-9]', '', 'g'), ''), '^0+', ''), '') END),9,4)||'-'||substr((CASE WHEN length(nullif(regexp_replace(nullif(regexp_replace(tax_id, '[^0-9]', '', 'g'), ''), '^0+', ''), '')) <= 11 THEN lpad(nullif(regexp_replace(nullif(regexp_replace(tax_id, '[^0-9]', '', 'g'), ''), '^0+', ''), ''), 11, '0') WHEN length(nullif(regexp_replace(nullif(regexp_replace(tax_id, '[^0-9]', '', 'g'), ''), '^0+', ''), '')) <= 14 THEN lpad(nullif(regexp_replace(nullif(regexp_replace(tax_id, '[^0-9]', '', 'g'), ''), '^0+', ''), ''), 14, '0') ELSE nullif(regexp_replace(nullif(regexp_replace(tax_id, '[^0-9]', '', 'g'), ''), '^0+', ''), '') END),13,2) ELSE (CASE WHEN length(nullif(regexp_replace(nullif(regexp_replace(tax_id, '[^0-9]', '', 'g'), ''), '^0+', ''), '')) <= 11 THEN lpad(nullif(regexp_replace(nullif(regexp_replace(tax_id, '[^0-9]', '', 'g'), ''), '^0+', ''), ''), 11, '0') WHEN length(nullif(regexp_replace(nullif(regexp_replace(tax_id, '[^0-9]', '', 'g'), ''), '^0+', ''), '')) <= 14 THEN lpad(nullif(regexp_replace(nullif(regexp_replace(tax_id, '[^0-9]', '', 'g'), ''), '^0+', ''), ''), 14, '0') ELSE nullif(regexp_replace(nullif(regexp_replace(tax_id, '[^0-9]', '', 'g'), ''), '^0+', ''), '') END) END) AS tax_id, amount, date, method, instalments, brand, name, txn_id FROM (WITH rec AS (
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
)),
enriched AS (
  SELECT b.tax_id, b.amount, b.date, b.method, b.instalments, b.brand,
    CASE WHEN b.name IS NULL OR b.name = '' THEN r.name ELSE b.name END AS name, r.state AS state, r.trade_name AS trade_name, r.activity AS activity, r.cep AS cep, r.phone AS phone, r.email AS email, r.city AS city, r.street AS street, r.status AS merchant_status, r.bank AS bank, r.bank_branch AS bank_branch, r.account_dv AS account_dv, r.account_type AS account_type, b.txn_id
  FROM batch b LEFT JOIN registry r ON b.tax_id = r.ntax),
hist AS (
  SELECT tax_id, (CASE WHEN contains(amount, ',') THEN (CASE WHEN regexp_full_match(replace(replace(trim(regexp_replace(amount, '^\s*R\$\s*', '')), '.', ''), ',', '.'), '-?[0-9]+(\.[0-9]+)?') THEN replace(replace(trim(regexp_replace(amount, '^\s*R\$\s*', '')), '.', ''), ',', '.')::DECIMAL(18,2) END) ELSE (CASE WHEN regexp_full_match(trim(regexp_replace(amount, '^\s*R\$\s*', '')), '-?[0-9]+(\.[0-9]+)?') THEN trim(regexp_replace(amount, '^\s*R\$\s*', ''))::DECIMAL(18,2) END) END) AS amount, coalesce((CASE WHEN regexp_extract(date, '^([0-9]{4}-[0-9]{2}-[0-9]{2})( |T|$)', 1) <> '' THEN try_strptime(regexp_extract(date, '^([0-9]{4}-[0-9]{2}-[0-9]{2})( |T|$)', 1), '%Y-%m-%d')::DATE END), (CASE WHEN regexp_extract(date, '^([0-9]{1,2}/[0-9]{1,2}/[0-9]{4})( |$)', 1) <> '' THEN try_strptime(regexp_extract(date, '^([0-9]{1,2}/[0-9]{1,2}/[0-9]{4})( |$)', 1), '%d/%m/%Y')::DATE END), (CASE WHEN regexp_full_match(date, '[0-9]{1,7}') AND date::INTEGER <= 2958465 THEN DATE '1899-12-30' + date::INTEGER END)) AS date, method,
    (CASE WHEN regexp_full_match(trim(instalments), '-?[0-9]+(\.[0-9]*)?') THEN trunc(trim(instalments)::DECIMAL(20,4))::INTEGER END) AS instalments, brand, name, state, trade_name, activity, cep, phone, email, city, street, merchant_status, bank, bank_branch, account_dv, account_type, txn_id
  FROM ledger_history),
u AS (SELECT tax_id, amount, date, method, instalments, brand, name, state, trade_name, activity, cep, phone, email, city, street, merchant_status, bank, bank_branch, account_dv, account_type, txn_id, 1 AS prio FROM hist UNION ALL SELECT tax_id, amount, date, method, instalments, brand, name, state, trade_name, activity, cep, phone, email, city, street, merchant_status, bank, bank_branch, account_dv, account_type, txn_id, 0 AS prio FROM enriched),
merged AS (
  SELECT * EXCLUDE (rn, prio) FROM (
    SELECT *, row_number() OVER (PARTITION BY txn_id ORDER BY prio DESC, tax_id DESC NULLS LAST, amount DESC NULLS LAST, date DESC NULLS LAST, method DESC NULLS LAST, instalments DESC NULLS LAST, brand DESC NULLS LAST, name DESC NULLS LAST, state DESC NULLS LAST, trade_name DESC NULLS LAST, activity DESC NULLS LAST, cep DESC NULLS LAST, phone DESC NULLS LAST, email DESC NULLS LAST, city DESC NULLS LAST, street DESC NULLS LAST, merchant_status DESC NULLS LAST, bank DESC NULLS LAST, bank_branch DESC NULLS LAST, account_dv DESC NULLS LAST, account_type DESC NULLS LAST) AS rn FROM u)
  WHERE rn = 1)
SELECT tax_id, amount, date, CASE WHEN method = 'Não se aplica' THEN 'Pix' ELSE method END AS method, instalments, brand, name, state, trade_name, activity, cep, phone, email, city, street, merchant_status, bank, bank_branch, account_dv, account_type, txn_id FROM merged
