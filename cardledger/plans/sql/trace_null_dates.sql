-- Stored ledger rows with an unparseable date whose id is in the settlement feed.
SELECT h.txn_id, h.date AS date_text, t.date AS source_date
FROM ledger_history h JOIN (WITH rec AS (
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
) t ON h.txn_id = t.txn_id
WHERE coalesce((CASE WHEN regexp_extract(h.date, '^([0-9]{4}-[0-9]{2}-[0-9]{2})( |T|$)', 1) <> '' THEN try_strptime(regexp_extract(h.date, '^([0-9]{4}-[0-9]{2}-[0-9]{2})( |T|$)', 1), '%Y-%m-%d')::DATE END), (CASE WHEN regexp_extract(h.date, '^([0-9]{1,2}/[0-9]{1,2}/[0-9]{4})( |$)', 1) <> '' THEN try_strptime(regexp_extract(h.date, '^([0-9]{1,2}/[0-9]{1,2}/[0-9]{4})( |$)', 1), '%d/%m/%Y')::DATE END), (CASE WHEN regexp_full_match(h.date, '[0-9]{1,7}') AND h.date::INTEGER <= 2958465 THEN DATE '1899-12-30' + h.date::INTEGER END)) IS NULL
