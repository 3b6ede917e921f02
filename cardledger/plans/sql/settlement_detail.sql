-- Every settlement record, typed and decoded, not de-duplicated.
WITH rec AS (
  SELECT source_file, line_no, line FROM settlement_lines WHERE substr(line, 1, 1) IN ('1', '5')
)
SELECT source_file, line_no::INTEGER AS line_no, substr(line, 1, 1) AS record_type,
  nullif(regexp_replace(trim(substr(line, 22, 12)), '^0+', ''), '') AS txn_id,
  trim(substr(line, 8, 14)) AS tax_id,
  CASE WHEN regexp_full_match(substr(line, 34, 8), '[0-9]{8}') THEN try_strptime(substr(line, 34, 8), '%Y%m%d')::DATE END AS date,
  CASE WHEN regexp_full_match(substr(line, 42, 6), '[0-9]{6}')
       THEN substr(line, 42, 2) || ':' || substr(line, 44, 2) || ':' || substr(line, 46, 2) END AS time,
  CASE substr(line, 48, 1) WHEN '0' THEN 'Não se aplica' WHEN '1' THEN 'Crédito' WHEN '2' THEN 'Débito'
       ELSE substr(line, 48, 1) END AS method,
  CASE substr(line, 49, 2) WHEN '01' THEN 'VISA' WHEN '02' THEN 'MASTERCARD' WHEN '03' THEN 'VISA ELECTRON'
      WHEN '04' THEN 'MAESTRO' WHEN '12' THEN 'ELO CRÉDITO' WHEN '13' THEN 'ELO DÉBITO'
      WHEN '16' THEN 'AMERICAN EXPRESS' WHEN '19' THEN 'HIPERCARD' WHEN '20' THEN 'HIPER'
      WHEN '55' THEN 'TICKET RESTAURANTE' WHEN '56' THEN 'TICKET ALIMENTACAO' WHEN '57' THEN 'TICKET CULTURA'
      WHEN '58' THEN 'TICKET' WHEN '65' THEN 'VR AUTO' WHEN '66' THEN 'VR ALIMENTACAO' WHEN '67' THEN 'VR REFEICAO'
      WHEN '68' THEN 'VR CULTURA' WHEN '84' THEN 'SODEXO ALIMENTAC' WHEN '85' THEN 'SODEXO REFEICAO'
      WHEN '86' THEN 'SODEXO COMBUSTIVEL' WHEN '87' THEN 'SODEXO CULTURA' WHEN '88' THEN 'SODEXO GIFT'
      WHEN '89' THEN 'SODEXO PREMIUM' ELSE substr(line, 49, 2) END AS brand,
  CASE WHEN regexp_full_match(substr(line, 51, 10), '[0-9]{10}') THEN (substr(line, 51, 10)::DECIMAL(12,0) / 100)::DECIMAL(18,2) END AS gross,
  CASE WHEN regexp_full_match(substr(line, 61, 10), '[0-9]{10}') THEN (substr(line, 61, 10)::DECIMAL(12,0) / 100)::DECIMAL(18,2) END AS admin_fee,
  CASE WHEN regexp_full_match(substr(line, 81, 10), '[0-9]{10}') THEN (substr(line, 81, 10)::DECIMAL(12,0) / 100)::DECIMAL(18,2) END AS net,
  CASE WHEN regexp_full_match(substr(line, 91, 2), '[0-9]+') THEN substr(line, 91, 2)::INTEGER END AS instalments,
  CASE WHEN regexp_full_match(substr(line, 93, 2), '[0-9]+') THEN substr(line, 93, 2)::INTEGER END AS instalment_no,
  CASE WHEN regexp_full_match(substr(line, 135, 8), '[0-9]{8}') THEN try_strptime(substr(line, 135, 8), '%Y%m%d')::DATE END AS posting_date
FROM rec
