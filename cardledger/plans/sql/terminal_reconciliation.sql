-- (tax id digits, terminal) pairs found on one side only.
WITH tb AS (
  SELECT unnest(cpf_cnpj) AS cpf_cnpj, unnest(equipment_id) AS equipment_id FROM terminal_batches),
s AS (SELECT DISTINCT nullif(regexp_replace(tax_id, '[^0-9]', '', 'g'), '') AS tax_id_digits, trim(terminal_id) AS terminal_id FROM stock_list
      WHERE NOT coalesce(contains(note, 'Erro'), false) AND terminal_id IS NOT NULL AND tax_id IS NOT NULL),
p AS (SELECT DISTINCT nullif(regexp_replace(nullif(cpf_cnpj, ''), '[^0-9]', '', 'g'), '') AS tax_id_digits, trim(nullif(equipment_id, '')) AS terminal_id FROM tb),
s2 AS (SELECT * FROM s WHERE tax_id_digits IS NOT NULL AND terminal_id IS NOT NULL AND terminal_id <> ''),
p2 AS (SELECT * FROM p WHERE tax_id_digits IS NOT NULL AND terminal_id IS NOT NULL AND terminal_id <> '')
SELECT 'stock_only' AS side, * FROM (SELECT * FROM s2 EXCEPT SELECT * FROM p2)
UNION ALL
SELECT 'portal_only', * FROM (SELECT * FROM p2 EXCEPT SELECT * FROM s2)
