-- The stored volume sheet, one row per merchant and day column.
SELECT tax_id, name, strptime(substr(day, 5), '%Y%m%d')::DATE AS date, amount::DECIMAL(18,2) AS amount
FROM (FROM volume_history UNPIVOT INCLUDE NULLS (amount FOR day IN (COLUMNS('^day_'))))
