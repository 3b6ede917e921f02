-- The ten most frequent stored date texts that fail to parse.
SELECT date AS date_text, count(*)::BIGINT AS rows FROM ledger_history
WHERE NOT (date IS NULL OR trim(date) = '' OR date IN ('nan', 'NaT', 'None')) AND coalesce((CASE WHEN regexp_extract(date, '^([0-9]{4}-[0-9]{2}-[0-9]{2})( |T|$)', 1) <> '' THEN try_strptime(regexp_extract(date, '^([0-9]{4}-[0-9]{2}-[0-9]{2})( |T|$)', 1), '%Y-%m-%d')::DATE END), (CASE WHEN regexp_extract(date, '^([0-9]{1,2}/[0-9]{1,2}/[0-9]{4})( |$)', 1) <> '' THEN try_strptime(regexp_extract(date, '^([0-9]{1,2}/[0-9]{1,2}/[0-9]{4})( |$)', 1), '%d/%m/%Y')::DATE END), (CASE WHEN regexp_full_match(date, '[0-9]{1,7}') AND date::INTEGER <= 2958465 THEN DATE '1899-12-30' + date::INTEGER END)) IS NULL
GROUP BY date ORDER BY rows DESC, date_text COLLATE "binary" LIMIT 10
