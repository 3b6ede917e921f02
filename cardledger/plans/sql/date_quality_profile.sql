-- Profile of the stored ledger's date texts.
SELECT count(*)::BIGINT AS rows, count(DISTINCT date)::BIGINT AS distinct_values,
  count(*) FILTER (WHERE (date IS NULL OR trim(date) = '' OR date IN ('nan', 'NaT', 'None')))::BIGINT AS blanks,
  count(*) FILTER (WHERE NOT (date IS NULL OR trim(date) = '' OR date IN ('nan', 'NaT', 'None')) AND coalesce((CASE WHEN regexp_extract(date, '^([0-9]{4}-[0-9]{2}-[0-9]{2})( |T|$)', 1) <> '' THEN try_strptime(regexp_extract(date, '^([0-9]{4}-[0-9]{2}-[0-9]{2})( |T|$)', 1), '%Y-%m-%d')::DATE END), (CASE WHEN regexp_extract(date, '^([0-9]{1,2}/[0-9]{1,2}/[0-9]{4})( |$)', 1) <> '' THEN try_strptime(regexp_extract(date, '^([0-9]{1,2}/[0-9]{1,2}/[0-9]{4})( |$)', 1), '%d/%m/%Y')::DATE END), (CASE WHEN regexp_full_match(date, '[0-9]{1,7}') AND date::INTEGER <= 2958465 THEN DATE '1899-12-30' + date::INTEGER END)) IS NULL)::BIGINT AS unparseable,
  list_sort(list_distinct(list(length(date)) FILTER (WHERE date IS NOT NULL))) AS lengths
FROM ledger_history
