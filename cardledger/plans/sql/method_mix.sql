-- Count and amount of approved sales per method, with chart labels.
WITH kept AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY date_time, method_text, amount_text
      ORDER BY source_file, TRY_CAST(sale_id AS DECIMAL(38,0)) NULLS FIRST, sale_id NULLS FIRST) AS rn
    FROM portal_sales) WHERE rn = 1),
rows AS (
  SELECT *, (CASE WHEN regexp_extract(date_time, '^([0-9]{1,2}/[0-9]{1,2}/[0-9]{4})( |$)', 1) <> '' THEN try_strptime(regexp_extract(date_time, '^([0-9]{1,2}/[0-9]{1,2}/[0-9]{4})( |$)', 1), '%d/%m/%Y')::DATE END) AS d, (CASE WHEN regexp_full_match(replace(replace(trim(regexp_replace(amount_text, '^\s*R\$\s*', '')), '.', ''), ',', '.'), '-?[0-9]+(\.[0-9]+)?') THEN replace(replace(trim(regexp_replace(amount_text, '^\s*R\$\s*', '')), '.', ''), ',', '.')::DECIMAL(18,2) END) AS amt FROM kept
  WHERE status = 'Aprovada'),
agg AS (SELECT method_text AS method, count(*)::BIGINT AS sales, coalesce(sum(amt), 0)::DECIMAL(28,2) AS amount
        FROM rows WHERE d IS NOT NULL AND d <= DATE '2025-06-30' GROUP BY method_text)
SELECT method, sales, amount, method || ' (' || sales::VARCHAR || ')' AS count_label,
  method || ' (R$ ' || rtrim(rtrim(amount::VARCHAR, '0'), '.') || ')' AS amount_label
FROM agg
