-- Records per settlement file that gave any, plus a grand-total row.
WITH per_file AS (
  SELECT source_file, count(*) AS records FROM settlement_lines
  WHERE substr(line, 1, 1) IN ('1', '5') GROUP BY source_file
)
SELECT source_file, records::BIGINT AS records, 1::BIGINT AS files FROM per_file
UNION ALL
SELECT NULL, sum(records)::BIGINT, count(*)::BIGINT FROM per_file
