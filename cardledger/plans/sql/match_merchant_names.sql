-- Each stock-list name matched to the best registry name by shared words.
WITH l AS (SELECT DISTINCT trim(regexp_replace(regexp_replace(lower(translate(merchant_name, 'ÁÀÂÃÄÅáàâãäåÉÈÊËéèêëÍÌÎÏíìîïÓÒÔÕÖóòôõöÚÙÛÜúùûüÇçÑñÝýÿ', 'AAAAAAaaaaaaEEEEeeeeIIIIiiiiOOOOOoooooUUUUuuuuCcNnYyy')), '[^a-z ]', '', 'g'), ' +', ' ', 'g')) AS left_name FROM stock_list WHERE merchant_name IS NOT NULL),
c AS (SELECT DISTINCT trim(regexp_replace(regexp_replace(lower(translate(name, 'ÁÀÂÃÄÅáàâãäåÉÈÊËéèêëÍÌÎÏíìîïÓÒÔÕÖóòôõöÚÙÛÜúùûüÇçÑñÝýÿ', 'AAAAAAaaaaaaEEEEeeeeIIIIiiiiOOOOOoooooUUUUuuuuCcNnYyy')), '[^a-z ]', '', 'g'), ' +', ' ', 'g')) AS candidate FROM merchants WHERE name IS NOT NULL),
lt AS (SELECT left_name, CASE WHEN left_name = '' THEN [] ELSE string_split(left_name, ' ') END AS t FROM l),
ct AS (SELECT candidate, CASE WHEN candidate = '' THEN [] ELSE string_split(candidate, ' ') END AS t FROM c),
lw AS (SELECT left_name, t[1] AS first, unnest(t[2:]) AS word FROM lt),
cw AS (SELECT candidate, t[1] AS first, unnest(list_distinct(t[2:])) AS word FROM ct),
scores AS (SELECT lw.left_name, cw.candidate, count(*) AS score FROM lw JOIN cw ON lw.first = cw.first AND lw.word = cw.word
           GROUP BY lw.left_name, cw.candidate),
best AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY left_name ORDER BY score DESC, candidate) AS rn FROM scores) WHERE rn = 1)
SELECT l.left_name, coalesce(b.candidate, 'N/A:' || l.left_name) AS match, coalesce(b.score, 0)::INTEGER AS score
FROM l LEFT JOIN best b USING (left_name)
