SELECT *, count(*) OVER (PARTITION BY word) AS n_rows
FROM (SELECT * REPLACE (regexp_replace(word, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g') AS word) FROM lexicon)
WHERE word <> ''
QUALIFY n_rows > 1
