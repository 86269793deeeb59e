SELECT
    lower(author)
        .regexp_replace('[\t-\r\x85\pZ]+$', '')
        .regexp_replace('\([0-9][^()]*\)$', '')
        .regexp_replace('^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g') AS author_key,
    first(author ORDER BY uses DESC, author) AS main_spelling,
    count(DISTINCT author) AS n_variants, count(*) AS n_rows, sum(nb_loans)::BIGINT AS loans
FROM (SELECT *, count(*) OVER (PARTITION BY author) AS uses FROM ${attributed_loans})
WHERE author_key NOT IN ('', '-')
GROUP BY author_key
