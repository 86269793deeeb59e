WITH loans AS ${attributed_loans},
named AS (SELECT * FROM loans WHERE author NOT IN ('-', '')),
scores (list_name, length, segment, label, score) AS (
    SELECT 'authors_by_rows', 10, NULL, author, count(*) FROM named GROUP BY author
    UNION ALL SELECT 'authors', 20, NULL, author, sum(nb_loans) FROM named GROUP BY author
    UNION ALL SELECT 'authors_per_audience', 10, audience, author, sum(nb_loans) FROM named GROUP BY ALL
    UNION ALL SELECT 'authors_per_media_type', 10, media_type, author, sum(nb_loans) FROM named GROUP BY ALL
    UNION ALL SELECT 'years', 10, NULL, year::VARCHAR, sum(nb_loans) FROM loans GROUP BY year
    UNION ALL SELECT 'years_per_audience', 10, audience, year::VARCHAR, sum(nb_loans) FROM loans GROUP BY ALL
    UNION ALL SELECT 'years_per_media_type', 8, media_type, year::VARCHAR, sum(nb_loans) FROM loans GROUP BY ALL
)
SELECT
    list_name, segment, row_number() OVER (PARTITION BY list_name, segment ORDER BY score DESC, label) AS place,
    label, score::BIGINT AS score
FROM scores
WHERE segment IS NOT NULL OR NOT contains(list_name, '_per_')
QUALIFY place <= length
