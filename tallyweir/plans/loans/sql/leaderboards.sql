WITH labelled AS (
    SELECT *, unnest(['author', 'title']) AS dimension, unnest([author, title]) AS label
    FROM ${attributed_loans} WHERE author <> '-'
), scoped AS (
    SELECT *, unnest(['overall', 'audience', 'media_type']) AS scope, unnest([NULL, audience, media_type]) AS segment
    FROM labelled
)
SELECT
    year, scope, segment, dimension,
    row_number() OVER (PARTITION BY year, scope, segment, dimension ORDER BY sum(nb_loans) DESC, label) AS place,
    label, sum(nb_loans)::BIGINT AS loans
FROM scoped
WHERE label IS NOT NULL AND (scope = 'overall' OR segment IS NOT NULL)
GROUP BY scope, segment, dimension, label, ROLLUP (year)
QUALIFY place <= 3
