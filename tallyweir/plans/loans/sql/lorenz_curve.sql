WITH totals AS (
    SELECT dimension, sum(nb_loans) AS x, row_number() OVER (PARTITION BY dimension ORDER BY x) AS i
    FROM (
        SELECT nb_loans, unnest(['title', 'author']) AS dimension, unnest([title, author]) AS label
        FROM ${attributed_loans}
    )
    GROUP BY dimension, label
), figures AS (
    SELECT dimension, count(*) AS n, sum(x) AS s, if(s = 0, 0, 2 * sum(i * x) / (n * s) - (n + 1) / n) AS gini
    FROM totals GROUP BY dimension
)
SELECT
    dimension, i AS point_no, i / n AS key_share, sum(x) OVER (PARTITION BY dimension ORDER BY i) / s AS loan_share,
    gini
FROM totals JOIN figures USING (dimension)
WHERE s <> 0
UNION ALL
SELECT dimension, 0, 0, 0, coalesce(gini, 0)
FROM (SELECT unnest(['title', 'author']) AS dimension) LEFT JOIN figures USING (dimension)
