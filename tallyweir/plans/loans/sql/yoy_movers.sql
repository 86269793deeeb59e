WITH labelled AS (
    SELECT *, unnest(['title', 'author']) AS dimension, unnest([title, author]) AS label
    FROM (SELECT *, dense_rank() OVER (ORDER BY year DESC) AS age FROM ${attributed_loans})
), changes AS (
    SELECT
        dimension, label,
        sum(if(age = 2, nb_loans, 0))::BIGINT AS previous_loans, sum(if(age = 1, nb_loans, 0))::BIGINT AS latest_loans,
        latest_loans - previous_loans AS abs_change
    FROM labelled
    WHERE dimension = 'title' OR label <> '-'
    GROUP BY dimension, label
)
SELECT
    dimension, side,
    row_number() OVER (
        PARTITION BY dimension, side ORDER BY if(side = 'gainers', -abs_change, abs_change), label NULLS LAST
    ) AS place,
    label, previous_loans, latest_loans, abs_change,
    CASE WHEN previous_loans <> 0 THEN abs_change / previous_loans WHEN latest_loans > 0 THEN 'inf'::DOUBLE ELSE 0 END
        AS rel_change
FROM (SELECT *, unnest(['gainers', 'losers']) AS side FROM changes)
QUALIFY place <= 20
