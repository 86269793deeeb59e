WITH entries AS ${entries},
measures (measure, gender, v) AS (
    SELECT 'frequency_index', gender, frequency_index
    FROM entries WHERE gender IS NOT NULL AND frequency_index IS NOT NULL
    UNION ALL SELECT 'word_len', NULL, word_len FROM entries
), fenced AS (
    SELECT
        *, quantile_cont(v, 0.25) OVER w AS q1, quantile_cont(v, 0.75) OVER w AS q3,
        v BETWEEN q1 - 1.5 * (q3 - q1) - 1e-12 AND q3 + 1.5 * (q3 - q1) + 1e-12 AS inside
    FROM measures
    WINDOW w AS (PARTITION BY measure, gender)
)
SELECT
    measure, gender, count(*) AS n, q1, median(v) AS median, q3,
    min(v) FILTER (inside) AS whisker_lo, max(v) FILTER (inside) AS whisker_hi, count(*) FILTER (NOT inside) AS n_beyond
FROM fenced
GROUP BY measure, gender, q1, q3
