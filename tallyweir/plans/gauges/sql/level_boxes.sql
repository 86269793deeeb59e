WITH levels AS (
    SELECT 'location' AS scope, location_code, water_level_mm AS v FROM gauge_history WHERE location_code IS NOT NULL
    UNION ALL SELECT 'all', NULL, water_level_mm FROM gauge_history
), fenced AS (
    SELECT
        *, quantile_cont(v, 0.25) OVER w AS q1, median(v) OVER w AS median, quantile_cont(v, 0.75) OVER w AS q3,
        v BETWEEN q1 - 1.5 * (q3 - q1) - 1e-12 AND q3 + 1.5 * (q3 - q1) + 1e-12 AS inside
    FROM levels WHERE v IS NOT NULL
    WINDOW w AS (PARTITION BY scope, location_code)
)
SELECT
    scope, location_code, count(*) AS n, q1, median, q3, min(v) FILTER (inside) AS whisker_lo,
    max(v) FILTER (inside) AS whisker_hi, count(*) FILTER (NOT inside) AS n_beyond
FROM fenced GROUP BY ALL
