SELECT
    scope, location_code, count(*) AS n, avg(level) AS mean_mm, stddev_samp(level) AS std_mm, min(level) AS min_mm,
    quantile_cont(level, 0.25) AS q1_mm, median(level) AS median_mm, quantile_cont(level, 0.75) AS q3_mm,
    max(level) AS max_mm, first(level ORDER BY copies DESC, level) AS mode_mm,
    CASE WHEN min_mm < max_mm THEN skewness(level - centre) END AS skewness,
    CASE WHEN min_mm < max_mm THEN kurtosis(level - centre) END AS excess_kurtosis
FROM (
    SELECT
        *,
        count(*) OVER (PARTITION BY scope, location_code, level) AS copies,
        avg(level) OVER (PARTITION BY scope, location_code) AS centre
    FROM ${scoped_levels}
)
GROUP BY scope, location_code
