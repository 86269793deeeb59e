WITH scoped AS (
    SELECT 'location' AS scope, NULL AS month, * FROM gauge_history
    UNION ALL
    SELECT 'location_month', date_trunc('month', record_date), * FROM gauge_history WHERE record_date IS NOT NULL
), scored AS (
    SELECT
        scope, location_code, station_code, record_date, water_level_mm,
        count(*) OVER w AS n, avg(water_level_mm) OVER w AS mean_mm, stddev_samp(water_level_mm) OVER w AS std_mm
    FROM scoped
    WHERE location_code IS NOT NULL
    WINDOW w AS (PARTITION BY scope, location_code, month)
)
SELECT
    *,
    (water_level_mm - mean_mm) / std_mm AS z_score,
    EXISTS (
        SELECT 1 FROM ${alert_episodes} e
        WHERE e.location_code = scored.location_code AND scored.record_date BETWEEN start_date AND end_date
    ) AS in_episode
FROM scored
WHERE std_mm >= 0.000001 AND abs(z_score) > 5.1
