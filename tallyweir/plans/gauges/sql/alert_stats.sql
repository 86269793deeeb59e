SELECT
    location_code,
    count(level) AS n_alerts, avg(level) AS mean_mm, median(level) AS median_mm,
    min(level) AS min_mm, max(level) AS max_mm, stddev_pop(level) AS std_mm,
    coalesce(max(longest), 0) AS longest_alert_days
FROM (
    SELECT location_code, CASE WHEN record_date IS NOT NULL AND water_level_mm > 6000 THEN water_level_mm END AS level
    FROM gauge_history WHERE location_code IS NOT NULL
)
LEFT JOIN (SELECT location_code, max(n_days) AS longest FROM ${alert_episodes} GROUP BY 1) USING (location_code)
GROUP BY location_code
