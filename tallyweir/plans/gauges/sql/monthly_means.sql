SELECT
    station_code, date_trunc('month', record_date)::DATE AS month_start,
    count(water_level_mm) AS n_levels, avg(water_level_mm) AS mean_mm, max(water_level_mm) AS max_mm
FROM gauge_history
WHERE station_code IS NOT NULL AND record_date IS NOT NULL
GROUP BY ALL
