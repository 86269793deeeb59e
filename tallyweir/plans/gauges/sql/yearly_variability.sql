WITH readings AS (
    SELECT
        location_code, year(record_date) AS year, water_level_mm AS level,
        row_number() OVER (PARTITION BY location_code, record_date ORDER BY water_level_mm DESC) = 1 AS is_daily_max
    FROM gauge_history
    WHERE location_code IS NOT NULL AND year(record_date) <> 2026 AND water_level_mm IS NOT NULL
), years AS (
    SELECT
        location_code, year, count(*) AS n_levels, max(level) AS max_mm, stddev_samp(level) AS std_mm,
        stddev_samp(level) FILTER (is_daily_max) AS daily_std_mm,
        row_number() OVER (PARTITION BY location_code ORDER BY round(std_mm, 9) NULLS LAST, year) AS calm,
        row_number() OVER (PARTITION BY location_code ORDER BY round(std_mm, 9) DESC NULLS LAST, year) AS wild
    FROM readings
    GROUP BY location_code, year
)
SELECT
    * EXCLUDE (calm, wild),
    CASE WHEN std_mm IS NOT NULL AND calm <= 5 THEN calm END AS calm_place,
    CASE WHEN std_mm IS NOT NULL AND wild <= 5 THEN wild END AS wild_place
FROM years
