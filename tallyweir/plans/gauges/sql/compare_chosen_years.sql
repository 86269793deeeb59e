WITH maxima AS (
    SELECT location_code, year(record_date) AS year, dayofyear(record_date) AS day_of_year, max(water_level_mm) AS level_mm
    FROM gauge_history
    WHERE location_code IS NOT NULL AND water_level_mm IS NOT NULL
        AND year(record_date) IN (1900, 1910, 1921, 1946, 2016, 2024, 2025)
    GROUP BY ALL
), days AS (
    SELECT
        *,
        max(CASE WHEN level_mm IS NOT NULL THEN [day_of_year, level_mm] END) OVER (course ORDER BY day_of_year) AS earlier,
        min(CASE WHEN level_mm IS NOT NULL THEN [day_of_year, level_mm] END) OVER (course ORDER BY day_of_year DESC) AS later,
        least(0, min(level_mm) OVER (PARTITION BY location_code)) AS low,
        greatest(0, max(level_mm) OVER (PARTITION BY location_code)) AS high
    FROM (SELECT location_code, year, unnest(generate_series(1, 366)) AS day_of_year FROM maxima GROUP BY location_code, year)
    LEFT JOIN maxima USING (location_code, year, day_of_year)
    WINDOW course AS (PARTITION BY location_code, year)
)
SELECT
    location_code, year, day_of_year, level_mm,
    coalesce(
        level_mm, earlier[2] + (later[2] - earlier[2]) * (day_of_year - earlier[1]) / (later[1] - earlier[1]),
        earlier[2], later[2]
    ) AS filled_mm,
    low - 0.05 * (high - low) AS axis_min_mm, high + 0.05 * (high - low) AS axis_max_mm
FROM days
