WITH records AS (
    SELECT
        location_code,
        first(year(record_date) ORDER BY water_level_mm, record_date) AS low_year,
        first(year(record_date) ORDER BY water_level_mm DESC, record_date) AS high_year,
        min(water_level_mm) AS range_min_mm, max(water_level_mm) AS range_max_mm
    FROM gauge_history
    WHERE year(record_date) <> 2026 AND water_level_mm IS NOT NULL
    GROUP BY location_code
)
SELECT
    location_code, day_of_year, low_year, high_year,
    max(filled) FILTER (year = low_year) AS low_year_mm, max(filled) FILTER (year = high_year) AS high_year_mm,
    range_min_mm, range_max_mm
FROM records JOIN ${year_courses} USING (location_code)
GROUP BY ALL
