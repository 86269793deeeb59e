WITH readings AS (
    SELECT *, dense_rank() OVER (ORDER BY year(record_date) DESC) AS age, dayofyear(record_date) AS day_of_year
    FROM gauge_history
    WHERE location_code IS NOT NULL AND year(record_date) < 2026
    QUALIFY age <= 2
)
SELECT
    location_code, day_of_year,
    max(water_level_mm) FILTER (age = 2) AS previous_year_mm, max(water_level_mm) FILTER (age = 1) AS latest_year_mm
FROM (SELECT location_code, unnest(generate_series(1, 366)) AS day_of_year FROM readings GROUP BY location_code)
LEFT JOIN readings USING (location_code, day_of_year)
GROUP BY location_code, day_of_year
