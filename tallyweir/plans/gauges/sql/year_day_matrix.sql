SELECT
    location_code, year,
    row_number() OVER (PARTITION BY location_code ORDER BY year DESC) AS row_no,
    list(CASE WHEN is_real_day THEN coalesce(level, 0) END ORDER BY day_of_year) AS levels
FROM ${year_courses}
GROUP BY location_code, year
