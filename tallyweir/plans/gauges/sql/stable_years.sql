SELECT
    location_code,
    row_number() OVER (PARTITION BY location_code ORDER BY round(stddev_pop(level), 9), year) AS place,
    year, stddev_pop(level) AS std_mm,
    min(filled) AS min_mm, first(day_of_year ORDER BY filled, day_of_year) AS min_day,
    max(filled) AS max_mm, first(day_of_year ORDER BY filled DESC, day_of_year) AS max_day,
    median(filled) AS median_mm
FROM ${year_courses}
GROUP BY location_code, year
HAVING count(level) > 0
QUALIFY place <= 3
