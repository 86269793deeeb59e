SELECT
    location_code, make_date(year, 1, 1) + (day_of_year - 1)::INT AS record_date, year, day_of_year,
    coalesce(level, 0) AS level_mm, level IS NULL AS is_missing, level_mm = 0 AS is_zero, filled AS interpolated_mm
FROM ${year_courses}
WHERE is_real_day
