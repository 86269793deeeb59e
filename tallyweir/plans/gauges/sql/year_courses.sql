WITH daily AS (
    SELECT location_code, year(record_date) AS year, dayofyear(record_date) AS day_of_year, max(water_level_mm) AS level
    FROM gauge_history
    WHERE location_code IS NOT NULL AND year(record_date) <> 2026
    GROUP BY ALL
), grid AS (
    SELECT *, unnest(generate_series(1, 366)) AS day_of_year
    FROM (SELECT location_code, unnest(generate_series(min(year), max(year))) AS year FROM daily GROUP BY location_code)
), around AS (
    SELECT
        *,
        last_value(CASE WHEN level IS NOT NULL THEN {day: day_of_year, level: level} END IGNORE NULLS)
            OVER (course ROWS UNBOUNDED PRECEDING) AS a,
        first_value(CASE WHEN level IS NOT NULL THEN {day: day_of_year, level: level} END IGNORE NULLS)
            OVER (course ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS b
    FROM grid LEFT JOIN daily USING (location_code, year, day_of_year)
    WINDOW course AS (PARTITION BY location_code, year ORDER BY day_of_year)
)
SELECT
    location_code, year, day_of_year, level,
    coalesce(level, a.level + (b.level - a.level) * (day_of_year - a.day) / (b.day - a.day), a.level, b.level)
        AS filled,
    day_of_year <= dayofyear(make_date(year, 12, 31)) AS is_real_day
FROM around
