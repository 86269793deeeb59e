WITH present AS (
    SELECT DISTINCT location_code, record_date AS day FROM gauge_history
    WHERE location_code IS NOT NULL AND record_date IS NOT NULL
), calendar AS (
    SELECT location_code, unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS day
    FROM present GROUP BY location_code
)
SELECT location_code, unnest(['year', 'month', 'day']) AS grain, left(day::VARCHAR, unnest([4, 7, 10])) AS period
FROM calendar
EXCEPT
SELECT location_code, unnest(['year', 'month', 'day']), left(day::VARCHAR, unnest([4, 7, 10])) FROM present
