WITH days AS (
    SELECT DISTINCT location_code, record_date FROM gauge_history
    WHERE location_code IS NOT NULL AND record_date IS NOT NULL AND water_level_mm > 6000
), numbered AS (
    SELECT *, record_date - row_number() OVER (PARTITION BY location_code ORDER BY record_date)::INT AS run FROM days
)
SELECT
    location_code, min(record_date) AS start_date, max(record_date) AS end_date, count(*) AS n_days,
    count(*) = max(count(*)) OVER () AS is_longest
FROM numbered
GROUP BY location_code, run
