WITH marks AS (
    SELECT 'dataset' AS scope, NULL AS station_code, max(record_date) AS last_date FROM gauge_history
    UNION ALL
    SELECT 'station', station_code, max(record_date)
    FROM gauge_stations LEFT JOIN gauge_history USING (station_code)
    GROUP BY station_code
)
SELECT
    run_date, scope, station_code, last_date,
    last_date IS NULL OR last_date < run_date - 1 AS needs_update,
    CASE WHEN needs_update THEN coalesce(last_date + 1, DATE '1900-01-01') END AS start_date
FROM (SELECT *, unnest([DATE '2026-02-16', DATE '2026-07-01']) AS run_date FROM marks)
