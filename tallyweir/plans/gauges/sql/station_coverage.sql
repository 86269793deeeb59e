SELECT
    station_code, min(record_date) AS first_date, max(record_date) AS last_date,
    count(record_date) AS n_records, count(DISTINCT record_date) AS n_days
FROM gauge_history
WHERE station_code IS NOT NULL
GROUP BY station_code
