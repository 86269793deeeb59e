SELECT
    location_code,
    row_number() OVER (PARTITION BY location_code ORDER BY count(*) DESC, month(record_date)) AS place,
    month(record_date) AS month_no, monthname(record_date) AS month_name, count(*) AS n_alerts
FROM gauge_history
WHERE location_code IS NOT NULL AND record_date IS NOT NULL AND water_level_mm > 6000
GROUP BY location_code, month_no, month_name
QUALIFY place <= 3
