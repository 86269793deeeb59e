WITH stored AS (SELECT station_code, record_date, water_level_mm FROM gauge_history),
added AS (SELECT station_code, record_date, water_level_mm FROM ${first_load} EXCEPT SELECT * FROM stored)
SELECT
    year(record_date)::INT AS year,
    count(*) FILTER (NOT is_added) AS rows_before,
    count(*) FILTER (is_added) AS rows_added,
    count(*) AS n_rows,
    count(DISTINCT station_code) AS stations,
    max(water_level_mm) AS max_mm,
    count(*) FILTER (water_level_mm > 6000) AS alert_rows
FROM (SELECT *, false AS is_added FROM stored UNION ALL SELECT *, true FROM added)
GROUP BY 1
