SELECT
    location_code, count(*) AS n_days, min(record_date) AS first_date, max(record_date) AS last_date,
    avg(spread) AS mean_spread_mm, max(spread) AS max_spread_mm
FROM (
    SELECT location_code, record_date, max(water_level_mm) - min(water_level_mm) AS spread
    FROM (
        FROM gauge_history
        WHERE COLUMNS(['location_code', 'station_code', 'record_date', 'water_level_mm']) IS NOT NULL
        QUALIFY row_number() OVER (
            PARTITION BY location_code, station_code, record_date
            ORDER BY data_production_date DESC NULLS LAST, water_level_mm DESC
        ) = 1
    )
    GROUP BY location_code, record_date
    HAVING count(DISTINCT station_code) > 1
)
GROUP BY location_code
