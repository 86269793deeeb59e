SELECT h.location_code, record_date, station_code, water_level_mm, count(*) OVER day AS candidates
FROM gauge_history h LEFT JOIN gauge_stations USING (station_code)
WHERE h.location_code IS NOT NULL AND record_date IS NOT NULL AND water_level_mm IS NOT NULL
WINDOW day AS (PARTITION BY h.location_code, record_date)
QUALIFY row_number() OVER (
    day ORDER BY priority NULLS LAST, data_production_date DESC NULLS LAST, station_code NULLS LAST, water_level_mm DESC
) = 1
