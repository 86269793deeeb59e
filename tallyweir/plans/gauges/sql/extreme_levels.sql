SELECT
    location_code, station_code, record_date, water_level_mm,
    (SELECT quantile_cont(water_level_mm, 0.99) FROM gauge_history) AS threshold_mm
FROM gauge_history
WHERE water_level_mm >= (SELECT round(quantile_cont(water_level_mm, 0.99), 9) FROM gauge_history)
