SELECT h.location_code, station_code, record_date, water_level_mm
FROM gauge_history h
SEMI JOIN ${alert_episodes} e ON e.location_code = h.location_code AND record_date BETWEEN start_date AND end_date
