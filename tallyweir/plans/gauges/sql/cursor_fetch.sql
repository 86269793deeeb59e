SELECT page_id, record_no, station_code, r.day AS record_date, r.level AS water_level_mm, complete
FROM (
    SELECT page_id, station_code, complete, unnest(records) AS r, generate_subscripts(records, 1) AS record_no
    FROM (SELECT *, bool_and(page_id IS NOT NULL) OVER (PARTITION BY station_code) AS complete FROM ${cursor_walk})
)
