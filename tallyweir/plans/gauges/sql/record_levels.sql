SELECT
    location_code, side,
    row_number() OVER (
        PARTITION BY location_code, side
        ORDER BY if(side = 'highest', -water_level_mm, water_level_mm), record_date, station_code NULLS LAST
    ) AS place,
    station_code, record_date, water_level_mm
FROM (SELECT *, unnest(['highest', 'lowest']) AS side FROM gauge_history)
WHERE location_code IS NOT NULL AND record_date IS NOT NULL AND water_level_mm IS NOT NULL
QUALIFY place <= if(side = 'highest', 7, 4)
