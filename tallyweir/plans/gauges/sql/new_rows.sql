SELECT
    feed_seq, station_code, record_date, water_level_mm,
    station_code || '_' || record_date || '_' || water_level_mm AS dedup_key
FROM ${typed_records} f
WHERE NOT EXISTS (
    SELECT 1 FROM gauge_history h
    WHERE h.station_code IS NOT DISTINCT FROM f.station_code
        AND h.record_date IS NOT DISTINCT FROM f.record_date
        AND h.water_level_mm IS NOT DISTINCT FROM f.water_level_mm
)
