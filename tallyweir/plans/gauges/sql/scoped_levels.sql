SELECT 'location' AS scope, location_code, water_level_mm AS level FROM gauge_history
WHERE water_level_mm IS NOT NULL AND location_code IS NOT NULL
UNION ALL
SELECT 'all', NULL, water_level_mm FROM gauge_history WHERE water_level_mm IS NOT NULL
