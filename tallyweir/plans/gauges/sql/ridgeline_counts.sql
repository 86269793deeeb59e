WITH daily AS (
    SELECT
        location_code, record_date, max(water_level_mm) AS v,
        min(v) OVER (PARTITION BY location_code) AS lo_mm, max(v) OVER (PARTITION BY location_code) AS hi_mm
    FROM gauge_history
    WHERE location_code IS NOT NULL AND record_date IS NOT NULL AND water_level_mm IS NOT NULL
    GROUP BY location_code, record_date
)
SELECT
    location_code, year(record_date) AS year,
    if(lo_mm = hi_mm, 0, least(79, floor(80 * (v - lo_mm) / (hi_mm - lo_mm))))::INT AS bin,
    count(*) AS n_days, lo_mm, hi_mm
FROM daily
GROUP BY ALL
