WITH cells AS (
    UNPIVOT (
        SELECT COLUMNS(
            ['water_level_mm', 'validation_status_code', 'production_method_code', 'quality_code', 'longitude',
                'latitude']
        )::DOUBLE
        FROM gauge_history
    ) ON COLUMNS(*) INTO NAME column_name VALUE v
), axes AS (
    SELECT column_name, min(v) - if(min(v) = max(v), 0.5, 0) AS lo, max(v) + if(min(v) = max(v), 0.5, 0) AS hi
    FROM cells GROUP BY column_name
), counts AS (
    SELECT column_name, least(29, floor(30 * (v - lo) / (hi - lo))) AS bin, count(*) AS n
    FROM cells JOIN axes USING (column_name) GROUP BY ALL
)
SELECT
    column_name, bin, lo + bin * (hi - lo) / 30 AS bin_lo, lo + (bin + 1) * (hi - lo) / 30 AS bin_hi,
    coalesce(n, 0) AS n
FROM (SELECT *, unnest(range(30)) AS bin FROM axes) LEFT JOIN counts USING (column_name, bin)
