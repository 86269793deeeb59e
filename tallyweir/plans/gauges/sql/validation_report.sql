WITH nulls AS (
    SELECT * FROM (UNPIVOT (SELECT count(*) - count(COLUMNS(*)) FROM gauge_history) ON COLUMNS(*)) WHERE value > 0
), figures AS (
    SELECT unnest([
        ('shape', 'rows', count(*)::DOUBLE),
        ('shape', 'columns', 14),
        ('level', 'count', count(water_level_mm)),
        ('level', 'mean', avg(water_level_mm)),
        ('level', 'std', stddev_samp(water_level_mm)),
        ('level', 'min', min(water_level_mm)),
        ('level', 'p25', quantile_cont(water_level_mm, 0.25)),
        ('level', 'p50', quantile_cont(water_level_mm, 0.5)),
        ('level', 'p75', quantile_cont(water_level_mm, 0.75)),
        ('level', 'max', max(water_level_mm)),
        ('alerts', 'count', count(*) FILTER (water_level_mm > 6000)),
        ('alerts', 'pct', 100 * count(*) FILTER (water_level_mm > 6000) / nullif(count(*), 0)),
        ('coverage', 'span_days', max(record_date) - min(record_date)),
        ('categories', 'validation_status', count(DISTINCT validation_status)),
        ('categories', 'quality_assessment', count(DISTINCT quality_assessment))
    ]) AS figure
    FROM gauge_history
)
SELECT figure[1] AS section, figure[2] AS item, figure[3] AS amount, NULL::DATE AS date_value FROM figures
UNION ALL SELECT 'coverage', 'first', NULL, min(record_date) FROM gauge_history
UNION ALL SELECT 'coverage', 'last', NULL, max(record_date) FROM gauge_history
UNION ALL SELECT 'nulls', name, value, NULL FROM nulls
UNION ALL SELECT 'null_pct', name, 100 * value / (SELECT count(*) FROM gauge_history), NULL FROM nulls
UNION ALL SELECT 'station', station_code, count(*), NULL FROM gauge_history WHERE station_code IS NOT NULL GROUP BY 2
