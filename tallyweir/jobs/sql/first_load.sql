SELECT
    location_code, station_code, record_date, water_level_mm, coalesce(water_level_mm > 6000, false) AS flood_alert,
    data_production_date, validation_status_code,
    CASE lower(validation_status) WHEN 'donnée validée' THEN 'validated' WHEN 'donnée brute' THEN 'raw'
        WHEN 'donnée pré-validée' THEN 'pre-validated' ELSE validation_status END AS validation_status,
    production_method_code,
    CASE lower(production_method) WHEN 'calculée' THEN 'calculated' WHEN 'mesurée' THEN 'measured'
        WHEN 'expertisée' THEN 'expert-reviewed' ELSE production_method END AS production_method,
    quality_code,
    CASE lower(quality_assessment) WHEN 'bonne' THEN 'good' WHEN 'non qualifiée' THEN 'unqualified'
        WHEN 'douteuse' THEN 'dubious' ELSE quality_assessment END AS quality_assessment,
    longitude, latitude, metric_code
FROM ${tallyweir.plans.gauges/typed_records}
WHERE station_code IN (SELECT station_code FROM gauge_stations) AND record_date >= DATE '1900-01-01'
