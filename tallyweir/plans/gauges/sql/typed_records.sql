SELECT
    feed_seq,
    code_site AS location_code,
    code_station AS station_code,
    CASE WHEN regexp_full_match(date_obs_elab, '\d{4}-\d\d-\d\d([T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\dZ?)?')
        THEN try_cast(left(date_obs_elab, 10) AS DATE) END AS record_date,
    CASE WHEN regexp_full_match(resultat_obs_elab, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
        AND isfinite(try_cast(resultat_obs_elab AS DOUBLE))
        THEN try_cast(resultat_obs_elab AS DOUBLE) END AS water_level_mm,
    CASE WHEN regexp_full_match(date_prod, '\d{4}-\d\d-\d\d([T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\dZ?)?')
        THEN try_cast(rtrim(date_prod, 'Z') AS TIMESTAMP) END AS data_production_date,
    code_statut AS validation_status_code,
    libelle_statut AS validation_status,
    code_methode AS production_method_code,
    libelle_methode AS production_method,
    code_qualification AS quality_code,
    libelle_qualification AS quality_assessment,
    longitude,
    latitude,
    grandeur_hydro_elab AS metric_code
FROM gauge_feed
WHERE grandeur_hydro_elab = 'HIXnJ'
