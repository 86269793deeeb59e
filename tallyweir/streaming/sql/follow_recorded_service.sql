WITH walk AS (SELECT station_code, cursor_date, page_id FROM ${tallyweir.plans.gauges/cursor_walk}),
firsts AS (
    SELECT taken.*, json_extract(body, '$.data[' || (record_no - 1) || ']') AS record
    FROM (
        SELECT * FROM ${tallyweir.plans.gauges/cursor_fetch} JOIN walk USING (station_code, page_id)
        WHERE record_date IS NOT NULL
        QUALIFY row_number() OVER (
            PARTITION BY station_code, record_date, water_level_mm ORDER BY cursor_date, record_no
        ) = 1
    ) taken
    JOIN gauge_pages USING (page_id)
),
labelled AS (
    SELECT *, record ->> 'libelle_statut' AS status, record ->> 'libelle_methode' AS method,
        record ->> 'libelle_qualification' AS quality
    FROM firsts
)
SELECT
    station_code, record_date, water_level_mm, coalesce(water_level_mm > 6000, false) AS flood_alert,
    record ->> 'code_site' AS location_code,
    CASE lower(status) WHEN 'donnée validée' THEN 'validated' WHEN 'donnée brute' THEN 'raw'
        WHEN 'donnée pré-validée' THEN 'pre-validated' ELSE status END AS validation_status,
    CASE lower(method) WHEN 'calculée' THEN 'calculated' WHEN 'mesurée' THEN 'measured'
        WHEN 'expertisée' THEN 'expert-reviewed' ELSE method END AS production_method,
    CASE lower(quality) WHEN 'bonne' THEN 'good' WHEN 'non qualifiée' THEN 'unqualified'
        WHEN 'douteuse' THEN 'dubious' ELSE quality END AS quality_assessment,
    page_id, resume_cursor
FROM labelled
LEFT JOIN (SELECT station_code, cursor_date AS resume_cursor FROM walk WHERE page_id IS NULL) USING (station_code)
