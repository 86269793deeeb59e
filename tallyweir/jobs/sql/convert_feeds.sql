WITH cells AS (
    SELECT 'gauge_feed' AS table_name, feed_seq, column_name, text
    FROM gauge_feed UNPIVOT INCLUDE NULLS (text FOR column_name IN (
        code_site, code_station, date_obs_elab, resultat_obs_elab, date_prod, libelle_statut, libelle_methode,
        libelle_qualification, grandeur_hydro_elab
    ))
    UNION ALL
    SELECT 'loan_feed', feed_seq, column_name, text
    FROM loan_feed UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(* EXCLUDE (feed_seq))))
), tested AS (
    SELECT
        *,
        regexp_full_match(text, '\d{4}-\d\d-\d\d([T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\dZ?)?')
            AND try_cast(left(text, 10) AS DATE) IS NOT NULL AS is_date,
        regexp_full_match(text, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
            AND coalesce(isfinite(try_cast(text AS DOUBLE)), false) AS is_number,
        text IS NOT NULL AND count(text) OVER (PARTITION BY table_name, column_name ORDER BY feed_seq) <= 10 AS is_probe
    FROM cells
)
SELECT
    table_name, column_name,
    CASE WHEN bool_and(is_date) FILTER (is_probe) THEN 'date' WHEN bool_and(is_number) FILTER (is_probe) THEN 'number'
        ELSE 'string' END AS inferred_type,
    count(text) AS non_null,
    CASE inferred_type WHEN 'date' THEN count(text) FILTER (NOT is_date)
        WHEN 'number' THEN count(text) FILTER (NOT is_number)
        ELSE 0 END AS lost
FROM tested
GROUP BY table_name, column_name
