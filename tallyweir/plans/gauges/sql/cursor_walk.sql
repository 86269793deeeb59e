WITH RECURSIVE pages AS (
    SELECT
        *,
        list_transform(
            json_extract(body, '$.data[*]'),
            lambda r: {
                day: CASE WHEN regexp_full_match(r ->> 'date_obs_elab', '\d{4}-\d\d-\d\d')
                    THEN try_cast(r ->> 'date_obs_elab' AS DATE) END,
                level: CASE WHEN json_type(r, 'resultat_obs_elab') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
                    THEN (r ->> 'resultat_obs_elab')::DOUBLE END
            }
        ) AS records,
        list_max(list_transform(records, lambda r: r.day)) AS latest
    FROM (
        SELECT * FROM gauge_pages
        WHERE http_status = 200 AND CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' END
        QUALIFY row_number() OVER (PARTITION BY station_code, cursor_date ORDER BY page_id) = 1
    )
), asked AS (
    SELECT DISTINCT station_code, DATE '1900-01-01' AS cursor_date FROM gauge_pages
    UNION ALL
    SELECT station_code, latest + 1
    FROM asked JOIN pages USING (station_code, cursor_date)
    WHERE len(records) >= page_size AND latest >= cursor_date AND latest < DATE '2026-06-30'
)
SELECT station_code, cursor_date, page_id, records FROM asked LEFT JOIN pages USING (station_code, cursor_date)
