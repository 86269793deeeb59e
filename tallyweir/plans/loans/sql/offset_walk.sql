WITH RECURSIVE pages AS (
    SELECT
        *, json_extract(body, '$.results[*]') AS records,
        coalesce(try_cast(body ->> 'total_count' AS DOUBLE), 0) AS total
    FROM (
        SELECT * FROM loan_pages
        WHERE http_status = 200 AND CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' END
        QUALIFY row_number() OVER (PARTITION BY dataset_id, list_year, page_offset ORDER BY page_id) = 1
    )
    WHERE page_offset <= 9800
), asked AS (
    SELECT DISTINCT dataset_id, list_year, 0 AS page_offset, 0::BIGINT AS taken FROM loan_pages
    UNION ALL
    SELECT dataset_id, list_year, page_offset + 100, taken + len(records)
    FROM asked JOIN pages USING (dataset_id, list_year, page_offset)
    WHERE len(records) > 0 AND taken + len(records) < total
)
SELECT
    dataset_id, list_year, page_offset, page_id, media_type, records,
    coalesce(
        max(CASE WHEN page_id IS NULL THEN if(page_offset > 9800, 'capped', 'failed') END)
            OVER (PARTITION BY dataset_id, list_year),
        'complete'
    ) AS outcome
FROM asked LEFT JOIN pages USING (dataset_id, list_year, page_offset)
