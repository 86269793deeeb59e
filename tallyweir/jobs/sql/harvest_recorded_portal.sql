WITH RECURSIVE offered AS (
    SELECT walk.dataset_id, walk.list_year, walk.media_type
    FROM ${tallyweir.plans.loans/offset_walk} walk JOIN loan_pages USING (page_id)
    WHERE walk.page_offset = 0 AND CASE WHEN json_valid(body) THEN try_cast(body ->> 'total_count' AS DOUBLE) END > 0
),
firsts AS (
    SELECT media_type, coalesce(max(year) + 1, 2011) AS list_year
    FROM (SELECT unnest(['films', 'imprimes', 'cds']) AS media_type) LEFT JOIN loan_history USING (media_type)
    GROUP BY media_type
),
planned AS (
    SELECT media_type, list_year FROM offered SEMI JOIN firsts USING (media_type, list_year)
    UNION
    SELECT o.media_type, o.list_year
    FROM offered o JOIN planned p ON o.media_type = p.media_type AND o.list_year = p.list_year + 1
),
loan_feed AS (
    SELECT {page_id: page_id, record_no: record_no, outcome: outcome} AS feed_seq, *
    FROM (SELECT * EXCLUDE (media_type) FROM ${tallyweir.plans.loans/offset_fetch})
    JOIN (SELECT * FROM offered SEMI JOIN planned USING (media_type, list_year)) USING (dataset_id, list_year)
)
SELECT
    feed_seq.page_id AS page_id, feed_seq.record_no AS record_no, * EXCLUDE (feed_seq), feed_seq.outcome AS outcome,
    array_to_string([year::VARCHAR, coalesce(nb_loans::VARCHAR, '""')] || [
        '"' || replace(coalesce(field, ''), '"', '""') || '"'
        FOR field IN [title, author, publisher, classification, library, spine_label, audience, media_subtype, media_type]
    ], ',') AS csv_record
FROM ${tallyweir.plans.loans/clean_records}
