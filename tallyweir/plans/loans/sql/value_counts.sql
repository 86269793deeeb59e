WITH loans AS ${attributed_loans},
cells AS (
    SELECT unnest([
        {field: 'media_type', label: media_type, author: NULL::VARCHAR, length: NULL::INT},
        {field: 'audience', label: audience, author: NULL, length: NULL},
        {field: 'media_subtype', label: media_subtype, author: NULL, length: 20},
        {field: 'publisher', label: publisher, author: NULL, length: 5},
        {field: 'classification', label: classification, author: NULL, length: 5},
        {field: 'library', label: library, author: NULL, length: 5},
        {field: 'spine_label', label: spine_label, author: NULL, length: 5},
        {field: 'work', label: title, author: author, length: 10}
    ], recursive := true)
    FROM loans
)
SELECT
    field, row_number() OVER (PARTITION BY field ORDER BY count(*) DESC, label NULLS LAST, author) AS place,
    label, author, count(*) AS n_rows, count(*) / (SELECT count(*) FROM loans) AS share
FROM cells
WHERE label IS NOT NULL OR field IN ('media_type', 'audience', 'media_subtype')
GROUP BY field, label, author, length
QUALIFY length IS NULL OR place <= length
