WITH counts AS (
    SELECT column_name, text, count(text) AS n
    FROM (SELECT gender, base_form, nullif(phonological_transcription, '') AS phonological_transcription FROM ${entries})
    UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(*)))
    GROUP BY ALL
)
SELECT
    column_name, sum(n)::BIGINT AS non_null, count(text) AS n_distinct,
    first(text ORDER BY n DESC, text) AS top_value, nullif(max(n), 0) AS top_count
FROM counts
GROUP BY column_name
