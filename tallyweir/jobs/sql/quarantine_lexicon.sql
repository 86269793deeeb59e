WITH trimmed AS (
    SELECT * REPLACE (
        nullif(regexp_replace(word, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g'), '') AS word,
        nullif(regexp_replace(base_form, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g'), '') AS base_form
    )
    FROM lexicon
), words AS (
    SELECT word, min(entry_id) AS first_entry_id, count(*) AS copies FROM trimmed GROUP BY word
)
SELECT
    entry_id, word,
    list_filter([
        CASE WHEN NOT regexp_full_match(coalesce(word, ''), '[\pL\pM''’-]+') THEN 'word' END,
        CASE WHEN NOT regexp_full_match(coalesce(base_form, ''), '[\pL\pM''’-]+') THEN 'base_form' END,
        CASE WHEN gender NOT IN ('', 'm', 'f') THEN 'gender' END,
        CASE WHEN regexp_matches(phonological_transcription, '[,|]|[^\x00-\x7F]') THEN 'transcription' END,
        CASE WHEN (regexp_full_match(frequency_index, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
            AND try_cast(frequency_index AS DOUBLE) BETWEEN 0.002 AND 0.4) IS NOT TRUE THEN 'frequency' END,
        CASE WHEN NOT regexp_matches(coalesce(definitions, ''), '[^|\t-\r\x85\pZ]') THEN 'definitions' END,
        CASE WHEN entry_id > first_entry_id THEN 'repeated' END
    ], lambda fault: fault IS NOT NULL) AS faults,
    first_entry_id, copies, len(faults) = 0 AS accepted
FROM trimmed LEFT JOIN words USING (word)
