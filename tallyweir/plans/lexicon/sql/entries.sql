SELECT
    entry_id, trimmed AS word, nullif(gender, '') AS gender,
    nullif(regexp_replace(base_form, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g'), '') AS base_form,
    phonological_transcription,
    CASE WHEN regexp_full_match(frequency_index, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
        AND isfinite(try_cast(frequency_index AS DOUBLE))
        THEN try_cast(frequency_index AS DOUBLE) END AS frequency_index,
    definitions,
    length(trimmed) AS word_len,
    len(list_filter(string_split(coalesce(definitions, ''), '|'), lambda s: regexp_matches(s, '[^\t-\r\x85\pZ]')))
        AS num_senses
FROM (SELECT *, regexp_replace(word, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g') AS trimmed FROM lexicon)
WHERE trimmed <> ''
QUALIFY row_number() OVER (PARTITION BY trimmed ORDER BY entry_id) = 1
