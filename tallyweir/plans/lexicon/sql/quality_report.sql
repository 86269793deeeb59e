WITH raw AS (SELECT coalesce(regexp_matches(word, '[^\t-\r\x85\pZ]'), false) AS has_word FROM lexicon),
figures AS (
    SELECT unnest([
        ('empty_words', (SELECT count(*) FROM raw WHERE NOT has_word)::DOUBLE),
        ('duplicate_words', (SELECT count(*) FROM raw WHERE has_word) - count(*)),
        ('entries', count(*)),
        ('missing_frequency', count(*) - count(frequency_index)),
        ('missing_base_form', count(*) - count(base_form)),
        ('base_mismatch', count(*) FILTER (lower(base_form) <> lower(word))),
        ('non_alphabetic', count(*) FILTER (NOT regexp_full_match(replace(word, '-', ''), '\pL+'))),
        ('transcription_pct', 100 * count(nullif(phonological_transcription, '')) / nullif(count(*), 0)),
        ('base_form_pct', 100 * count(base_form) / nullif(count(*), 0)),
        ('frequency_pct', 100 * count(frequency_index) / nullif(count(*), 0)),
        ('gender_pct', 100 * count(*) FILTER (gender IN ('m', 'f')) / nullif(count(*), 0)),
        ('reliability_pct', 100 * count(base_form) FILTER (frequency_index IS NOT NULL) / nullif(count(*), 0)),
        ('inflected_pct', 100 * count(*) FILTER (base_form IS DISTINCT FROM word) / nullif(count(*), 0))
    ]) AS figure
    FROM ${entries}
)
SELECT figure[1] AS metric, figure[2] AS amount FROM figures
