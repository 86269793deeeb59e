SELECT
    word,
    regexp_full_match(replace(word, '-', ''), '\pL+') AS is_alpha,
    (if(phonological_transcription <> '', 1, 0) + if(base_form IS NOT NULL, 1, 0) + if(gender IN ('m', 'f'), 1, 0)
        + if(frequency_index IS NOT NULL, 1, 0) - if(regexp_matches(word, '[^\pL\pN_ -]'), 0.5, 0))::DOUBLE
        AS provenance_score,
    coalesce(edits > 2, false) AND NOT (starts_with(word, base_form) AND word_len - length(base_form) <= 4)
        AS likely_irregular
FROM ${entries} LEFT JOIN ${inflected_forms} USING (word, base_form)
