SELECT
    word,
    array_to_string(list_transform(chars, lambda c: CASE
        WHEN contains('aeiouyàâäéèêëïîôöùûüÿ', lower(c)) THEN 'V'
            WHEN regexp_matches(c, '\pL') THEN 'C' ELSE c END), '')
        AS vc_pattern,
    greatest(1, len(list_filter(is_core, lambda core: core))) AS syllables,
    CASE WHEN from_end <= 2 THEN 'final' WHEN from_end <= 4 THEN 'penult' WHEN from_end > 4 THEN 'anté-penult' END
        AS stress
FROM (
    SELECT
        word, string_split(word, '') AS chars,
        list_transform(chars, lambda c: contains('aeiouyàâäéèêëïîôöùûüÿœæ', lower(c))) AS is_core,
        list_position(list_reverse(is_core), true) AS from_end
    FROM ${entries}
)
