SELECT
    word, contains(word, '-') AS is_hyphenated, word_len >= 12 AS is_long,
    CASE
        WHEN is_hyphenated THEN regexp_extract_all(word, '[^-]+')
        WHEN regexp_matches(word, '\p{Ll}\p{Lu}')
            THEN string_split(regexp_replace(word, '(\p{Ll})(\p{Lu})', '\1-\2', 'g'), '-')
        WHEN cut IS NOT NULL THEN [word[:cut], word[cut + 1:]]
        WHEN len(runs) > 1 THEN runs
        ELSE [word]
    END AS compound_parts
FROM (
    SELECT
        *,
        regexp_extract_all(word, '[\pL\pN]+') AS runs,
        list_max(list_filter(generate_series(2, word_len // 2), lambda i:
            regexp_matches(word[i], '\pL')
            AND NOT contains('aeiouyàâäéèêëïîôöùûüÿ', lower(word[i]))
            AND contains('aeiouyàâäéèêëïîôöùûüÿ', lower(word[i + 1])))) AS cut
    FROM ${entries}
)
