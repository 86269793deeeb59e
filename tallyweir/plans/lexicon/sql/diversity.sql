SELECT
    word, length(coalesce(definitions, '')) AS def_char_len, len(tokens) AS def_token_len,
    len(list_distinct(tokens)) / greatest(1, len(tokens)) AS def_diversity
FROM (SELECT *, regexp_extract_all(lower(coalesce(definitions, '')), '\pL+') AS tokens FROM ${entries})
