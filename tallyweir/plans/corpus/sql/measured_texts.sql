SELECT
    *,
    regexp_extract_all(cleaned_text, '[^ ]+') AS tokens,
    length(cleaned_text) AS char_len,
    len(tokens) AS token_count,
    len(list_filter(tokens, lambda token, i: right(token, 1) IN ('.', '!', '?') OR i = len(tokens))) AS n_sent,
    if(n_sent = 0, 0, token_count / n_sent) AS avg_words_per_sent
FROM game_texts JOIN ${clean_texts} USING (row_id)
