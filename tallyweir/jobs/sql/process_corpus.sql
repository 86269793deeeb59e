SELECT
    row_id, cleaned_text, paratext, char_len, token_count, n_sent, avg_words_per_sent,
    coalesce(array_to_string(list_filter(tokens, lambda token: NOT list_contains(stops, token)), ' '), '')
        AS clean_no_stops
FROM (
    SELECT *, (SELECT coalesce(list(word), []) FROM stop_words WHERE lang = 'en') AS stops
    FROM ${tallyweir.plans.corpus/measured_texts}
)
