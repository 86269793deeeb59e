WITH per_text AS (
    SELECT text_id AS row_id, count(*) AS n_sent, sum(n_tokens) AS n_tokens, max(n_tokens) AS longest
    FROM ${tallyweir.jobs/split_corpora}
    WHERE corpus = 'game_texts'
    GROUP BY text_id
)
SELECT
    row_id, coalesce(n_sent, 0) AS n_sent, coalesce(n_tokens / n_sent, 0) AS avg_words_per_sent,
    coalesce(longest, 0) AS longest_sentence
FROM game_texts LEFT JOIN per_text USING (row_id)
