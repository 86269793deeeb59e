SELECT
    coalesce(sum(occurrences), 0)::BIGINT AS n_tokens, count(*) AS vocabulary_size,
    vocabulary_size / nullif(n_tokens, 0) AS type_token_ratio,
    count(*) FILTER (occurrences = 1) AS hapax_count, hapax_count / nullif(vocabulary_size, 0) AS hapax_share
FROM ${token_counts}
