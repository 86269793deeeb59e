SELECT
    ['file_signature', 'signature', 'all'][1 + grouping(file_name) + grouping(signature)] AS scope,
    file_name, signature, count(*) AS n_rows,
    sum(char_len)::BIGINT AS char_sum, avg(char_len) AS char_mean, median(char_len) AS char_median,
    min(char_len) AS char_min, max(char_len) AS char_max,
    sum(token_count)::BIGINT AS token_sum, avg(token_count) AS token_mean
FROM ${measured_texts}
GROUP BY ROLLUP (signature, file_name)
HAVING count(*) > 0
    AND (grouping(signature) = 1 OR signature IS NOT NULL)
    AND (grouping(file_name) = 1 OR file_name IS NOT NULL)
