WITH endings AS (
    SELECT gender, suffix_len, right(word, suffix_len) AS suffix
    FROM (SELECT *, unnest([2, 3, 4]) AS suffix_len FROM ${entries} WHERE gender IS NOT NULL)
), grid AS (
    SELECT suffix_len, suffix, unnest((SELECT list(DISTINCT gender) FROM endings)) AS gender FROM endings GROUP BY 1, 2
), lists AS (
    SELECT
        suffix_len, gender, suffix, count(endings.suffix) AS n_words,
        row_number() OVER (PARTITION BY suffix_len, gender ORDER BY n_words DESC, suffix) AS place
    FROM grid LEFT JOIN endings USING (suffix_len, gender, suffix)
    GROUP BY suffix_len, gender, suffix
    QUALIFY place <= 10
)
SELECT
    suffix_len, gender, place, suffix, n_words,
    round_even(10000 * n_words / sum(n_words) OVER (PARTITION BY suffix_len, gender), 0) / 100 AS percent
FROM lists
