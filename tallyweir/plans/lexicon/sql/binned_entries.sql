WITH filled AS (
    SELECT *, coalesce(frequency_index, min(frequency_index) OVER () - 1) AS f FROM ${entries}
), edges AS (
    SELECT
        *,
        list_transform((SELECT quantile_cont(f, [0, 0.2, 0.4, 0.6, 0.8, 1]) FROM filled), lambda q: round(q, 12))
            AS quintiles,
        (SELECT quantile_cont(word_len, [0.25, 0.5, 0.75]) FROM filled) AS quartiles
    FROM filled
)
SELECT
    * EXCLUDE (f, quintiles, quartiles),
    CASE WHEN f IS NOT NULL
        THEN greatest(1, len(list_filter(list_distinct(quintiles), lambda q: q < round(f, 12)))) END AS freq_bin,
    ['short', 'medium', 'long', 'very long'][1 + len(list_filter(quartiles, lambda q: word_len >= q))] AS len_bin
FROM edges
