WITH features AS (
    SELECT
        word, neighbours, complexity, def_char_len, def_token_len, num_senses, coalesce(frequency_index, 0) AS frequency
    FROM ${entries}
    JOIN ${neighbour_density} USING (word) JOIN ${spelling_complexity} USING (word) JOIN ${diversity} USING (word)
), scores AS (
    SELECT word, (value - avg(value) OVER w) / coalesce(nullif(stddev_samp(value) OVER w, 0), 1) AS z
    FROM (UNPIVOT features ON COLUMNS(* EXCLUDE (word)))
    WINDOW w AS (PARTITION BY name)
)
SELECT word, sqrt(sum(z * z)) AS outlier_score FROM scores GROUP BY word
