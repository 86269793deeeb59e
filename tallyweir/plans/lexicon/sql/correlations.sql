WITH firsts AS (
    SELECT
        *, unnest(['word_len', 'frequency_index', 'num_senses']) AS feature_a,
        unnest([word_len, frequency_index, num_senses]) AS a
    FROM ${entries}
), pairs AS (
    SELECT
        *, unnest(['word_len', 'frequency_index', 'num_senses']) AS feature_b,
        unnest([word_len, frequency_index, num_senses]) AS b
    FROM firsts
)
SELECT feature_a, feature_b, count(a + b) AS n, nullif(corr(a, b), 'nan'::DOUBLE) AS r FROM pairs GROUP BY ALL
