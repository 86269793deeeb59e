SELECT
    measure, count(*) AS n, avg(v) AS mean, stddev_samp(v) AS std, min(v) AS min, max(v) AS max,
    quantile_cont(v, 0.25) AS q1, median(v) AS median, quantile_cont(v, 0.75) AS q3
FROM (SELECT token_count, n_sent, avg_words_per_sent FROM ${measured_texts}) UNPIVOT (v FOR measure IN (COLUMNS(*)))
GROUP BY measure
