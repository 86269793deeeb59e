WITH binned AS (
    SELECT if(lo = hi, 1, greatest(1, least(10, ceil(10 * (f - lo) / (hi - lo))))) AS bin, ln(1 + num_senses) AS y
    FROM (
        SELECT num_senses, frequency_index AS f, min(f) OVER () AS lo, max(f) OVER () AS hi
        FROM ${entries} WHERE frequency_index IS NOT NULL
    )
)
SELECT bin, count(y) AS n, avg(y) AS mean_log, median(y) AS median_log, stddev_samp(y) AS std_log
FROM range(1, 11) bins (bin) LEFT JOIN binned USING (bin)
GROUP BY bin
