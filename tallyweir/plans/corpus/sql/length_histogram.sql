WITH counts AS (
    SELECT least(49, floor(50 * (v - lo) / (hi - lo))) AS bin, lo, hi, count(*) AS n
    FROM (
        SELECT
            token_count::DOUBLE AS v, if(min(v) OVER () = max(v) OVER (), 0.5, 0) AS margin,
            min(v) OVER () - margin AS lo, max(v) OVER () + margin AS hi
        FROM ${measured_texts}
    )
    GROUP BY ALL
)
SELECT bin, lo + bin * (hi - lo) / 50 AS bin_lo, lo + (bin + 1) * (hi - lo) / 50 AS bin_hi, coalesce(n, 0) AS n
FROM (SELECT lo, hi, unnest(range(50)) AS bin FROM counts GROUP BY lo, hi) LEFT JOIN counts USING (bin, lo, hi)
