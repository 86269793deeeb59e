WITH counts AS (SELECT nb_loans FROM ${attributed_loans} WHERE nb_loans > 0),
bins AS (
    SELECT
        bin, lo * pow(hi / lo, bin / 50) AS bin_lo, lo * pow(hi / lo, (bin + 1) / 50) AS bin_hi,
        lo = hi OR bin = 49 AS is_last
    FROM (
        SELECT min(nb_loans) AS lo, max(nb_loans) AS hi, unnest(range(if(lo = hi, 1, 50))) AS bin
        FROM counts HAVING count(*) > 0
    )
)
SELECT bin, bin_lo, bin_hi, count(nb_loans) AS n
FROM bins LEFT JOIN counts ON nb_loans >= bin_lo AND (nb_loans < bin_hi OR is_last)
GROUP BY ALL
