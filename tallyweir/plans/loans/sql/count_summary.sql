SELECT
    media_type, count(*) AS n, avg(nb_loans) AS mean, stddev_samp(nb_loans) AS std,
    min(nb_loans) AS min, max(nb_loans) AS max,
    quantile_cont(nb_loans, 0.25) AS p25, quantile_cont(nb_loans, 0.5) AS p50, quantile_cont(nb_loans, 0.75) AS p75,
    quantile_cont(nb_loans, 0.9) AS p90, quantile_cont(nb_loans, 0.99) AS p99
FROM ${attributed_loans}
GROUP BY media_type
