SELECT
    library, sum(nb_loans)::BIGINT AS loans,
    avg(loans) OVER () AS mean_of_totals, median(loans) OVER () AS median_of_totals
FROM ${attributed_loans}
GROUP BY library
