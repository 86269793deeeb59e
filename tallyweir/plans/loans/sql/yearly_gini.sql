SELECT year, if(sum(x) = 0, 0, 2 * sum(i * x) / (count(*) * sum(x)) - (count(*) + 1) / count(*)) AS gini
FROM (
    SELECT year, sum(nb_loans) AS x, row_number() OVER (PARTITION BY year ORDER BY x) AS i
    FROM ${attributed_loans} GROUP BY year, title
)
GROUP BY year
