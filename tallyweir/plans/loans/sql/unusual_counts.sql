WITH measured AS (
    SELECT
        row_id, nb_loans,
        quantile_cont(nb_loans, 0.25) OVER () AS q1, quantile_cont(nb_loans, 0.75) OVER () AS q3,
        CASE WHEN min(logged) OVER () < max(logged) OVER ()
            THEN (logged - avg(logged) OVER ()) / stddev_pop(logged) OVER () END AS z_score
    FROM (SELECT *, CASE WHEN nb_loans > 0 THEN ln(1.0 + nb_loans) END AS logged FROM ${attributed_loans})
)
SELECT
    row_id, nb_loans, nb_loans < q1 - 1.5 * (q3 - q1) OR nb_loans > q3 + 1.5 * (q3 - q1) AS iqr_outlier,
    coalesce(abs(z_score) > 3, false) AS z_outlier, z_score
FROM measured
WHERE iqr_outlier OR z_outlier
