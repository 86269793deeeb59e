SELECT
    validation_status, quality_assessment, production_method, count(*) AS n_rows, n_rows / sum(n_rows) OVER () AS share
FROM gauge_history
GROUP BY validation_status, quality_assessment, production_method
