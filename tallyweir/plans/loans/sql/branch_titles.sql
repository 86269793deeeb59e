SELECT
    library, title, sum(coalesce(nb_loans, 0))::BIGINT AS loans,
    row_number() OVER (PARTITION BY library ORDER BY loans DESC, title) AS place
FROM loan_history
WHERE library IS NOT NULL AND title IS NOT NULL
GROUP BY library, title
