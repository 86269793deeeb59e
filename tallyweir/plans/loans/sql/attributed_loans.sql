SELECT * REPLACE (coalesce(nb_loans, 0) AS nb_loans) FROM loan_history WHERE year IS NOT NULL AND author IS NOT NULL
