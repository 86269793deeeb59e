SELECT
    column_name,
    count(*) FILTER (text IS NULL OR regexp_full_match(text, '[\t-\r\x85\pZ]*-?[\t-\r\x85\pZ]*')) AS null_count,
    100 * null_count / count(*) AS null_pct
FROM (SELECT COLUMNS(* EXCLUDE (row_id, nb_loans))::VARCHAR, nullif(nb_loans, 0)::VARCHAR AS nb_loans FROM loan_history)
UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(*)))
GROUP BY column_name
