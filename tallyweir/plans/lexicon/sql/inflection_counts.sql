SELECT
    base_form, n_forms, count(*) OVER (PARTITION BY n_forms) AS lemmas_with_count,
    CASE WHEN place <= 100 THEN place END AS top_place
FROM (
    SELECT base_form, count(DISTINCT word) AS n_forms, row_number() OVER (ORDER BY n_forms DESC, base_form) AS place
    FROM ${entries} WHERE base_form IS NOT NULL GROUP BY base_form
)
