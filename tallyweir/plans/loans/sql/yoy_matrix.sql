WITH named AS (SELECT * FROM ${attributed_loans} WHERE author <> '-'),
leaders AS (
    SELECT author, row_number() OVER (ORDER BY sum(nb_loans) DESC, author) AS author_place
    FROM named GROUP BY author QUALIFY author_place <= 50
), grid AS (
    SELECT *, unnest((SELECT list(DISTINCT year) FROM named SEMI JOIN leaders USING (author))) AS year FROM leaders
)
SELECT
    author, year, author_place, coalesce(sum(nb_loans), 0)::BIGINT AS loans,
    (loans - lag(loans) OVER w) / nullif(lag(loans) OVER w, 0) AS rel_change
FROM grid LEFT JOIN named USING (author, year)
GROUP BY author, year, author_place
WINDOW w AS (PARTITION BY author ORDER BY year)
