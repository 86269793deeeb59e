WITH ranked AS (
    SELECT row_number() OVER w AS place, title, loans, sum(loans) OVER w / nullif(sum(loans) OVER (), 0) AS cum_share
    FROM (SELECT title, sum(nb_loans)::BIGINT AS loans FROM ${attributed_loans} GROUP BY title)
    WINDOW w AS (ORDER BY loans DESC, title NULLS LAST)
)
SELECT *, (SELECT count(*) FROM ranked WHERE cum_share <= 0.01) AS titles_in_first_percent FROM ranked WHERE place <= 20
