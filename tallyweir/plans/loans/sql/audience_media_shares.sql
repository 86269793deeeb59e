WITH used AS (SELECT * FROM ${attributed_loans} WHERE audience IS NOT NULL AND media_type IS NOT NULL),
grid AS (
    SELECT audience, unnest((SELECT list(DISTINCT media_type) FROM used)) AS media_type FROM used GROUP BY audience
)
SELECT
    audience, media_type, coalesce(sum(nb_loans), 0)::BIGINT AS loans,
    coalesce(loans / nullif(sum(loans) OVER (PARTITION BY audience), 0), 0) AS share
FROM grid LEFT JOIN used USING (audience, media_type)
GROUP BY audience, media_type
