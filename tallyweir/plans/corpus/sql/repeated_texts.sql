SELECT * EXCLUDE (place), CASE WHEN place <= 10 THEN place END AS top_place
FROM (
    SELECT
        signature, text_content, count(*) AS n_rows, min(row_id) AS first_row_id,
        row_number() OVER (ORDER BY n_rows DESC, signature, text_content) AS place
    FROM game_texts
    WHERE signature IS NOT NULL AND text_content IS NOT NULL
    GROUP BY signature, text_content
    HAVING n_rows > 1
)
