SELECT 'head' AS side, *, row_number() OVER (ORDER BY row_id) AS place FROM game_texts QUALIFY place <= 5
UNION ALL
SELECT 'tail', *, row_number() OVER (ORDER BY row_id DESC) AS place FROM game_texts QUALIFY place <= 5
