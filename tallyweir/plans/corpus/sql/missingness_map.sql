WITH flags AS (
    SELECT
        100 * (row_number() OVER (ORDER BY row_id) - 1) // count(*) OVER () AS band, COLUMNS(* EXCLUDE (row_id)) IS NULL
    FROM game_texts
)
SELECT band, column_name, count(*) AS n_rows, count(*) FILTER (is_null) AS null_count, null_count / n_rows AS null_share
FROM (UNPIVOT flags ON COLUMNS(* EXCLUDE (band)) INTO NAME column_name VALUE is_null)
GROUP BY band, column_name
