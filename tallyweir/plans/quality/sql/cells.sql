-- One row per cell of the four datasets. The list keeps null values, which UNPIVOT would drop.
SELECT table_name, line, column_name, cell[1] AS kind, cell[2] AS text
FROM (
    SELECT 'gauge_history' AS table_name, *
    FROM (
        SELECT row_number() OVER () AS line, [typeof(COLUMNS(*)), COLUMNS(*)::VARCHAR] AS '\0'
        FROM gauge_history
    ) UNPIVOT (cell FOR column_name IN (COLUMNS(* EXCLUDE (line))))
    UNION ALL
    SELECT 'loan_history' AS table_name, *
    FROM (
        SELECT row_id AS line, [typeof(COLUMNS(* EXCLUDE (row_id))), COLUMNS(* EXCLUDE (row_id))::VARCHAR] AS '\0'
        FROM loan_history
    ) UNPIVOT (cell FOR column_name IN (COLUMNS(* EXCLUDE (line))))
    UNION ALL
    SELECT 'game_texts' AS table_name, *
    FROM (
        SELECT row_id AS line, [typeof(COLUMNS(* EXCLUDE (row_id))), COLUMNS(* EXCLUDE (row_id))::VARCHAR] AS '\0'
        FROM game_texts
    ) UNPIVOT (cell FOR column_name IN (COLUMNS(* EXCLUDE (line))))
    UNION ALL
    SELECT 'lexicon' AS table_name, *
    FROM (
        SELECT entry_id AS line, [typeof(COLUMNS(* EXCLUDE (entry_id))), COLUMNS(* EXCLUDE (entry_id))::VARCHAR] AS '\0'
        FROM lexicon
    ) UNPIVOT (cell FOR column_name IN (COLUMNS(* EXCLUDE (line))))
)
