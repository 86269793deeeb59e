WITH cells AS ${cells},
tables AS (SELECT table_name, count(DISTINCT line) FILTER (text IS NULL) AS rows_with_null FROM cells GROUP BY ALL),
counts AS (SELECT table_name, column_name, kind, text, count(*) AS n FROM cells GROUP BY ALL)
SELECT
    table_name, column_name,
    MAP {'VARCHAR': 'string', 'INTEGER': 'int', 'DOUBLE': 'double', 'DATE': 'date', 'TIMESTAMP': 'timestamp_ntz'}[kind]
        AS data_type,
    sum(n)::BIGINT AS n_rows, rows_with_null,
    coalesce(sum(n) FILTER (text IS NULL), 0)::BIGINT AS null_count, 100 * null_count / n_rows AS null_pct,
    count(*) AS n_distinct, count(*) FILTER (n > 1) AS repeated_values,
    round_even(100000 * (n_rows - n_distinct) / n_rows, 0) / 1000 AS duplicate_pct,
    first(text ORDER BY n DESC, text) FILTER (kind = 'VARCHAR' AND text IS NOT NULL) AS top_value,
    max(n) FILTER (kind = 'VARCHAR' AND text IS NOT NULL) AS top_count,
    CASE WHEN kind = 'VARCHAR' AND n_distinct < 10
        THEN coalesce(list(text ORDER BY text) FILTER (text IS NOT NULL), []) END AS few_values
FROM counts JOIN tables USING (table_name)
GROUP BY table_name, column_name, kind, rows_with_null
