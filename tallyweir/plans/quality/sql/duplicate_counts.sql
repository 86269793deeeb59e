WITH sizes (table_name, subset, n) AS (
    SELECT 'gauge_history', 'all', n FROM (SELECT *, count(*) AS n FROM gauge_history GROUP BY ALL)
    UNION ALL SELECT 'loan_history', 'all', n
    FROM (SELECT * EXCLUDE (row_id), count(*) AS n FROM loan_history GROUP BY ALL)
    UNION ALL SELECT 'game_texts', 'all', n FROM (SELECT * EXCLUDE (row_id), count(*) AS n FROM game_texts GROUP BY ALL)
    UNION ALL SELECT 'lexicon', 'all', n FROM (SELECT * EXCLUDE (entry_id), count(*) AS n FROM lexicon GROUP BY ALL)
    UNION ALL SELECT 'gauge_history', 'key', count(*) FROM gauge_history GROUP BY location_code, record_date
    UNION ALL SELECT 'game_texts', 'key', count(*) FROM game_texts GROUP BY signature, text_content
    UNION ALL SELECT 'lexicon', 'key', count(*) FROM lexicon
    GROUP BY regexp_replace(word, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g')
)
SELECT
    table_name, subset, sum(n)::BIGINT AS n_rows, count(*) FILTER (n > 1) AS duplicate_groups,
    sum(if(n > 1, n, 0))::BIGINT AS rows_in_groups, sum(n - 1)::BIGINT AS surplus_rows
FROM sizes
GROUP BY table_name, subset
