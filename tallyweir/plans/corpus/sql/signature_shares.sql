WITH files AS (
    SELECT
        file_name, count(*) AS file_rows, row_number() OVER (ORDER BY file_rows DESC, file_name) AS file_place,
        file_rows / sum(file_rows) OVER () AS file_share
    FROM game_texts WHERE file_name IS NOT NULL GROUP BY file_name QUALIFY file_place <= 10
), chosen AS (
    SELECT file_name, signature, count(*) AS n
    FROM game_texts SEMI JOIN files USING (file_name)
    WHERE signature IS NOT NULL
    GROUP BY file_name, signature
    QUALIFY row_number() OVER (PARTITION BY file_name ORDER BY n DESC, signature) <= 5
)
SELECT file_name, signature, file_place, file_share, coalesce(n, 0) / file_rows AS share
FROM (SELECT *, unnest((SELECT list(DISTINCT signature) FROM chosen)) AS signature FROM files)
LEFT JOIN chosen USING (file_name, signature)
