SELECT
    signature, count(text_content) AS n_texts, 1 - count(text_content) / count(*) AS missing_share,
    count(DISTINCT file_name) AS n_files,
    count(*) FILTER (regexp_matches(text_content, '[\x00-\x1F\x7F-\x9F]')) AS control_rows,
    count(*) FILTER (regexp_matches(text_content, '^[\t-\r\x85\pZ]')) AS leading_space_rows,
    count(*) FILTER (square > 0) AS square_rows, coalesce(sum(square), 0)::BIGINT AS square_spans,
    count(*) FILTER (curly > 0) AS curly_rows, coalesce(sum(curly), 0)::BIGINT AS curly_spans,
    count(*) FILTER (angle > 0) AS angle_rows, coalesce(sum(angle), 0)::BIGINT AS angle_spans,
    count(*) FILTER (mixed > 0) AS any_rows, coalesce(sum(mixed), 0)::BIGINT AS any_spans
FROM (
    SELECT
        *,
        len(regexp_extract_all(text_content, '\[[^\]]+\]')) AS square,
        len(regexp_extract_all(text_content, '\{[^}]+\}')) AS curly,
        len(regexp_extract_all(text_content, '<[^>]+>')) AS angle,
        len(regexp_extract_all(text_content, '[\[{<][^\]}>]+[\]}>]')) AS mixed
    FROM game_texts
)
GROUP BY signature
