SELECT
    row_id,
    regexp_replace(normal, '<[^<>]+>|\[[^\[\]]+\]|\{[^{}]+\}', ' ', 'g')
        .regexp_replace('[\x00-\x08\x0B\x0C\x0E-\x1F\x7F-\x9F"“”]', '', 'g')
        .regexp_replace('[\t-\r\pZ]+', ' ', 'g')
        .trim()
        .lower() AS cleaned_text,
    coalesce(array_to_string(regexp_extract_all(normal, '<[^<>]+>|\[[^\[\]]+\]|\{[^{}]+\}'), ' '), '') AS paratext
FROM (
    -- nfc_normalize stops at a NUL character, so it is given the pieces between them.
    SELECT
        row_id,
        string_split(coalesce(text_content, ''), chr(0))
            .list_transform(lambda piece: nfc_normalize(piece))
            .array_to_string(chr(0))
            .replace(chr(65533), '') AS normal
    FROM game_texts
)
