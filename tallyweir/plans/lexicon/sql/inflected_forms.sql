-- DuckDB measures edit distance in bytes, so each pair is first respelled with one-byte characters.
SELECT word, base_form, levenshtein(translate(word, used, bytes), translate(base_form, used, bytes)) AS edits
FROM (
    SELECT
        *,
        array_to_string(list_distinct(string_split(word || base_form, '')), '') AS used,
        array_to_string(list_transform(range(1, 128), lambda code: chr(code::INT)), '') AS bytes
    FROM ${entries}
)
WHERE word <> base_form
