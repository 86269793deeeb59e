SELECT word, generate_subscripts(pieces, 1) AS sense_no, unnest(pieces) AS sense, num_senses, is_most_polysemous
FROM (
    SELECT
        word, num_senses, num_senses = max(num_senses) OVER () AS is_most_polysemous,
        string_split(definitions, '|')
            .list_transform(lambda s: regexp_replace(s, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g'))
            .list_filter(lambda s: s <> '') AS pieces
    FROM ${entries}
)
