WITH pieces AS (
    SELECT word, unnest(list) AS piece, generate_subscripts(list, 1) AS i
    FROM (SELECT word, regexp_extract_all(lower(definitions), '\pL+|[^\t-\r\x85\pZ]') AS list FROM ${entries})
), pairs AS (
    SELECT piece || ' ' || lead(piece) OVER w AS bigram
    FROM pieces LEFT JOIN word_tags ON form = piece
    WINDOW w AS (PARTITION BY word ORDER BY i)
    QUALIFY pos IN ('ADJ', 'NOUN', 'PROPN') AND lead(pos) OVER w IN ('NOUN', 'PROPN')
)
SELECT row_number() OVER (ORDER BY count(*) DESC, bigram) AS place, bigram, count(*) AS occurrences
FROM pairs GROUP BY bigram QUALIFY place <= 50
