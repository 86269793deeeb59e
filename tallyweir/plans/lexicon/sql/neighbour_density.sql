WITH words AS (SELECT word FROM ${entries}),
cuts AS (
    SELECT word, word[:i - 1] AS head, word[i + 1:] AS tail
    FROM (SELECT word, unnest(generate_series(1, length(word))) AS i FROM words)
), pairs (word, other) AS (
    SELECT a.word, b.word FROM cuts a JOIN cuts b USING (head, tail) WHERE a.word <> b.word
    UNION SELECT c.word, w.word FROM cuts c JOIN words w ON w.word = head || tail
    UNION SELECT w.word, c.word FROM cuts c JOIN words w ON w.word = head || tail
)
SELECT word, count(other) AS neighbours FROM words LEFT JOIN pairs USING (word) GROUP BY word
