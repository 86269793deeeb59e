WITH entries AS ${entries},
grams (list_name, length, gram) AS (
    SELECT 'word_chars', 50, unnest(string_split(word, '')) FROM entries
    UNION ALL SELECT 'definition_chars', 30, unnest(string_split(definitions, '')) FROM entries WHERE definitions <> ''
    UNION ALL SELECT 'first_letters', NULL, word[1] FROM entries
    UNION ALL
    SELECT 'word_ngrams', 200, substr(word, start, size) AS gram
    FROM (
        SELECT *, unnest(range(1, length(word) - size + 2)) AS start
        FROM (SELECT word, unnest([2, 3, 4, 5]) AS size FROM entries)
    )
    WHERE regexp_full_match(gram, '[A-Za-zÀ-ÖØ-öø-ÿ0-9-]+')
)
SELECT
    list_name, row_number() OVER (PARTITION BY list_name ORDER BY count(*) DESC, gram) AS place, gram,
    count(*) AS occurrences
FROM grams
GROUP BY list_name, length, gram
QUALIFY length IS NULL OR place <= length
