WITH sized AS (
    SELECT word, regexp_extract_all(lower(coalesce(definitions, '')), '[\pL\pN_]+') AS tokens, unnest([2, 3, 4]) AS n
    FROM ${entries}
), per_entry AS (
    SELECT
        n, avg(greatest(0, len(tokens) - n + 1)) AS mean_per_entry,
        median(greatest(0, len(tokens) - n + 1)) AS median_per_entry
    FROM sized GROUP BY n
), ngrams AS (
    SELECT
        word, n,
        unnest(list_transform(range(1, len(tokens) - n + 2), lambda i: array_to_string(tokens[i:i + n - 1], ' ')))
            AS ngram
    FROM sized
), counts AS (
    SELECT
        n, ngram, count(*) AS occurrences, count(DISTINCT word) AS n_entries,
        array_to_string(list_sort(list(DISTINCT word))[:2], ', ') AS examples,
        row_number() OVER (PARTITION BY n ORDER BY occurrences DESC, ngram) AS place,
        (sum(occurrences) OVER (PARTITION BY n))::BIGINT AS total_ngrams,
        count(*) OVER (PARTITION BY n) AS distinct_ngrams
    FROM ngrams GROUP BY n, ngram
)
SELECT
    n, place, ngram, occurrences, n_entries, occurrences / total_ngrams AS relative_frequency, examples,
    total_ngrams, distinct_ngrams, mean_per_entry, median_per_entry
FROM counts JOIN per_entry USING (n)
WHERE place <= 10
