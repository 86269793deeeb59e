WITH corpora AS (
    SELECT {corpus: 'game_texts', text_id: row_id} AS row_id, text_content FROM game_texts
    UNION ALL
    SELECT {corpus: 'documents', text_id: doc_id}, text FROM documents
),
cleaned AS (
    WITH game_texts AS (SELECT * FROM corpora)
    SELECT row_id.corpus AS corpus, row_id.text_id AS text_id, string_split(cleaned_text, ' ') AS pieces
    FROM ${tallyweir.plans.corpus/clean_texts}
    WHERE cleaned_text <> ''
),
tokens AS (SELECT corpus, text_id, unnest(pieces) AS token, generate_subscripts(pieces, 1) AS place FROM cleaned),
counts AS (SELECT corpus, token, count(*) AS n FROM tokens GROUP BY ALL),
shares AS (SELECT corpus, avg(ends_with(token, '.')::INT) AS p FROM tokens GROUP BY corpus HAVING p > 0 AND p < 1),
abbreviations AS (
    SELECT corpus, token, true AS is_abbreviation
    FROM (
        SELECT dotted.*, coalesce(bare.n, 0) AS b, length(replace(dotted.token, '.', '')) AS letters
        FROM counts dotted LEFT JOIN counts bare ON bare.corpus = dotted.corpus AND bare.token || '.' = dotted.token
        WHERE regexp_matches(dotted.token, '\pL\.$')
    )
    JOIN shares USING (corpus)
    WHERE 2 * (n * ln(0.99 / p) + b * ln(0.01 / (1 - p))) * (length(token) - letters) * exp(-letters) * pow(letters, -b)
        >= 0.3
),
numbered AS (
    SELECT *, 1 + count(*) FILTER (right(token, 1) IN ('.', '!', '?') AND is_abbreviation IS NULL) OVER (
        PARTITION BY corpus, text_id ORDER BY place ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ) AS sentence_no
    FROM tokens LEFT JOIN abbreviations USING (corpus, token)
)
SELECT corpus, text_id, sentence_no::INT AS sentence_no, string_agg(token, ' ' ORDER BY place) AS sentence,
    count(*)::INT AS n_tokens
FROM numbered
GROUP BY corpus, text_id, sentence_no
