WITH lines AS (
    SELECT speaker, nullif(quest, '') AS quest, cleaned_text
    FROM game_texts JOIN ${tallyweir.plans.corpus/clean_texts} USING (row_id)
    WHERE speaker <> ''
), counts AS (
    SELECT speaker, regexp_replace(piece, '^\PL+|\PL+$', '', 'g') AS term, count(*) AS uses
    FROM (SELECT speaker, unnest(string_split(cleaned_text, ' ')) AS piece FROM lines)
    GROUP BY ALL
), scored AS (
    SELECT *, round(uses * ln((SELECT count(DISTINCT speaker) FROM lines) / count(*) OVER (PARTITION BY term)), 6) AS score
    FROM counts
    WHERE term <> '' AND NOT EXISTS (FROM stop_words WHERE lang = 'en' AND word = term)
)
SELECT
    speaker, n_lines, n_quests, coalesce(sum(uses), 0)::BIGINT AS n_terms, count(term) AS vocabulary,
    list_filter(list(term ORDER BY score DESC, term), lambda found: found IS NOT NULL)[:10] AS top_terms
FROM (SELECT speaker, count(*) AS n_lines, count(DISTINCT quest) AS n_quests FROM lines GROUP BY speaker)
LEFT JOIN scored USING (speaker)
GROUP BY speaker, n_lines, n_quests
