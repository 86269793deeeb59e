WITH words AS (
    SELECT form, count(*) AS occurrences
    FROM (SELECT unnest(regexp_extract_all(lower(definitions), '\pL+')) AS form FROM ${entries})
    GROUP BY form
),
rules AS (
    SELECT
        form AS model, lower(lemma) AS listed_lemma,
        list_max([n FOR n IN range(least(length(form), length(listed_lemma)) + 1) IF form[:n] = listed_lemma[:n]]) AS kept,
        form[kept + 1:] AS old, listed_lemma[kept + 1:] AS new
    FROM word_tags
),
word_endings AS (SELECT form, right(form, unnest(range(1, length(form) + 1))) AS ending FROM words),
model_endings AS (SELECT *, right(model, unnest(range(1, length(model) + 1))) AS ending FROM rules),
chosen AS (
    SELECT form, form[:length(form) - length(old)] || new AS rewritten
    FROM word_endings JOIN model_endings USING (ending)
    WHERE model <> form AND ends_with(form, old) AND length(old) < length(form)
    GROUP BY form, ending, old, new
    QUALIFY row_number() OVER (PARTITION BY form ORDER BY length(ending) DESC, count(*) DESC, old, new) = 1
)
SELECT
    form, occurrences, model IS NOT NULL AS listed, coalesce(rewritten, form) AS guess,
    coalesce(listed_lemma, guess) AS lemma
FROM words LEFT JOIN chosen USING (form) LEFT JOIN rules ON model = form
