WITH labelled AS (
    SELECT
        coalesce(base_form, 'UNKNOWN') AS lemma, coalesce(gender, 'UNKNOWN') AS gender,
        coalesce('Q' || freq_bin, 'UNKNOWN') AS quintile
    FROM ${binned_entries}
), kept AS (
    SELECT *
    FROM labelled WHERE lemma IN (SELECT lemma FROM labelled GROUP BY lemma ORDER BY count(*) DESC, lemma LIMIT 75)
), nodes AS (
    SELECT label, row_number() OVER (ORDER BY label) - 1 AS id
    FROM (SELECT DISTINCT unnest([lemma, gender, quintile]) AS label FROM kept)
)
SELECT stage, source_label, target_label, s.id AS source_id, t.id AS target_id, count(*) AS weight
FROM (
    SELECT unnest([1, 2]) AS stage, unnest([lemma, gender]) AS source_label, unnest([gender, quintile]) AS target_label
    FROM kept
)
JOIN nodes s ON s.label = source_label JOIN nodes t ON t.label = target_label
GROUP BY ALL
