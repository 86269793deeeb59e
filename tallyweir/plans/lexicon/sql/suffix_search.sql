SELECT
    entry_id, word, base_form, gender, frequency_index, coalesce(definitions, '') AS definitions,
    count(*) OVER () AS n_matches
FROM ${entries}
WHERE ends_with(word, 'ette')
ORDER BY entry_id
LIMIT 500
