SELECT coalesce(lower(lemma), form) AS term, count(*) AS occurrences
FROM (SELECT unnest(regexp_extract_all(lower(definitions), '\pL+')) AS form FROM ${entries})
LEFT JOIN word_tags USING (form)
WHERE form NOT IN (SELECT word FROM stop_words WHERE lang = 'fr') AND length(term) >= 2
GROUP BY term
