SELECT lemma AS term, sum(occurrences)::BIGINT AS occurrences, count(*) AS n_forms
FROM ${guessed_lemmas}
WHERE form NOT IN (SELECT word FROM stop_words WHERE lang = 'fr') AND length(lemma) >= 2
GROUP BY lemma
