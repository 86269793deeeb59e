SELECT place, word, base_form, gender, frequency_index, definitions
FROM ${publish_reverse_index} JOIN ${tallyweir.plans.lexicon/entries} USING (word)
WHERE ends_with(word, 'ette')
