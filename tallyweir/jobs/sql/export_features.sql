SELECT
    word, word_len, num_senses, neighbours, complexity, compound_parts, vc_pattern, syllables, stress, is_alpha,
    likely_irregular, provenance_score, def_char_len, def_token_len, def_diversity, outlier_score
FROM ${tallyweir.plans.lexicon/entries}
JOIN ${tallyweir.plans.lexicon/neighbour_density} USING (word)
JOIN ${tallyweir.plans.lexicon/spelling_complexity} USING (word)
JOIN ${tallyweir.plans.lexicon/compound_parts} USING (word)
JOIN ${tallyweir.plans.lexicon/phonotactics} USING (word)
JOIN ${tallyweir.plans.lexicon/entry_checks} USING (word)
JOIN ${tallyweir.plans.lexicon/diversity} USING (word)
JOIN ${tallyweir.plans.lexicon/outlier_score} USING (word)
