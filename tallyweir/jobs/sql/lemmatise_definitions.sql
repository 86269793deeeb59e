SELECT * FROM ${tallyweir.plans.lexicon/guessed_lemmas}
