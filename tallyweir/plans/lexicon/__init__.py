"""A lexicon of rare French words, with gender, lemma, pronunciation, frequency and definitions."""
