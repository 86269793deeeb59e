"""Reports on a corpus of text strings exported from a game: dialogue, messages, notes and loading screens."""
