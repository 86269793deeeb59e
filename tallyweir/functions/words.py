"""Column expressions for single words, based on French spelling. Lengths and positions are in code points."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    greatest,
    least,
    left,
    levenshtein,
    lit,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    right,
    sequence,
    size,
    split,
    substr,
    transform,
    translate,
    when,
)

from tallyweir.functions.columns import ColumnOrName, as_column
from tallyweir.functions.strings import is_non_empty

# French vowels, ligatures that also count as a syllable nucleus, and consonants that can form a cluster.
VOWELS = "aeiouyàâäéèêëïîôöùûüÿ"
LIGATURES = "œæ"
CLUSTER_LETTERS = "bcdfghjklmnpqrstvwxyz"

_VOWEL = f"[{VOWELS}{VOWELS.upper()}]"
_CONSONANT = rf"[\p{{L}}&&[^{VOWELS}{VOWELS.upper()}]]"
_SYLLABLE_NUCLEUS = f"[{VOWELS}{LIGATURES}{(VOWELS + LIGATURES).upper()}]"

_MAX_REGULAR_SUFFIX_LENGTH = 4
_MAX_REGULAR_EDIT_DISTANCE = 2


def is_alphabetic(word: ColumnOrName) -> Column:
    """Return true if the word consists of one or more Unicode letters, ignoring hyphens."""
    return replace(word, lit("-")).rlike(r"\A\p{L}+\z")


def has_special_characters(word: ColumnOrName) -> Column:
    """Return true if the word contains anything other than letters, numbers, underscores, spaces and hyphens."""
    return as_column(word).rlike(r"[^\p{L}\p{N}_ -]")


def is_irregular_form(word: ColumnOrName, lemma: ColumnOrName) -> Column:
    """Return true if the word is neither its lemma plus a short suffix nor within edit distance 2 of the lemma.

    Returns false if the lemma is null or empty.
    """
    word, lemma = as_column(word), as_column(lemma)
    has_regular_suffix = word.startswith(lemma) & (
        F.length(word) - F.length(lemma) <= _MAX_REGULAR_SUFFIX_LENGTH
    )
    return (
        is_non_empty(lemma)
        & ~has_regular_suffix
        & (levenshtein(word, lemma) > _MAX_REGULAR_EDIT_DISTANCE)
    )


def vowel_consonant_pattern(word: ColumnOrName) -> Column:
    """Replace each vowel with V and every other letter with C."""
    return regexp_replace(regexp_replace(word, _CONSONANT, "C"), _VOWEL, "V")


def syllable_count(word: ColumnOrName) -> Column:
    """Estimate the syllable count as the number of vowels and ligatures, with a minimum of one."""
    return greatest(lit(1), regexp_count(word, lit(_SYLLABLE_NUCLEUS)))


def stress_position(word: ColumnOrName) -> Column:
    """Estimate the stress position from the last vowel's distance to the end of the word. Null if there is no vowel."""
    word = as_column(word)
    return (
        when(right(word, lit(2)).rlike(_SYLLABLE_NUCLEUS), "final")
        .when(right(word, lit(4)).rlike(_SYLLABLE_NUCLEUS), "penult")
        .when(word.rlike(_SYLLABLE_NUCLEUS), "anté-penult")
    )


def consonant_count(word: ColumnOrName) -> Column:
    """Count the letters that are not vowels."""
    return regexp_count(word, lit(_CONSONANT))


def cluster_count(word: ColumnOrName) -> Column:
    """Count the consonant clusters (runs of two or more ``CLUSTER_LETTERS``) in a lowercase word."""
    return regexp_count(word, lit(f"[{CLUSTER_LETTERS}]{{2,}}"))


def count_letters_not_in(word: ColumnOrName, characters: str) -> Column:
    """Count the letters of the word that are not in ``characters``."""
    return regexp_count(translate(word, characters, ""), lit(r"\p{L}"))


def compound_parts(word: ColumnOrName) -> Column:
    """Heuristically split a possible compound word into its parts.

    The first matching rule is used: split on hyphens; split at lowercase-to-uppercase boundaries; split once at the
    last consonant-to-vowel boundary in the first half; split on other separators. Otherwise the word is left whole.
    """
    word = as_column(word)
    case_boundary = r"(\p{Ll})(?=\p{Lu})"
    first_half = left(word, (F.length(word) / 2).cast("int") + 1)
    prefix = regexp_extract(first_half, rf"(?s)\A(.+{_CONSONANT}){_VOWEL}", 1)
    tokens = regexp_extract_all(word, lit(r"[\p{L}\p{N}]+"), 0)
    return (
        when(word.contains("-"), array_remove(split(word, "-"), ""))
        .when(
            word.rlike(case_boundary),
            split(regexp_replace(word, case_boundary, "$1-"), "-"),
        )
        .when(prefix != "", array(prefix, substr(word, F.length(prefix) + 1)))
        .when(size(tokens) > 1, tokens)
        .otherwise(array(word))
    )


def word_suffixes(
    word: ColumnOrName, shortest: Column | int = 1, longest: int | None = None
) -> Column:
    """Return the word's suffixes with lengths from ``shortest`` to ``longest`` (by default, the whole word)."""
    max_length = (
        F.length(word) if longest is None else least(F.length(word), lit(longest))
    )
    lengths = when(max_length >= shortest, sequence(lit(shortest), max_length))
    return transform(lengths, lambda length: right(word, length))
