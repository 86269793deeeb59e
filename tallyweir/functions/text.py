"""Column expressions for free text: bracketed spans, cleaning, tokenization, sentences and dictionary senses."""

import re
import unicodedata

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    array_remove,
    arrow_udf,
    coalesce,
    length,
    lit,
    lower,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    substring_index,
    transform,
    trim,
    when,
)

from tallyweir.functions.columns import ColumnOrName, as_column
from tallyweir.functions.strings import (
    WHITESPACE_PATTERN,
    empty_to_null,
    null_to_empty,
    single_spaced,
    strip,
)

CONTROL_CHARACTER = r"[\x00-\x1F\x7F-\x9F]"

# Opening and closing characters for each bracket type counted in audits. "any" accepts mismatched pairs.
BRACKETS = {
    "square": ("[", "]"),
    "curly": ("{", "}"),
    "angle": ("<", ">"),
    "any": ("[{<", "]}>"),
}

# A stage direction is a bracketed span with no nested bracket of the same type.
_STAGE_DIRECTION = r"<[^<>]++>|\[[^\[\]]++\]|\{[^{}]++\}"
# Control characters other than tab, LF and CR, plus straight and curly double quotes.
_NOISE_PATTERN = r'[\x00-\x08\x0B\x0C\x0E-\x1F\x7F-\x9F"“”]++'
# Text containing only code points below U+0300 is already in NFC.
_NFC_CANDIDATE_PATTERN = r"[^\x00-\u02ff]"

_WORD_CHARACTER = r"[\p{L}\p{N}_]"

# French cue phrases that introduce a hypernym, the articles that precede it, and the relative pronouns that end it.
_DEFINING_VERBS = (
    r"est|sont|désigne|désignent|signifie|signifient|correspond(?:ent)?\s+à|veut(?:ent)?\s+dire"
    r"|appelée?s?|se\s+dit|se\s+disent"
)
_ARTICLES = r"(?:une?|les?|la|des|du|de\s+la)\s+|l'"
_RELATIVE_PRONOUNS = r"qui|que|dont|où"
_PHRASE_CHARACTER = r"[A-Za-zÀ-ÖØ-öø-ÿ'’\s-]"
_DEFINITION_CUE = (
    rf"(?:(?<!{_WORD_CHARACTER})(?:{_DEFINING_VERBS})|:(?<={_WORD_CHARACTER}:))"
)
_HYPERNYM_PHRASE = rf"\s+(?:{_ARTICLES})?({_PHRASE_CHARACTER}+?)(?:[,.;]|\s++(?:{_RELATIVE_PRONOUNS})|\z)"
# An unterminated phrase is consumed without being captured. Retrying from each verb inside it would also fail, and
# would take quadratic time.
_HYPERNYM_PATTERN = (
    rf"(?iUs){_DEFINITION_CUE}(?:{_HYPERNYM_PHRASE}.*+|\s{_PHRASE_CHARACTER}*+)"
)


def _normalize_nfc(texts: pa.Array) -> pa.Array:
    return pa.array(
        [text and unicodedata.normalize("NFC", text) for text in texts.to_pylist()],
        pa.string(),
    )


def nfc(text: ColumnOrName) -> Column:
    """Normalize to Unicode NFC. Spark has no built-in for this, so texts that could change go through a Python UDF."""
    text = as_column(text)
    return coalesce(
        arrow_udf(_normalize_nfc, "string")(
            when(text.rlike(_NFC_CANDIDATE_PATTERN), text)
        ),
        text,
    )


def normalized(text: ColumnOrName) -> Column:
    """Normalize to NFC and remove replacement characters left by decoding errors. Null becomes an empty string."""
    return replace(null_to_empty(nfc(text)), lit("\ufffd"))


def span_count(text: ColumnOrName, openers: str, closers: str) -> Column:
    """Count non-empty, non-overlapping spans from an opening bracket to the next closing one, left to right."""
    escaped_openers = re.escape(openers)
    escaped_closers = re.escape(closers)
    # Unclosed spans are matched but not counted, to avoid rescanning the rest of the text for each opening bracket.
    closing_brackets = regexp_extract_all(
        text, lit(f"[{escaped_openers}][^{escaped_closers}]++([{escaped_closers}]?)"), 1
    )
    return length(array_join(closing_brackets, ""))


def stage_directions(text: ColumnOrName) -> Column:
    """Extract the bracketed spans and join them with spaces."""
    return array_join(regexp_extract_all(text, lit(_STAGE_DIRECTION), 0), " ")


def spoken_text(text: ColumnOrName) -> Column:
    """Remove stage directions, control characters and double quotes, then collapse whitespace, trim and lowercase."""
    cleaned = regexp_replace(
        regexp_replace(text, _STAGE_DIRECTION, " "), _NOISE_PATTERN, ""
    )
    return lower(trim(single_spaced(cleaned)))


def space_tokens(text: ColumnOrName) -> Column:
    """Tokenize the text on spaces, leaving punctuation attached."""
    return array_remove(split(null_to_empty(text), " "), "")


def letter_tokens(text: ColumnOrName) -> Column:
    """Tokenize the lowercased text into runs of Unicode letters."""
    return regexp_extract_all(lower(null_to_empty(text)), lit(r"\p{L}+"), 0)


def word_tokens(text: ColumnOrName) -> Column:
    """Tokenize the lowercased text into runs of Unicode letters, numbers and underscores."""
    return regexp_extract_all(lower(null_to_empty(text)), lit(f"{_WORD_CHARACTER}+"), 0)


def adjacent_letter_tokens(text: ColumnOrName) -> Column:
    """Extract bigrams of letter tokens separated only by whitespace, each joined by a single space."""
    bigram_pattern = r"(?=(\p{L}++ \p{L}++|))\p{L}++"
    bigrams = regexp_extract_all(
        single_spaced(lower(null_to_empty(text))), lit(bigram_pattern), 1
    )
    return array_remove(bigrams, "")


def sentence_count(text: ColumnOrName) -> Column:
    """Count sentences in trimmed, single-spaced text. Each ends at a token-final . ! or ?, or at the end of the text."""
    text = null_to_empty(text)
    return regexp_count(text, lit("[.!?] ")) + (text != "").cast("int")


def senses(definitions: ColumnOrName) -> Column:
    """Split ``|``-delimited definitions into trimmed, non-blank senses."""
    return array_remove(
        transform(split(null_to_empty(definitions), r"\|"), lambda sense: strip(sense)),
        "",
    )


def sense_count(definitions: ColumnOrName) -> Column:
    """Count the senses that :func:`senses` would return."""
    return regexp_count(
        null_to_empty(definitions), lit(f"[^|{WHITESPACE_PATTERN}][^|]*")
    )


def hypernym(definitions: ColumnOrName) -> Column:
    """Extract the hypernym from the first sense of a French definition: the phrase after a defining verb or a colon."""
    matches = regexp_extract_all(
        substring_index(definitions, "|", 1), lit(_HYPERNYM_PATTERN), 1
    )
    return empty_to_null(strip(array_join(matches, "")))
