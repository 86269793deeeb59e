"""Column expressions for trimming, cleaning and mapping short strings."""

import json
from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    coalesce,
    from_json,
    lit,
    lower,
    nullif,
    regexp_replace,
    replace,
    try_element_at,
    when,
)

from tallyweir.functions.columns import ColumnOrName, as_column

# The code points with the Unicode White_Space property, and the same set as a regex character class.
WHITESPACE_CHARS = (
    "\t\n\x0b\x0c\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)
WHITESPACE_PATTERN = r"\p{IsWhite_Space}"


def strip(text: ColumnOrName) -> Column:
    """Remove leading and trailing Unicode whitespace. Spark's ``trim`` leaves tabs, line breaks and no-break spaces."""
    return btrim(text, lit(WHITESPACE_CHARS))


def single_spaced(text: ColumnOrName) -> Column:
    """Collapse each run of Unicode whitespace into a single space."""
    return regexp_replace(text, f"{WHITESPACE_PATTERN}+", " ")


def empty_to_null(text: ColumnOrName) -> Column:
    """Replace empty strings with null."""
    return nullif(as_column(text), lit(""))


def null_to_empty(text: ColumnOrName) -> Column:
    """Replace nulls with the empty string."""
    return coalesce(text, lit(""))


def is_non_empty(text: ColumnOrName) -> Column:
    """Return true if the text is neither null nor empty. The result is never null."""
    return null_to_empty(text) != ""


def replace_in_order(text: ColumnOrName, replacements: Mapping[str, str]) -> Column:
    """Apply literal replacements sequentially, each to the result of the previous one."""
    result = as_column(text)
    for old, new in replacements.items():
        result = replace(result, lit(old), lit(new))
    return result


def map_lookup(
    key: ColumnOrName, mapping: Mapping[str, object], value_type: str = "string"
) -> Column:
    """Look up a key in a small constant map, returning null if it is missing."""
    map_literal = from_json(
        lit(json.dumps(dict(mapping))), f"map<string, {value_type}>"
    )
    return try_element_at(map_literal, key)


def translate_label(
    label: ColumnOrName, translations: Mapping[str, str], ignore_case: bool = True
) -> Column:
    """Translate a label by exact match, then case-insensitively if enabled. Unknown labels and nulls pass through."""
    if not ignore_case:
        return coalesce(map_lookup(label, translations), label)
    lowercase_map = {old.lower(): new for old, new in translations.items()}
    # Most stored labels are already translated. Resolving them in the first lookup avoids lowercasing them.
    already_translated = {
        new: lowercase_map.get(new.lower(), new) for new in translations.values()
    }
    return coalesce(
        map_lookup(label, {**already_translated, **translations}),
        map_lookup(lower(label), lowercase_map),
        label,
    )


def extract_code(text: ColumnOrName, codes: Iterable[str]) -> Column:
    """Return the longest of ``codes`` found in the text, breaking ties alphabetically, or null if none match."""
    text = as_column(text)
    longest_first = sorted(codes, key=lambda code: (-len(code), code))
    return coalesce(*[when(text.contains(code), code) for code in longest_first])
