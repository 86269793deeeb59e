"""Quality filtering with two fixed rules and a learned decision list, implemented as row-level Spark expressions."""

from collections.abc import Callable, Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    coalesce,
    col,
    explode_outer,
    get,
    greatest,
    least,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from tallyweir.functions.columns import ColumnOrName, as_column
from tallyweir.llm.batches import with_struct_fields
from tallyweir.llm.decision_lists import Rule, first_match, learn_rules
from tallyweir.llm.sampling import labelled_sample

MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
WINDOW_WORDS = 5

_WORD = r"[^\x20\x09-\x0D]+"
_SYMBOL = r"[#*$%&|<>]"
_CAPITAL = r"\p{Lu}"
_NON_LETTER = r"[^\p{L}\x20\x09-\x0D]"
# Features used by the learned rules in addition to the word count, as name -> (numerator, denominator).
_RATIOS = {
    "symbols_per_word": ("n_symbols", "n_words"),
    "capital_share": ("n_capitals", "word_chars"),
    "non_letter_share": ("n_non_letters", "word_chars"),
    "dup_line_share": ("n_dup_lines", "n_lines"),
    "repeat_word_share": ("n_repeat_words", "n_words"),
    "distinct_word_share": ("n_distinct_words", "n_words"),
    "mean_word_length": ("word_chars", "n_words"),
    "words_per_line": ("n_words", "n_lines"),
}


def text_counts(text: ColumnOrName) -> Column:
    """Return a struct of counts over the full text, all 0 for null. Words are delimited by ASCII whitespace.

    * ``n_words``, ``n_distinct_words``, and ``word_chars`` (the number of code points in words).
    * ``n_symbols`` (any of ``#*$%&|<>``), ``n_capitals``, and ``n_non_letters`` within words.
    * ``n_lines``: lines with at least one word. ``n_dup_lines``: those that duplicate an earlier line.
    * ``n_repeat_words``: words covered by any five-word window that occurs more than once in the text.
    """
    text_col = coalesce(as_column(text), lit(""))

    def build_counts(words: Column, lines: Column) -> Column:
        fields = {
            "n_words": size(words),
            "word_chars": length(array_join(words, "")),
            "n_symbols": regexp_count(text_col, lit(_SYMBOL)),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_repeat_words": _count_repeated_words(words),
            "n_lines": size(lines),
            "n_distinct_words": size(array_distinct(words)),
            "n_capitals": regexp_count(text_col, lit(_CAPITAL)),
            "n_non_letters": regexp_count(text_col, lit(_NON_LETTER)),
        }
        return struct(
            *[count.cast("long").alias(name) for name, count in fields.items()]
        )

    all_words = regexp_extract_all(text_col, lit(_WORD), 0)
    nonblank_lines = F.filter(split(text_col, "\n"), lambda line: line.rlike(_WORD))
    return _bind_once(
        all_words,
        lambda words: _bind_once(
            nonblank_lines, lambda lines: build_counts(words, lines)
        ),
    )


def fit_quality_rules(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 20_000,
    min_precision: float = 0.8,
    key: str = "doc_id",
    text: str = "text",
    label: str = "quality",
) -> list[Rule]:
    """Learn rules that detect low-quality documents (label 0) among those that pass the fixed rules.

    Samples at most ``max_examples`` documents and collects only their statistics to the driver. Null labels are
    ignored, and conflicting labels resolve to 0. Returns an empty list if there are too few low-quality examples.
    """
    sample = labelled_sample(docs, labels, col(label) == 0, max_examples, key, text)
    counts_df = sample.select("example", "flagged", text_counts("text").alias("counts"))
    statistics = _quality_statistics(col("counts"))
    stats_df = counts_df.withColumns(
        statistics | {"failed": _fails_fixed_rules(col("counts"))}
    ).drop("counts")
    rows = sorted(row for row in stats_df.collect() if not row.failed)
    features = {
        name: np.array([row[name] for row in rows], float) for name in statistics
    }
    return learn_rules(
        features, np.array([row.flagged for row in rows], bool), min_precision
    )


def apply_quality_rules(
    docs: DataFrame, rules: Sequence[Rule], text: ColumnOrName = "text"
) -> DataFrame:
    """Add the :func:`text_counts` columns plus ``base_failed``, ``rule`` and ``kept``, without a shuffle.

    ``base_failed`` is true if a text has fewer than 10 words (including null and empty texts) or if over 20 percent of
    its words are in repeated windows. For texts that pass, ``rule`` is the first match in ``rules``. ``kept`` is true
    if the text passes and no rule matches. Existing columns with these names are replaced. Empty input gives empty
    output.
    """

    def evaluate_rules(counts: Column) -> Column:
        failed = _fails_fixed_rules(counts)
        rule = when(~failed, first_match(rules, _quality_statistics(counts)))
        is_kept = ~failed & rule.isNull()
        return (
            counts.withField("base_failed", failed)
            .withField("rule", rule)
            .withField("kept", is_kept)
        )

    # Emit the result through a generator so that a downstream filter on it does not recompute it.
    return with_struct_fields(
        docs, explode_outer(transform(array(text_counts(text)), evaluate_rules))
    )


def _fails_fixed_rules(counts: Column) -> Column:
    return (counts["n_words"] < MIN_WORDS) | (
        100 * counts["n_repeat_words"] > MAX_REPEAT_PERCENT * counts["n_words"]
    )


def _quality_statistics(counts: Column) -> dict[str, Column]:
    ratios = {
        name: counts[num] / greatest(counts[denom], lit(1))
        for name, (num, denom) in _RATIOS.items()
    }
    return ratios | {"n_words": counts["n_words"]}


def _bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Bind ``value`` to a lambda variable so Spark does not re-evaluate it for every element of an enclosing lambda."""
    return transform(array(value), lambda bound: func(bound))[0]


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by repeated windows, sorting the windows by hash to make duplicates adjacent.

    Most texts have no repeated window, so the sort is skipped when all hashes are distinct.
    """
    starts = sequence(lit(1), size(words) - WINDOW_WORDS + 1)

    def build_window(window_hash: Column, start: Column) -> Column:
        content = array_join(F.slice(words, start, WINDOW_WORDS), " ")
        return struct(
            window_hash.alias("hash"), content.alias("words"), start.alias("start")
        )

    def count_covered(hashes: Column) -> Column:
        sorted_windows = sort_array(zip_with(hashes, starts, build_window))
        exact_count = _bind_once(
            _bind_once(sorted_windows, _repeated_window_starts), _count_covered_words
        )
        return when(size(array_distinct(hashes)) < size(hashes), exact_count).otherwise(
            0
        )

    window_hashes = transform(
        starts, lambda start: xxhash64(F.slice(words, start, WINDOW_WORDS))
    )
    return when(
        size(words) > WINDOW_WORDS, _bind_once(window_hashes, count_covered)
    ).otherwise(0)


def _repeated_window_starts(in_order: Column) -> Column:
    def is_duplicate(window: Column, index: Column) -> Column:
        prev_words, next_words = (
            get(in_order, index + offset)["words"] for offset in (-1, 1)
        )
        return window["words"].eqNullSafe(prev_words) | window["words"].eqNullSafe(
            next_words
        )

    return sort_array(F.filter(in_order, is_duplicate)["start"])


def _count_covered_words(starts: Column) -> Column:
    """Count the words in the union of the windows. Each adds the gap to the next start, capped at the window size."""
    lengths = transform(
        starts,
        lambda start, index: least(get(starts, index + 1) - start, lit(WINDOW_WORDS)),
    )
    return aggregate(lengths, lit(0), lambda acc, x: acc + x)
