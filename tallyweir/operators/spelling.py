"""Counting the characters, affixes and near neighbours of a word list."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bround,
    col,
    count,
    count_if,
    explode,
    greatest,
    left,
    length,
    lit,
    lower,
    overlay,
    regexp_extract_all,
    right,
    sequence,
    split,
    substr,
    when,
)

from tallyweir.functions import words
from tallyweir.functions.strings import is_non_empty
from tallyweir.operators.joins import cross_join_categories
from tallyweir.operators.ranking import order_by_score_desc, top_groups, top_rows
from tallyweir.operators.reshaping import explode_variants, variant
from tallyweir.operators.text import count_items
from tallyweir.runtime import materialize

# Latin-1 letters, digits and the hyphen.
PLAIN_CHARACTERS = "A-Za-zÀ-ÖØ-öø-ÿ0-9-"


def count_chars(df: DataFrame, text: str) -> DataFrame:
    """Count the code points of a text column, as ``gram`` and ``occurrences``. Case matters, and spaces count."""
    return count_items(df.filter(is_non_empty(text)), split(text, ""), "gram")


def count_char_ngrams(
    df: DataFrame, word: str, sizes: Sequence[int], characters: str = PLAIN_CHARACTERS
) -> DataFrame:
    """Count the overlapping substrings of the given sizes that consist of a regex class of ``characters``."""
    last_start = length("run") - col("size") + 1
    return (
        df.select(
            explode(regexp_extract_all(word, lit(f"[{characters}]+"), 0)).alias("run")
        )
        .withColumn("size", explode(lit(list(sizes))))
        .withColumn(
            "start", explode(when(last_start > 0, sequence(lit(1), last_start)))
        )
        .groupBy(substr("run", "start", "size").alias("gram"))
        .agg(count("*").alias("occurrences"))
    )


def count_affixes(df: DataFrame, word: str, sizes: Sequence[int]) -> DataFrame:
    """How many words start or end with each ``affix`` of the given sizes, by ``side``, as ``n_words``."""
    sized = df.select(word, explode(lit(list(sizes))).alias("size")).filter(
        col("size") <= length(word)
    )
    affixes = explode_variants(
        sized,
        variant(side="prefix", affix=left(word, "size")),
        variant(side="suffix", affix=right(word, "size")),
    )
    return affixes.groupBy("side", "affix").agg(count("*").alias("n_words"))


def top_suffixes_by_class(
    df: DataFrame, word: str, label: str, sizes: Sequence[int], k: int
) -> DataFrame:
    """The ``k`` commonest endings per class and ``suffix_len``, each with its ``percent`` of that list.

    A short word is its own ending. A class with too few endings is topped up with unused ones, in alphabetical
    order; only the first ``k`` of a length can be needed for that.
    """
    counts = materialize(
        df.dropna(subset=[word, label])
        .withColumn("suffix_len", explode(lit(list(sizes))))
        .groupBy(label, "suffix_len", right(word, "suffix_len").alias("suffix"))
        .agg(count("*").alias("n_words"))
    )
    spares = top_rows(
        counts.select("suffix_len", "suffix").distinct(),
        [col("suffix")],
        k,
        keys=["suffix_len"],
    )
    fillers = cross_join_categories(
        counts.select(label).distinct(), spares.drop("place")
    ).withColumn("n_words", lit(0))
    lists = top_groups(
        counts.unionByName(fillers),
        ["suffix"],
        F.sum("n_words"),
        k,
        keys=["suffix_len", label],
    )
    list_total = F.sum("n_words").over(Window.partitionBy("suffix_len", label))
    percent = bround(100.0 * col("n_words") / list_total, 2)
    return lists.withColumnRenamed("score", "n_words").withColumn("percent", percent)


def most_common_characters(df: DataFrame, text: str, k: int) -> str:
    """The ``k`` most frequent code points of a text column, lower-cased after counting. This runs a job."""
    commonest = (
        count_chars(df, text)
        .orderBy(*order_by_score_desc("occurrences", "gram"))
        .take(k)
    )
    return "".join(row.gram.lower() for row in commonest)


def with_spelling_complexity(df: DataFrame, word: str, common: str) -> DataFrame:
    """Add how hard a word is to spell, from its letters outside ``common`` and its consonant clusters.

    ``complexity`` is ``uncommon_letters`` per character plus ``clusters`` per one of its ``consonants``.
    """
    lowered = lower(word)
    rarity = col("uncommon_letters") / greatest(lit(1), length(lowered))
    return df.withColumns(
        {
            "uncommon_letters": words.count_letters_not_in(lowered, common),
            "clusters": words.cluster_count(lowered),
            "consonants": words.consonant_count(lowered),
        }
    ).withColumn(
        "complexity", rarity + col("clusters") / greatest(lit(1), "consonants")
    )


def count_edit_neighbours(df: DataFrame, word: str) -> DataFrame:
    """For each distinct word, the exact number of ``neighbours``: other words one edit of a code point away.

    No pair of words is ever formed. Each word yields its stems, one per deleted position, and stands once as a
    stem itself, at position 0. Counting the rows of a stem then gives all three kinds of neighbour:

    * substitutions are the other words that leave this stem at the same position;
    * a deletion is found if the stem is a word;
    * insertions are the words that have this word as a stem.

    Deleting either of two equal adjacent characters leaves the same stem, so only the first counts for the last two
    kinds. A stem has at most one row per position and character of the alphabet, which bounds the window.
    """
    text, position = col(word), col("position")
    is_whole = position == 0
    starts_run = (position == 1) | (
        substr(text, position, lit(1)) != substr(text, position - 1, lit(1))
    )
    stems = (
        df.filter(is_non_empty(word))
        .select(word)
        .distinct()
        .withColumn("position", explode(sequence(lit(0), length(word))))
        .withColumn(
            "stem", when(is_whole, text).otherwise(overlay(text, lit(""), position, 1))
        )
        .withColumn("is_new_deletion", ~is_whole & starts_run)
    )
    by_position = Window.partitionBy("stem").orderBy("position")
    same_position = by_position.rangeBetween(Window.currentRow, Window.currentRow)
    same_stem = by_position.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    substitutions = count("*").over(same_position) - 1
    deletions = when(
        col("is_new_deletion"), count_if(is_whole).over(same_stem)
    ).otherwise(0)
    insertions = when(is_whole, count_if("is_new_deletion").over(same_stem)).otherwise(
        0
    )
    return (
        stems.withColumn("found", substitutions + deletions + insertions)
        .filter(is_whole | (col("found") > 0))
        .groupBy(word)
        .agg(F.sum("found").cast("int").alias("neighbours"))
    )
