"""Deterministic hash-based sampling: folds, uniform draws and size-limited samples.

Samples take the lowest hashes among distinct, valid rows, so duplicates and nulls do not reduce the sample size. Only
hashes are shuffled during selection. The selected ones, bounded by the sample size, are broadcast to look up the texts.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    crc32,
    lit,
    shiftrightunsigned,
    xxhash64,
)

from tallyweir.functions.columns import ColumnOrName, as_column
from tallyweir.operators.ranking import top_rows


def in_fold(key: ColumnOrName, n_folds: int, fold: int) -> Column:
    """Return whether the CRC-32 of the key as a string, modulo ``n_folds``, equals ``fold``. Null for a null key."""
    return crc32(as_column(key).cast("string").cast("binary")) % n_folds == fold


def uniform_draw(salt: str, *keys: ColumnOrName) -> Column:
    """Return a deterministic uniform value in [0, 1) derived from the keys. Different salts give independent draws."""
    return shiftrightunsigned(xxhash64(lit(salt), *keys), 11) / float(1 << 53)


def distinct_sample(
    texts: DataFrame, size: int, groups: Sequence[str] = ()
) -> DataFrame:
    """Sample ``size`` distinct values of the ``text`` column (all if there are fewer), overall or per ``groups``."""
    hashed = texts.withColumn("hash", xxhash64(lit("distinct sample"), "text"))
    sampled_hashes = top_rows(
        hashed.select(*groups, "hash").distinct(), [col("hash")], size, groups
    ).drop("place")
    matched_df = hashed.join(broadcast(sampled_hashes), [*groups, "hash"])
    return (
        matched_df.groupBy(*groups, "hash")
        .agg(F.min("text").alias("text"))
        .drop("hash")
    )


def labelled_sample(
    docs: DataFrame, labels: DataFrame, flag: Column, size: int, key: str, text: str
) -> DataFrame:
    """Sample at most ``size`` labelled texts by key hash, returning ``example``, ``flagged`` and ``text``.

    ``flag`` is a predicate on ``labels``. Labels with a null flag, a null key or no matching document are ignored. A
    key is flagged if any of its labels is. Documents with the same key are deduplicated by keeping the
    lexicographically smallest text.
    """
    texts = docs.select(col(key).alias("key"), col(text).alias("text"))
    flags = labels.select(col(key).alias("key"), flag.alias("flagged")).dropna()
    candidates = (
        flags.groupBy("key")
        .agg(F.max("flagged").alias("flagged"))
        .join(texts.select("key").distinct(), "key")
    )
    sampled_keys = candidates.orderBy(
        uniform_draw("labelled sample", "key"), "key"
    ).limit(size)
    matched_df = texts.join(broadcast(sampled_keys), "key")
    return matched_df.groupBy(xxhash64("key").alias("example"), "flagged").agg(
        F.min("text").alias("text")
    )
