"""Sample a corpus to match target mixture weights by iterative proportional fitting (Deming and Stephan 1940).

Tokens are summed per cell, which is a combination of source, language, topic or any other columns with targets. Raking
then rescales the cells, one margin at a time, until all margins meet their targets. The sampling probability of a
cell's documents is its target token count divided by its available token count.
"""

import functools
import itertools
import operator
import warnings
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    create_map,
    expr,
    greatest,
    least,
    lit,
    posexplode,
    regexp_count,
    struct,
    try_element_at,
    when,
)

from tallyweir.functions.columns import ColumnOrName, as_column
from tallyweir.llm.sampling import uniform_draw
from tallyweir.operators.joins import join_null_safe, join_skew_aware
from tallyweir.runtime import materialize

# Clamp weights to this range, since conflicting targets would otherwise drive them towards zero or infinity.
_WEIGHT_RANGE = (1e-100, 1e100)


@dataclass(frozen=True, eq=False)
class Margin:
    """The target distribution of sampled tokens over the values of a column. Null is treated as a regular value.

    ``weights`` maps values, cast to string, to relative weights; unlisted values get a weight of 0. If it is omitted,
    each value is weighted by its token count raised to ``exponent``: 1 preserves the mixture, and 0 makes it uniform.
    """

    column: ColumnOrName
    weights: Mapping[str | None, float] | None = None
    exponent: float = 1.0

    def wish(self, value: Column, tokens: Column) -> Column:
        """Return the target weight of ``value``, given its token count."""
        if self.weights is None:
            return F.pow(tokens, self.exponent)
        if not all(0 <= weight < np.inf for weight in self.weights.values()):
            raise ValueError("Target weights must be finite and not negative.")
        entries = [
            (name, float(weight))
            for name, weight in self.weights.items()
            if name is not None
        ]
        weight_map = create_map(*map(lit, itertools.chain(*entries))).cast(
            "map<string, double>"
        )
        mapped_weight = coalesce(try_element_at(weight_map, value), lit(0.0))
        return when(value.isNull(), float(self.weights.get(None, 0))).otherwise(
            mapped_weight
        )


class TargetsNotMet(UserWarning):
    """Raking did not converge, because the margins have conflicting targets or more sweeps are needed."""


def word_count(text: ColumnOrName) -> Column:
    """Count whitespace-separated words, as a token count estimate that needs no tokenizer. Return 0 for null."""
    return coalesce(regexp_count(text, lit(r"\S+")), lit(0)).cast("long")


def sample_mixture(
    docs: DataFrame,
    margins: Sequence[Margin],
    tokens: ColumnOrName,
    token_share: float,
    keys: Sequence[ColumnOrName] = ("doc_id",),
    seed: int = 0,
) -> DataFrame:
    """Sample about ``token_share`` of the tokens to match each margin's targets, and add a ``probability`` column.

    Whole rows are sampled without replacement, using the probabilities from :func:`calibrate`. Sampling is
    deterministic, based on a hash of ``keys`` and the seed, so rows in a cell with equal or null keys are kept or
    dropped together. Null or negative token counts are treated as 0; such rows are sampled at their cell's rate, and
    cells with no tokens are not sampled. An existing ``probability`` column is replaced, and empty input returns an
    empty DataFrame.
    """
    return sample_cells(
        docs, margins, calibrate(docs, margins, tokens, token_share), keys, seed
    )


def sample_cells(
    docs: DataFrame,
    margins: Sequence[Margin],
    cells: DataFrame,
    keys: Sequence[ColumnOrName],
    seed: int = 0,
) -> DataFrame:
    """Run the sampling step of :func:`sample_mixture`, with ``cells`` calibrated on a narrow profile of ``docs``."""
    draw = uniform_draw(f"mixture {seed}", *keys).alias("draw")
    keyed_df = docs.select(*_cell(margins), draw, struct("*").alias("row"))
    sampled_df = join_skew_aware(
        keyed_df, cells.drop("tokens"), _value_column_names(margins)
    ).filter("draw < probability")
    original_cols = [
        col("row")[name].alias(name) for name in docs.drop("probability").columns
    ]
    return sampled_df.select(*original_cols, "probability")


def calibrate(
    docs: DataFrame,
    margins: Sequence[Margin],
    tokens: ColumnOrName,
    token_share: float,
    tolerance: float = 1e-4,
    max_sweeps: int = 500,
    max_local_cells: int = 200_000,
) -> DataFrame:
    """Return one row per eligible cell, with columns ``value_0``, ``value_1``, ..., ``tokens`` and ``probability``.

    Probabilities are capped at 1. A value with fewer tokens than its target is included in full, and the shortfall is
    redistributed proportionally over the other values of its margin. Raking stops when every target is met within the
    relative ``tolerance``, or with a :class:`TargetsNotMet` warning after ``max_sweeps``. It runs on the driver for up
    to ``max_local_cells`` cells; above that, the same algorithm runs as Spark jobs.
    """
    if not margins or not 0 < token_share <= 1:
        raise ValueError(
            "Mixing needs at least one margin, and a share of the tokens above 0 and up to 1."
        )
    values = _value_column_names(margins)
    counts_df = docs.select(
        *_cell(margins), greatest(as_column(tokens), lit(0)).alias("tokens")
    )
    cells = materialize(
        counts_df.groupBy(*values)
        .agg(F.sum("tokens").alias("tokens"))
        .filter("tokens > 0")
    )
    n_cells, total_tokens = cells.agg(count("*"), F.sum("tokens")).first()

    has_weight = [
        margin.wish(col(value), col("tokens")) > 0
        for margin, value in zip(margins, values)
    ]
    eligible_df = cells.filter(functools.reduce(operator.and_, has_weight))
    targets = _compute_token_targets(
        eligible_df, margins, token_share * float(total_tokens or 0)
    )
    rake = _rake_locally if n_cells <= max_local_cells else _rake_in_spark
    weighted_df, error = rake(eligible_df, targets, values, tolerance, max_sweeps)
    if error > tolerance:
        warnings.warn(
            f"After {max_sweeps} sweeps, a target is still missed by {error:.4%}.",
            TargetsNotMet,
            2,
        )
    return weighted_df.select(
        *values, "tokens", least("weight", lit(1.0)).alias("probability")
    )


def _value_column_names(margins: Sequence[Margin]) -> list[str]:
    return [f"value_{i}" for i in range(len(margins))]


def _cell(margins: Sequence[Margin]) -> list[Column]:
    return [
        as_column(margin.column).cast("string").alias(name)
        for margin, name in zip(margins, _value_column_names(margins))
    ]


def _compute_token_targets(
    cells: DataFrame, margins: Sequence[Margin], budget: float
) -> DataFrame:
    """Return the token ``target`` per ``margin`` and ``value``, scaling up the weights until they fill the budget."""
    available, weight = col("stock"), col("wish")
    exploded_df = cells.select(
        posexplode(array(*_value_column_names(margins))).alias("margin", "value"),
        "tokens",
    )
    margin_weights = array(
        *[margin.wish(col("value"), available) for margin in margins]
    )
    totals_df = exploded_df.groupBy("margin", "value").agg(
        F.sum("tokens").cast("double").alias("stock")
    )
    totals_df = materialize(totals_df.withColumn("wish", margin_weights[col("margin")]))
    scales = [0.0] * len(margins)
    while True:
        has_capacity = available / weight > lit(scales)[col("margin")]
        budget_scale = (
            budget - F.sum(when(has_capacity, 0).otherwise(available))
        ) / F.sum(when(has_capacity, weight))
        saturation_scale = F.min(when(has_capacity, available / weight))
        steps = totals_df.groupBy("margin").agg(
            budget_scale.alias("fills"), saturation_scale.alias("exhausts")
        )
        steps = steps.dropna().collect()
        for step in steps:
            scales[step.margin] = max(scales[step.margin], step.fills)
        if all(step.fills <= step.exhausts for step in steps):
            target = least(available, weight * lit(scales)[col("margin")])
            return totals_df.select("margin", "value", target.alias("target"))


def _rake_locally(
    cells: DataFrame,
    targets: DataFrame,
    values: list[str],
    tolerance: float,
    max_sweeps: int,
) -> tuple[DataFrame, float]:
    table = cells.toArrow().sort_by([(value, "ascending") for value in values])
    target_lookup = {
        (margin, value): target for margin, value, target in targets.collect()
    }
    groupings = []
    for margin, name in enumerate(values):
        encoded = table[name].combine_chunks().dictionary_encode(null_encoding="encode")
        margin_targets = np.array(
            [target_lookup[margin, value] for value in encoded.dictionary.to_pylist()]
        )
        groupings.append((encoded.indices.to_numpy(), margin_targets))

    tokens = table["tokens"].to_numpy().astype(float)
    weights = np.ones(table.num_rows)
    for _ in range(max_sweeps):
        error = 0.0
        for group_ids, margin_targets in groupings:
            factors = margin_targets / np.bincount(
                group_ids, tokens * np.minimum(weights, 1)
            )
            weights = np.clip(weights * factors[group_ids], *_WEIGHT_RANGE)
            error = max(error, np.abs(1 / factors - 1).max(initial=0))
        if error <= tolerance:
            break
    return (
        cells.sparkSession.createDataFrame(table.append_column("weight", [weights])),
        error,
    )


def _rake_in_spark(
    cells: DataFrame,
    targets: DataFrame,
    values: list[str],
    tolerance: float,
    max_sweeps: int,
) -> tuple[DataFrame, float]:
    cells = cells.withColumn("weight", lit(1.0))
    expected_tokens = F.sum(col("tokens") * least("weight", lit(1.0))).alias("given")
    min_weight, max_weight = map(lit, _WEIGHT_RANGE)
    updates = {
        "weight": greatest(
            min_weight, least(max_weight, expr("weight * (target / given)"))
        ),
        "error": greatest("error", F.abs(expr("given / target - 1"))),
    }
    for _ in range(max_sweeps):
        cells = cells.withColumn("error", lit(0.0))
        for margin, name in enumerate(values):
            margin_targets = targets.filter(col("margin") == margin).select(
                col("value").alias(name), "target"
            )
            factors = materialize(
                join_null_safe(
                    cells.groupBy(name).agg(expected_tokens), margin_targets, [name]
                )
            )
            cells = materialize(
                join_null_safe(cells, factors, [name])
                .withColumns(updates)
                .drop("given", "target")
            )
        error = cells.agg(F.max("error")).first()[0] or 0.0
        if error <= tolerance:
            break
    return cells, error
