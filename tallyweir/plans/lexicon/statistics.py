"""Reports on the statistical relationships between gender, word length, frequency and sense count."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    avg,
    col,
    concat,
    count,
    count_if,
    inline,
    lit,
    log,
    log1p,
)

from tallyweir.operators import crosstabs, statistics, summaries
from tallyweir.operators.joins import cross_join_categories
from tallyweir.operators.profiling import coverage
from tallyweir.operators.ranking import filter_to_top_keys
from tallyweir.operators.reshaping import explode_variants, variant
from tallyweir.plans.lexicon.dataset import (
    frequency_bin,
    materialize_entries,
    length_bin,
    read_entries,
)

RARITY_BANDS = ("very rare", "rare", "scarce", "uncommon")
_FREQUENCY_COLUMN = "frequency_index"


def gender_length_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate word length quartile by gender and run a chi-square test of independence."""
    entries_df = materialize_entries(spark, data_dir, "word_len", "gender")
    return statistics.chi_square_test(
        entries_df.withColumn("len_bin", length_bin(entries_df)), "len_bin", "gender"
    )


def frequency_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bin words into four named, equal-width frequency bands and summarise every band and gender combination."""
    entries_df = materialize_entries(
        spark, data_dir, "gender", _FREQUENCY_COLUMN, "word_len", "num_senses"
    )
    binned_df = summaries.with_equal_width_bin(
        entries_df, _FREQUENCY_COLUMN, len(RARITY_BANDS)
    )
    band_totals = [
        variant(
            bin=bin_index,
            band=name,
            band_words=count_if(col("bin") == bin_index),
            band_pct=coverage(col("bin") == bin_index),
        )
        for bin_index, name in enumerate(RARITY_BANDS)
    ]
    bands_df = binned_df.agg(array(*band_totals).alias("bands")).select(inline("bands"))
    stats_df = summaries.group_stats(
        binned_df,
        ["bin", "gender"],
        count("*").alias("n_words"),
        avg(_FREQUENCY_COLUMN).alias("mean_frequency"),
        avg("word_len").alias("mean_length"),
        medians={"median_frequency": _FREQUENCY_COLUMN, "median_senses": "num_senses"},
    )
    grid_df = cross_join_categories(
        binned_df.select("gender").dropna().distinct(), bands_df
    ).join(stats_df, ["bin", "gender"], "left")
    stat_cols = [
        "n_words",
        "mean_frequency",
        "median_frequency",
        "mean_length",
        "median_senses",
    ]
    return grid_df.fillna(0, ["n_words"]).select(
        "band", "gender", *stat_cols, "band_words", "band_pct"
    )


def frequency_boxes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot statistics for frequency by gender and for word length overall."""
    values_df = explode_variants(
        materialize_entries(spark, data_dir, "gender", _FREQUENCY_COLUMN, "word_len"),
        variant(
            col("gender").isNotNull(),
            measure=_FREQUENCY_COLUMN,
            gender=col("gender"),
            value=col(_FREQUENCY_COLUMN),
        ),
        variant(measure="word_len", gender=None, value=col("word_len")),
    )
    return summaries.box_summary(values_df, "value", ["measure", "gender"])


def polysemy_by_gender(spark: SparkSession, data_dir: str, cap: int = 3) -> DataFrame:
    """Compute the distribution of sense counts per gender, grouping ``cap`` or more senses into one bucket."""
    gendered_df = read_entries(spark, data_dir).dropna(subset=["gender"])
    distribution_df = crosstabs.capped_distribution(
        gendered_df, "num_senses", cap, ["gender"]
    )
    return distribution_df.withColumnsRenamed({"level": "senses", "n_rows": "n_words"})


def correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation matrix of word length, frequency and sense count."""
    return statistics.correlation_matrix(
        read_entries(spark, data_dir), ["word_len", _FREQUENCY_COLUMN, "num_senses"]
    )


def polysemy_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit an OLS regression of ``ln(1 + senses)`` on frequency to test whether more frequent words have more senses."""
    return statistics.fit_ols(
        read_entries(spark, data_dir).withColumn("y", log1p("num_senses")),
        _FREQUENCY_COLUMN,
        "y",
    )


def robust_line(
    spark: SparkSession, data_dir: str, num_trials: int = 100, seed: int = 0
) -> DataFrame:
    """Fit a RANSAC regression of ``ln(senses)`` on frequency and flag whether each entry is an inlier."""
    points_df = read_entries(spark, data_dir).select(
        "word", col(_FREQUENCY_COLUMN).alias("x"), log("num_senses").alias("y")
    )
    return statistics.fit_ransac(points_df, "word", "x", "y", num_trials, seed).select(
        *points_df.columns,
        "threshold",
        "is_inlier",
        "trial_slope",
        "trial_intercept",
        "slope",
        "intercept",
    )


def binned_polysemy(spark: SparkSession, data_dir: str, bins: int = 10) -> DataFrame:
    """Summarise ``ln(1 + senses)`` per equal-width frequency bin. Bins are numbered from 1."""
    entries_df = materialize_entries(
        spark, data_dir, _FREQUENCY_COLUMN, log1p("num_senses").alias("log_senses")
    )
    return summaries.binned_response(
        entries_df, _FREQUENCY_COLUMN, "log_senses", bins
    ).select(
        (col("bin") + 1).alias("bin"),
        "n",
        *[col(name).alias(f"{name}_log") for name in ("mean", "median", "std")],
    )


def flow_edges(spark: SparkSession, data_dir: str, num_lemmas: int = 75) -> DataFrame:
    """Build Sankey nodes and weighted edges from the lemmas with the most entries to gender to frequency quintile."""
    entries_df = materialize_entries(
        spark, data_dir, "base_form", "gender", _FREQUENCY_COLUMN
    )
    stage_cols = ["base_form", "gender", "quintile"]
    labelled_df = entries_df.withColumn(
        "quintile", concat(lit("Q"), frequency_bin(entries_df))
    ).fillna("UNKNOWN", stage_cols)
    return crosstabs.build_flow_edges(
        filter_to_top_keys(labelled_df, "base_form", count("*"), num_lemmas), stage_cols
    )
