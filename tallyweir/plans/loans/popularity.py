"""Loan popularity reports: top-N rankings, shares and yearly trends."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, lower, min_by, regexp_replace, struct

from tallyweir.functions.strings import strip
from tallyweir.operators import ranking, trends
from tallyweir.operators.crosstabs import crosstab
from tallyweir.operators.ordering import with_row_numbers
from tallyweir.operators.ranking import order_by_score_desc
from tallyweir.operators.reshaping import explode_variants, union_sources, variant
from tallyweir.plans.loans.dataset import UNKNOWN, read_attributed_loans
from tallyweir.sources.tables import read_table

# Number of top values to report per descriptive column. A work is a (title, author) pair.
_TOP_VALUE_LIMITS = {
    "media_subtype": 20,
    "publisher": 5,
    "classification": 5,
    "library": 5,
    "spine_label": 5,
    "work": 10,
}
_UNLIMITED_COLUMNS = ("media_type", "audience")
_NULL_COUNTED_COLUMNS = (*_UNLIMITED_COLUMNS, "media_subtype")

_TOP_LIST_LIMITS = {
    "authors_by_rows": 10,
    "authors": 20,
    "authors_per_audience": 10,
    "authors_per_media_type": 10,
    "years": 10,
    "years_per_audience": 10,
    "years_per_media_type": 8,
}

# Matches a trailing parenthetical that starts with a digit, such as "(1972-....)".
_LIFE_DATES_PATTERN = r"\([0-9][^()]*+\)\z"


def value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most frequent values of each descriptive column and the most frequently listed works."""
    loans = read_attributed_loans(spark, data_dir)

    def build_variant(field: str) -> Column:
        if field == "work":
            return variant(
                col("title").isNotNull(),
                field=field,
                label=col("title"),
                author=col("author"),
            )
        condition = None if field in _NULL_COUNTED_COLUMNS else col(field).isNotNull()
        return variant(
            condition, field=field, label=col(field), author=lit(None).cast("string")
        )

    def count_values(fields: list[str]) -> DataFrame:
        return (
            explode_variants(loans, *map(build_variant, fields))
            .groupBy("field", "label", "author")
            .agg(count("*").alias("n_rows"))
        )

    order = order_by_score_desc("n_rows", "label", "author")
    top_counts = ranking.top_rows_per_list(
        count_values(list(_TOP_VALUE_LIMITS)), order, "field", _TOP_VALUE_LIMITS
    )
    full_counts = with_row_numbers(
        count_values(list(_UNLIMITED_COLUMNS)), order, ["field"]
    ).drop("place_total")
    share = col("n_rows") / loans.agg(count("*")).scalar()
    return top_counts.unionByName(full_counts).select(
        "field",
        col("place").cast("int"),
        "label",
        "author",
        "n_rows",
        share.alias("share"),
    )


def top_items(spark: SparkSession, data_dir: str, places: int = 20) -> DataFrame:
    """Return the list entries with the most loans in a single year, to help explain extreme counts."""
    entries = read_attributed_loans(spark, data_dir).select(
        "row_id", "year", "title", "author", "media_type", "nb_loans"
    )
    return ranking.top_rows(entries, order_by_score_desc("nb_loans", "row_id"), places)


def top_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the most popular authors and the busiest years, overall and per audience and media type."""
    loan_count = col("nb_loans")
    author = col("author")
    has_author = ~author.isin(UNKNOWN, "")
    variants = [
        variant(
            has_author, list_name="authors_by_rows", segment=None, label=author, score=1
        )
    ]
    for list_name, label, is_eligible in (
        ("authors", author, has_author),
        ("years", col("year").cast("string"), lit(True)),
    ):
        variants.append(
            variant(
                is_eligible,
                list_name=list_name,
                segment=None,
                label=label,
                score=loan_count,
            )
        )
        for segment_column in ("audience", "media_type"):
            segment = col(segment_column)
            segment_list_name = f"{list_name}_per_{segment_column}"
            in_segment = is_eligible & segment.isNotNull()
            variants.append(
                variant(
                    in_segment,
                    list_name=segment_list_name,
                    segment=segment,
                    label=label,
                    score=loan_count,
                )
            )
    scores = (
        explode_variants(read_attributed_loans(spark, data_dir), *variants)
        .groupBy("list_name", "segment", "label")
        .agg(F.sum("score").alias("score"))
    )
    ranked = ranking.top_rows_per_list(
        scores,
        order_by_score_desc("score", "label"),
        "list_name",
        _TOP_LIST_LIMITS,
        "segment",
    )
    return ranked.select("list_name", "segment", "place", "label", "score")


def leaderboards(spark: SparkSession, data_dir: str, places: int = 3) -> DataFrame:
    """Rank the top authors and titles per year and across all years: overall, per audience and per media type."""
    loans = read_attributed_loans(spark, data_dir).filter(col("author") != UNKNOWN)
    ranked = ranking.leaderboards(
        loans,
        ["author", "title"],
        ["audience", "media_type"],
        "year",
        "nb_loans",
        places,
    )
    return ranked.select(
        "year",
        "scope",
        "segment",
        "dimension",
        "place",
        "label",
        col("score").alias("loans"),
    )


def audience_media_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate total loans by audience and media type, with each media type's share of the audience total."""
    cells = crosstab(
        read_attributed_loans(spark, data_dir),
        "audience",
        "media_type",
        weight=col("nb_loans"),
    )
    return cells.select(
        "audience",
        "media_type",
        col("amount").alias("loans"),
        col("row_share").alias("share"),
    )


def branch_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all titles by total loans within each library branch."""
    loans = (
        read_table(spark, data_dir, "loan_history")
        .dropna(subset=["library", "title"])
        .fillna(0, ["nb_loans"])
    )
    totals = loans.groupBy("library", "title").agg(F.sum("nb_loans").alias("loans"))
    return with_row_numbers(
        totals, order_by_score_desc("loans", "title"), ["library"]
    ).drop("place_total")


def author_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate by author, merging spellings that differ only in case, surrounding whitespace or life dates."""
    author_key = strip(regexp_replace(strip(lower("author")), _LIFE_DATES_PATTERN, ""))
    spellings = (
        read_attributed_loans(spark, data_dir)
        .groupBy("author")
        .agg(count("*").alias("n_rows"), F.sum("nb_loans").alias("loans"))
        .withColumn("author_key", author_key)
    )
    authors = spellings.groupBy("author_key").agg(
        min_by("author", struct(-col("n_rows"), "author")).alias("main_spelling"),
        count("*").alias("n_variants"),
        F.sum("n_rows").alias("n_rows"),
        F.sum("loans").alias("loans"),
    )
    return authors.filter(~col("author_key").isin(UNKNOWN, ""))


def yoy_movers(spark: SparkSession, data_dir: str, places: int = 20) -> DataFrame:
    """Return the titles and authors with the largest loan increases and decreases between the two latest years."""
    loans = read_attributed_loans(spark, data_dir)
    years = trends.get_latest_two_years(loans, "year")
    loans_by_dimension = {
        "title": loans,
        "author": loans.filter(col("author") != UNKNOWN),
    }
    movers = {
        name: trends.yoy_movers(df, name, "year", "nb_loans", years, places)
        for name, df in loans_by_dimension.items()
    }
    return union_sources(movers, "dimension").select(
        "dimension",
        "side",
        "place",
        "label",
        col("previous").alias("previous_loans"),
        col("latest").alias("latest_loans"),
        "abs_change",
        "rel_change",
    )


def yoy_matrix(spark: SparkSession, data_dir: str, authors: int = 50) -> DataFrame:
    """Return year-over-year growth for the most borrowed authors as a dense author-by-year matrix."""
    loans = read_attributed_loans(spark, data_dir).filter(col("author") != UNKNOWN)
    matrix = trends.yoy_matrix(loans, "author", "year", "nb_loans", authors)
    return matrix.select(
        "author",
        "year",
        col("place").alias("author_place"),
        col("total").alias("loans"),
        "rel_change",
    )
