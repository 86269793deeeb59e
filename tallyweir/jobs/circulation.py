"""Job that builds the yearly circulation report from the published loans file."""

import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count, median, row_number

from tallyweir.operators.cleaning import split_on_nulls
from tallyweir.operators.ranking import order_by_score_desc
from tallyweir.sources.csv_files import CsvFormat, read_csv
from tallyweir.sources.files import write_json
from tallyweir.sources.tables import SCHEMAS, write_parquet

log = logging.getLogger(__name__)

SEMICOLON_CSV = CsvFormat(separator=";", keep_empty=False)


def run_circulation_report(
    spark: SparkSession,
    csv_path: str,
    output_dir: str,
    dialect: CsvFormat = SEMICOLON_CSV,
) -> DataFrame:
    """Write rows with a null year or author to ``set_aside``, and the totals of the valid rows to ``yearly``.

    Returns the yearly table, which includes each year's rank and the mean and median of all yearly totals.
    The valid and rejected row counts are written to ``row_counts.json``.
    """
    loans = read_csv(
        spark, csv_path, SCHEMAS["loan_history"], dialect, position="row_id"
    )
    valid_rows, rejected_rows = split_on_nulls(loans, ["year", "author"])
    totals = (
        valid_rows.fillna(0, ["nb_loans"])
        .groupBy("year")
        .agg(
            count("*").alias("n_rows"),
            F.sum("nb_loans").alias("total_loans"),
            F.max("nb_loans").alias("max_loans"),
        )
    )
    # An unpartitioned window is safe here because there is only one row per year.
    all_years = Window.partitionBy()
    window_metrics = {
        "year_rank": row_number().over(
            all_years.orderBy(*order_by_score_desc("total_loans", "year"))
        ),
        "mean_of_totals": avg("total_loans").over(all_years),
        "median_of_totals": median("total_loans").over(all_years),
    }
    yearly = write_parquet(totals.withColumns(window_metrics), f"{output_dir}/yearly")
    n_rejected = write_parquet(rejected_rows, f"{output_dir}/set_aside").count()
    row_counts = {
        "kept": yearly.agg(F.sum("n_rows")).first()[0] or 0,
        "set_aside": n_rejected,
    }
    write_json(spark, f"{output_dir}/row_counts.json", row_counts)
    log.info("Kept %(kept)d rows and set aside %(set_aside)d.", row_counts)
    return yearly
