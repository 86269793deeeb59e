"""Check every report against its DuckDB reference query on typical and edge-case data, and run it on empty tables."""

import pytest

from tallyweir.cli import discover_reports
from tallyweir.cross_checks import cross_check_sql
from tallyweir.jobs import (
    annotation,
    corpus,
    feed_cleaning,
    gauge_refresh,
    level_forecast,
    lexicon,
    portal_harvest,
    quarantine,
    reverse_dictionary,
    yearly_store,
)
from tallyweir.streaming import service
from tests.comparison import assert_same_rows, run_sql

JOBS = [
    gauge_refresh.first_load,
    feed_cleaning.clean_loan_feed,
    feed_cleaning.convert_feeds,
    corpus.process_corpus,
    corpus.speaker_lexicons,
    lexicon.export_features,
    quarantine.quarantine_lexicon,
    yearly_store.update_yearly_store,
    level_forecast.forecast_levels,
    service.follow_recorded_service,
    portal_harvest.harvest_recorded_portal,
    corpus.split_corpora,
    reverse_dictionary.publish_reverse_index,
    reverse_dictionary.ending_lookup,
    annotation.lemmatise_definitions,
    annotation.tag_definitions,
]
REPORTS = discover_reports() | {f"jobs.{job.__name__}": job for job in JOBS}
REPORTS_REQUIRING_TWO_YEARS = {"gauges.compare_latest_years", "loans.yoy_movers"}
UNSCALABLE_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "BatchEvalPython",
)


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
@pytest.mark.parametrize("name", REPORTS)
def test_report_avoids_unscalable_operators_and_matches_reference_sql(
    spark, request, name, folder
):
    data_dir = request.getfixturevalue(folder)
    result_df = REPORTS[name](spark, data_dir)
    actual_table = result_df.toArrow()

    plan = result_df._jdf.queryExecution().executedPlan().toString()
    assert not [operator for operator in UNSCALABLE_OPERATORS if operator in plan]
    if reference_sql := cross_check_sql(REPORTS[name]):
        assert_same_rows(actual_table, run_sql(reference_sql, data_dir))


@pytest.mark.parametrize("name", sorted(REPORTS.keys() - REPORTS_REQUIRING_TWO_YEARS))
def test_report_runs_on_empty_tables(spark, empty_dir, name):
    result_df = REPORTS[name](spark, empty_dir)
    result_df.collect()
    assert not [column for column, dtype in result_df.dtypes if "void" in dtype]


@pytest.mark.parametrize("name", sorted(REPORTS_REQUIRING_TWO_YEARS))
def test_year_comparison_requires_at_least_two_years(spark, empty_dir, name):
    with pytest.raises(ValueError, match="at least two years"):
        REPORTS[name](spark, empty_dir)
