"""Tests that a publishing cycle parses each dataset version only once."""

from functools import partial

import pytest

from tallyweir.jobs import gauge_refresh, loan_refresh
from tallyweir.jobs.cycles import before_and_after
from tallyweir.plans.gauges.dataset import REPORT_DATE
from tallyweir.sources import versions
from tallyweir.sources.csv_files import read_csv, write_csv
from tallyweir.sources.tables import read_table


def _make_gauge_refresh(spark, data_dir, dataset_dir, initial):
    source = gauge_refresh.landed_feed_source(read_table(spark, data_dir, "gauge_feed"))
    stations_df = read_table(spark, data_dir, "gauge_stations")
    return partial(
        gauge_refresh.refresh_gauges,
        source,
        stations_df,
        dataset_dir,
        REPORT_DATE,
        initial,
    )


def _make_loan_refresh(spark, data_dir, dataset_dir, initial):
    source = loan_refresh.landed_feed(read_table(spark, data_dir, "loan_feed"))
    return partial(loan_refresh.refresh_loans, spark, source, dataset_dir, initial)


@pytest.mark.parametrize(
    "table, job",
    [("gauge_history", _make_gauge_refresh), ("loan_history", _make_loan_refresh)],
)
def test_each_version_is_parsed_once(
    spark, small_dir, tmp_path, monkeypatch, table, job
):
    initial_path = str(tmp_path / "initial")
    dataset_dir = str(tmp_path / "dataset")
    parsed_paths = []
    history_df = read_table(spark, small_dir, table)
    write_csv(history_df, initial_path)

    def spy_read_csv(spark, path, *args, **kwargs):
        parsed_paths.append(path)
        return read_csv(spark, path, *args, **kwargs)

    monkeypatch.setattr(versions, "read_csv", spy_read_csv)
    published = versions.PublishedCsv(spark, table, dataset_dir, initial_path)
    refresh = job(spark, small_dir, dataset_dir, initial_path)
    with before_and_after(published, refresh, "*") as (previous_df, latest_df):
        n_published = versions.VersionStore(spark, dataset_dir).latest_manifest()[
            "rows"
        ]
        assert (previous_df.count(), latest_df.count()) == (
            history_df.count(),
            n_published,
        )
    assert parsed_paths == [initial_path, f"{dataset_dir}/v00000001/csv"]

    parsed_paths.clear()
    with before_and_after(published, refresh, "*") as (previous_df, latest_df):
        assert previous_df.count() == latest_df.count() == n_published
    assert parsed_paths == [f"{dataset_dir}/v00000001/csv"]
