"""Tests for ties, nulls and boundary cases in operators and reports, using hand-computed expected values."""

import math
from datetime import date, datetime

import pytest
from pyspark.sql.functions import lit

from tallyweir.operators import (
    crosstabs,
    ranking,
    spelling,
    summaries,
    text,
    trends,
    years,
)
from tallyweir.operators.histograms import histogram
from tallyweir.operators.incremental import with_update_range
from tallyweir.operators.profiling import describe_categorical
from tallyweir.operators.reshaping import create_local_df
from tallyweir.operators.statistics import correlation_matrix
from tallyweir.plans.gauges import calendar, floods, ingest
from tallyweir.plans.lexicon import editing, morphology
from tallyweir.plans.loans import popularity
from tests.comparison import rows
from tests.made_up_tables import gauge_row, loan_row


@pytest.fixture
def table(spark):
    return lambda schema, *records: create_local_df(spark, records, schema)


def test_mode_ignores_nulls_and_breaks_ties_by_code_point(table):
    df = table(
        "a string, b string",
        *[(value, None) for value in (None, None, None, "b", "b", "B", "B", "a")],
    )
    assert rows(describe_categorical(df)) == [
        ("a", 5, 3, "B", 2),
        ("b", 0, 0, None, None),
    ]


def test_field_summary_treats_empty_transcriptions_as_missing(spark, data_dir_with):
    transcriptions = ["", "", None, "if"]
    entries = [
        {"entry_id": n, "word": f"w{n}", "phonological_transcription": value}
        for n, value in enumerate(transcriptions)
    ]
    summary = editing.field_summary(spark, data_dir_with(lexicon=entries))
    assert rows(summary)[-1] == ("phonological_transcription", 1, 1, "if", 1)


def test_leaderboards_skip_null_labels_and_null_segments(table):
    loans = [
        ("B", "A", 2020, 5),
        ("A", None, 2020, 5),
        (None, "A", 2020, 99),
        ("B", "A", 2021, 1),
    ]
    df = table("author string, audience string, year int, n int", *loans)
    leaderboards = ranking.leaderboards(df, ["author"], ["audience"], "year", "n", k=1)
    assert rows(leaderboards.select("year", "segment", "label", "score")) == [
        (None, None, "B", 6),
        (None, "A", "B", 6),
        (2020, None, "A", 5),
        (2020, "A", "B", 5),
        (2021, None, "B", 1),
        (2021, "A", "B", 1),
    ]


def test_top_rows_applies_per_list_limits_and_sorts_null_labels_last(table):
    df = table(
        "list string, label string, score int",
        *[(name, label, 1) for name in "xy" for label in (None, *"ba")],
    )
    result = ranking.top_rows_per_list(
        df, ranking.order_by_score_desc("score", "label"), "list", {"x": 1, "y": 5}
    )
    expected = [("x", 1, "a"), ("y", 1, "a"), ("y", 2, "b"), ("y", 3, None)]
    assert rows(result.select("list", "place", "label")) == expected


def test_yoy_movers_treats_missing_year_as_zero(table):
    loans = [
        ("new", 2021, 4),
        ("gone", 2020, 3),
        ("old", 2019, 9),
        ("up", 2020, 2),
        ("up", 2021, 6),
    ]
    movers = trends.yoy_movers(
        table("title string, year int, n int", *loans),
        "title",
        "year",
        "n",
        (2020, 2021),
        k=2,
    )
    assert rows(
        movers.select("side", "place", "label", "abs_change", "rel_change")
    ) == [
        ("gainers", 1, "new", 4, math.inf),
        ("gainers", 2, "up", 4, 2.0),
        ("losers", 1, "gone", -3, -1.0),
        ("losers", 2, "old", 0, 0.0),
    ]


def test_yoy_matrix_includes_only_years_of_top_k_labels(table):
    loans = [("a", 2018, 4), ("a", 2021, 6), (None, 2021, 5), ("minor", 2019, 1)]
    matrix = trends.yoy_matrix(
        table("title string, year int, n int", *loans), "title", "year", "n", k=2
    )
    expected = [
        (None, 2018, 0, None),
        (None, 2021, 5, None),
        ("a", 2018, 4, None),
        ("a", 2021, 6, 0.5),
    ]
    assert rows(matrix.select("title", "year", "total", "rel_change")) == expected


def test_inner_shares_keep_nulls_in_denominator_and_count_only_per_group_top_values(
    table,
):
    df = table(
        "file string, kind string",
        *zip(["f"] * 4 + ["g", "h", None], ["x", "y", None, None, "y", "z", "x"]),
    )
    shares = crosstabs.top_shares_within(df, "file", "kind", n_outer=2, n_inner=1)
    expected = [
        ("f", "x", 4 / 6, 0.25),
        ("f", "y", 4 / 6, 0.0),
        ("g", "x", 1 / 6, 0.0),
        ("g", "y", 1 / 6, 1.0),
    ]
    assert rows(shares.drop("outer_place")) == expected


def test_capped_distribution_includes_cap_and_empty_buckets(table):
    result = crosstabs.capped_distribution(
        table("n int", *zip([0, 2, 2, 7, None])), "n", cap=2
    )
    assert rows(result) == [("0", 1, 0.25), ("1", 0, 0.0), ("2+", 3, 0.75)]


def test_flow_edges_use_one_node_per_label_across_stages(table):
    edges = crosstabs.build_flow_edges(
        table("p string, q string, r string", "bab", "bac"), ["p", "q", "r"]
    )
    assert rows(edges) == [
        (1, "b", "a", 1, 0, 2),
        (2, "a", "b", 0, 1, 1),
        (2, "a", "c", 0, 2, 1),
    ]


def test_histogram_bins_are_left_closed_and_last_bin_includes_upper_edge(table):
    df = table("x int, flat int, none int", *[(x, 3, None) for x in (0, 2, 4, None)])
    expected = [
        ("flat", 0, 2.5, 3, 0),
        ("flat", 1, 3, 3.5, 4),
        ("x", 0, 0, 2, 1),
        ("x", 1, 2, 4, 2),
    ]
    assert rows(histogram(df, bins=2)) == expected


def test_box_summary_whisker_includes_value_on_iqr_fence(table):
    df = table(
        "key string, x double", *[("k", x) for x in (-1.0, 2.0, 3.0, 4.0, 7.5, None)]
    )
    assert rows(summaries.box_summary(df, "x", ["key"])) == [
        ("k", 5, 2.0, 3.0, 4.0, -1.0, 4.0, 1)
    ]


def test_binned_response_uses_right_closed_bins_and_keeps_empty_bins(table):
    df = table("x double, y double", (0.0, 1.0), (1.0, 3.0), (3.0, 5.0), (None, 9.0))
    result = summaries.binned_response(df, "x", "y", bins=3).select(
        "bin", "n", "median", "std"
    )
    assert rows(result) == [
        (0, 2, 2.0, math.sqrt(2)),
        (1, 0, None, None),
        (2, 1, 5.0, None),
    ]


def test_distribution_shape_is_numerically_stable_for_near_constant_values(table):
    df = table("x double", *zip(1e12 + x for x in (0, 0, 0, 0, 0, 0, 1)))
    (result,) = rows(
        summaries.distribution_shape(df, "x").select(
            "std", "skewness", "excess_kurtosis"
        )
    )
    assert result == pytest.approx((7**-0.5, 7**0.5, 7), rel=1e-12)


def test_correlation_matrix_uses_pairwise_complete_rows(table):
    df = table("a int, b int, flat int", (1, 4, 0), (2, 2, 0), (9, None, 0))
    result = correlation_matrix(df, ["a", "b", "flat"]).filter("feature_a = 'a'")
    assert rows(result) == [
        ("a", "a", 3, pytest.approx(1)),
        ("a", "b", 2, -1.0),
        ("a", "flat", 3, None),
    ]


def test_audit_text_counts_rows_and_spans(table):
    df = table(
        "kind string, line string, source string",
        *[("k", line, "s") for line in (" [a][b]", "[]\n{c}", None)],
    )
    metric_cols = [
        "control_rows",
        "leading_space_rows",
        "square_rows",
        "square_spans",
        "curly_spans",
    ]
    assert rows(text.audit_text(df, "kind", "line", "source").select(*metric_cols)) == [
        (1, 1, 1, 2, 1)
    ]


def test_content_terms_drop_stop_words_before_lemmatization(table):
    df = table("line string", ("Les chats, le CHAT à Paris",), (None,))
    lemmas = table(
        "form string, lemma string",
        ("chats", "chat"),
        ("les", "le"),
        ("paris", "Paris"),
    )
    result = text.count_content_terms(
        df, "line", table("word string", ("le",), ("le",)), lemmas
    )
    assert rows(result) == [("chat", 2), ("le", 1), ("paris", 1)]


def test_collocations_do_not_span_punctuation(table):
    df = table("line string", ("Grand chat, grand  chat grand, chat",), (None,))
    pos_tags = table("form string, pos string", ("grand", "ADJ"), ("chat", "NOUN"))
    assert rows(
        text.count_pos_collocations(df, "line", pos_tags, ["ADJ"], ["NOUN"])
    ) == [("grand chat", 2)]


def test_tfidf_ranks_term_shared_by_all_groups_last(table):
    counts = [("x", "common", 9), ("x", "b", 1), ("x", "a", 1), ("y", "common", 1)]
    result = text.top_tfidf_terms(
        table("who string, term string, occurrences int", *counts), "who", 2, k=2
    )
    assert rows(result) == [("x", ["a", "b"]), ("y", ["common"])]


def test_char_ngrams_overlap_and_do_not_span_separators(table):
    result = spelling.count_char_ngrams(
        table("word string", ("aaa b",), ("é-",), (None,)), "word", [2, 3]
    )
    assert rows(result) == [("aa", 2), ("aaa", 1), ("é-", 1)]


def test_count_affixes_skips_words_shorter_than_affix_length(table):
    result = spelling.count_affixes(
        table("word string", ("if",), ("vif",), ("a",), (None,)), "word", [2]
    )
    assert rows(result) == [
        ("prefix", "if", 1),
        ("prefix", "vi", 1),
        ("suffix", "if", 2),
    ]


def test_ridgeline_counts_use_daily_maxima_and_shared_bin_edges(table):
    levels = [
        (date(2020, 1, 1), -9.0),
        (date(2020, 1, 1), 0.0),
        (date(2020, 1, 2), 5.0),
        (date(2021, 1, 1), 10.0),
    ]
    vectors = years.build_year_vectors(
        table("day date, level double", *levels), [], "day", "level"
    )
    expected = [(2020, 0, 0, 10, 1), (2020, 1, 0, 10, 1), (2021, 1, 0, 10, 1)]
    assert rows(years.ridgeline_counts(vectors, [], bins=2)) == expected


def test_yearly_variability_breaks_ties_by_year_and_leaves_single_reading_years_unranked(
    table,
):
    levels = [
        (2019, 1, 0.0),
        (2019, 1, 2.0),
        (2020, 1, 5.0),
        (2020, 2, 7.0),
        (2021, 1, 9.0),
        (2021, 2, None),
    ]
    df = table(
        "day date, level double",
        *[(date(year, 1, day), level) for year, day, level in levels],
    )
    result = years.yearly_variability(
        df.withColumn("key", lit(0)), ["key"], "day", "level", k=1
    )
    expected = [
        (2019, 2, None, 1, 1),
        (2020, 2, math.sqrt(2), None, None),
        (2021, 1, None, None, None),
    ]
    assert (
        rows(result.select("year", "n", "daily_std", "calm_place", "wild_place"))
        == expected
    )


def test_series_with_watermark_of_yesterday_needs_no_update(table):
    today = date(2026, 3, 1)
    earliest = date(1900, 1, 1)
    watermarks = table(
        "last date, run date",
        *[(day, today) for day in (None, date(2026, 2, 27), date(2026, 2, 28), today)],
    )
    update_ranges = [
        row[2:] for row in rows(with_update_range(watermarks, "last", "run", earliest))
    ]
    assert update_ranges == [
        (True, earliest),
        (True, date(2026, 2, 28)),
        (False, None),
        (False, None),
    ]


def test_years_after_report_year_are_not_treated_as_complete(spark, data_dir_with):
    data_dir = data_dir_with(
        gauge_history=[
            gauge_row(date(year, 1, 1), year) for year in (2018, 2019, 2020, 2031)
        ]
    )
    comparison = calendar.compare_latest_years(
        spark, data_dir, report_date=date(2020, 7, 1)
    )
    assert rows(comparison.filter("day_of_year = 1")) == [("L1", 1, 2018.0, 2019.0)]


def test_station_overlap_spread_ignores_superseded_readings(spark, data_dir_with):
    day = date(2020, 1, 1)
    revised = gauge_row(day, 100.0, data_production_date=datetime(2020, 2, 1))
    data_dir = data_dir_with(
        gauge_history=[gauge_row(day, 900.0), revised, gauge_row(day, 110.0, "S2")]
    )
    assert rows(calendar.station_overlaps(spark, data_dir)) == [
        ("L1", 1, day, day, 10.0, 10.0)
    ]


def test_compare_chosen_years_accepts_available_years_and_lists_missing_years_in_error(
    spark, data_dir_with
):
    levels = {
        date(2001, 1, 2): 100.0,
        date(2001, 1, 4): 200.0,
        date(2002, 5, 5): 999.0,
        date(2003, 1, 1): None,
    }
    data_dir = data_dir_with(
        gauge_history=[gauge_row(day, level) for day, level in levels.items()]
    )
    daily_rows = [
        row[3:] for row in rows(calendar.compare_chosen_years(spark, data_dir, 2001))
    ]
    assert len(daily_rows) == 366 and {row[2:] for row in daily_rows} == {
        (-10.0, 210.0)
    }
    assert [row[:2] for row in daily_rows[:5]] == [
        (None, 100),
        (100, 100),
        (None, 150),
        (200, 200),
        (None, 200),
    ]
    with pytest.raises(ValueError, match=r"\[2000, 2003\]"):
        calendar.compare_chosen_years(spark, data_dir, range(2000, 2004))


def test_spelling_complexity_counts_rare_letters_and_consonant_clusters(
    spark, data_dir_with
):
    entries = [
        {"entry_id": n, "word": word, "definitions": "A test"}
        for n, word in enumerate(["Strate", "lynx", "eau"])
    ]
    assert rows(
        morphology.spelling_complexity(spark, data_dir_with(lexicon=entries))
    ) == [
        ("Strate", 1, 1, 4, pytest.approx(1 / 6 + 1 / 4)),
        ("eau", 1, 0, 0, pytest.approx(1 / 3)),
        ("lynx", 4, 1, 3, pytest.approx(4 / 4 + 1 / 3)),
    ]


def test_alert_seasonality_breaks_ties_by_earlier_month(spark, data_dir_with):
    alerts = [
        gauge_row(date(2000 + n, month, 1), 6001.0)
        for n, month in enumerate([12, 12, 3, 2, 1])
    ]
    history = [
        *alerts,
        *[gauge_row(date(2000, 3, 2), 6000.0)] * 3,
        gauge_row(None, 9000.0),
    ]
    assert rows(
        floods.alert_seasonality(spark, data_dir_with(gauge_history=history))
    ) == [
        ("L1", 1, 12, "December", 2),
        ("L1", 2, 1, "January", 1),
        ("L1", 3, 2, "February", 1),
    ]


def test_preferred_series_deduplicates_by_priority_then_revision_then_station(
    spark, data_dir_with
):
    day1 = date(2020, 1, 1)
    day2 = date(2020, 1, 2)
    revised = {"data_production_date": datetime(2021, 1, 1)}
    history = [
        gauge_row(day1, 9.0),
        gauge_row(day1, 5.0, **revised),
        gauge_row(day1, 7.0, "S0", **revised),
    ]
    history += [
        gauge_row(day2, None),
        gauge_row(day2, 9.0, None),
        gauge_row(day2, 2.0, "S0"),
    ]
    history += [gauge_row(day2, 3.0, "S0"), gauge_row(day2, 8.0, "S9")]
    stations = [{"station_code": "S1", "priority": 4}, {"station_code": "S9"}]
    preferred = ingest.preferred_series(
        spark, data_dir_with(gauge_history=history, gauge_stations=stations)
    )
    assert rows(preferred) == [("L1", day1, "S1", 5.0, 3), ("L1", day2, "S0", 3.0, 4)]


def test_author_variants_strip_life_dates_but_keep_other_annotations(
    spark, data_dir_with
):
    authors = [
        "Roy, Ana",
        "ROY, ANA ",
        "Roy, Ana (1972-....)",
        "Roy, Ana (ill.)",
        " - ",
        "(1900)",
    ]
    loans = [loan_row(n, 2020, author=author) for n, author in enumerate(authors)]
    loans.append(loan_row(9, None, author="Roy, Ana"))
    assert rows(
        popularity.author_variants(spark, data_dir_with(loan_history=loans))
    ) == [
        ("roy, ana", "ROY, ANA ", 3, 3, 21),
        ("roy, ana (ill.)", "Roy, Ana (ill.)", 1, 1, 7),
    ]


def test_inflections_are_counted_once_per_word(spark, data_dir_with):
    forms = [
        ("va", "aller"),
        ("va ", "voir"),
        ("vont", " aller"),
        ("vu", "voir"),
        ("Vu", "Voir"),
        ("seul", ""),
    ]
    entries = [
        {"entry_id": n, "word": word, "base_form": lemma}
        for n, (word, lemma) in enumerate(forms)
    ]
    counts = morphology.inflection_counts(spark, data_dir_with(lexicon=entries))
    assert rows(counts) == [("Voir", 1, 2, 2), ("aller", 2, 1, 1), ("voir", 1, 2, 3)]
