"""Tests for resuming an interrupted pipeline run."""

import pytest

from tallyweir.llm.stages import Stage, run_stages
from tallyweir.sources.tables import table_path
from tests.comparison import rows
from tests.llm.corpora import documents


@pytest.fixture
def data_dir(spark, tmp_path) -> str:
    documents(spark, [(key, "text") for key in range(6)]).write.parquet(
        table_path(tmp_path, "documents")
    )
    return str(tmp_path)


def filters(call_log: list[str], **conditions: str) -> list[tuple[str, Stage]]:
    """Build one filter stage per condition. Each stage appends its name to ``call_log`` when it starts."""

    def make_stage(name: str) -> Stage:
        def apply_filter(spark, docs, data_dir):
            call_log.append(name)
            return docs.filter(conditions[name])

        return apply_filter

    return [(name, make_stage(name)) for name in conditions]


def test_failed_run_resumes_after_last_completed_stage(spark, data_dir):
    call_log, output_dir = [], f"{data_dir}/output"
    failing_stages = filters(
        call_log,
        even="doc_id % 2 = 0",
        positive="doc_id > 0 OR boolean(raise_error('stopped'))",
    )
    with pytest.raises(Exception, match="stopped"):
        run_stages(spark, failing_stages, data_dir, output_dir)

    fixed_stages = filters(call_log, even="doc_id % 2 = 0", positive="doc_id > 0")
    for _ in range(2):
        results = run_stages(spark, fixed_stages, data_dir, output_dir)
        assert call_log == ["even", "positive", "positive"]
        assert [(result.name, result.n_rows) for result in results] == [
            ("even", 3),
            ("positive", 2),
        ]
        assert rows(results[-1].rows.select("doc_id")) == [(2,), (4,)]


def test_new_documents_rerun_all_stages_after_empty_result(spark, data_dir):
    call_log, output_dir = [], f"{data_dir}/output"
    stages = filters(call_log, late="doc_id > 5", even="doc_id % 2 = 0")
    assert run_stages(spark, stages, data_dir, output_dir)[-1].n_rows == 0

    documents(spark, [(7, "text"), (8, "text")]).write.mode("append").parquet(
        table_path(data_dir, "documents")
    )
    assert rows(
        run_stages(spark, stages, data_dir, output_dir)[-1].rows.select("doc_id")
    ) == [(8,)]
    assert call_log == ["late", "even"] * 2


def test_changed_labels_or_settings_rerun_stages(spark, data_dir):
    call_log, output_dir = [], f"{data_dir}/output"
    stages = filters(call_log, even="doc_id % 2 = 0")
    run_stages(spark, stages, data_dir, output_dir)
    spark.range(3).write.parquet(table_path(data_dir, "labels"))
    for settings in (None, {"share": 0.5}, {"share": 0.5}):
        run_stages(spark, stages, data_dir, output_dir, settings)
    assert call_log == ["even"] * 3
