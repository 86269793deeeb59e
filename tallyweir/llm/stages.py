"""Run pipeline stages over a corpus sequentially, checkpointing each so that an interrupted run can resume."""

import hashlib
import json
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tallyweir.llm.tables import read_documents
from tallyweir.sources.files import list_data_files
from tallyweir.sources.tables import table_path, write_parquet
from tallyweir.sources.versions import VersionStore

# A stage takes the session, the documents from the previous stage and the data directory.
Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


@dataclass(frozen=True)
class StageResult:
    """A stage's output DataFrame, row count and Parquet path."""

    name: str
    rows: DataFrame
    n_rows: int
    path: str


def run_stages(
    spark: SparkSession,
    stages: Sequence[tuple[str, Stage]],
    data_dir: str,
    output_dir: str,
    settings: Mapping[str, object] | None = None,
) -> list[StageResult]:
    """Apply named stages to the documents in a data directory, each reading the previous stage's output.

    Each stage writes a new version under ``output_dir`` and commits its manifest last. The manifest stores a hash of
    ``settings`` and of the names, sizes and modification times of the files the stage may read: its input, the
    documents and the labels. A stage is skipped if its latest committed version has the same hash, so rerunning a stage
    invalidates all downstream stages. Partial output from a failed attempt is neither read nor deleted.
    """
    docs = read_documents(spark, data_dir)
    path = table_path(data_dir, "documents")
    results = []
    base_inputs = [
        settings,
        *(
            list_data_files(spark, table_path(data_dir, table))
            for table in ("documents", "labels")
        ),
    ]
    for name, stage in stages:
        store = VersionStore(spark, f"{output_dir}/{name}")
        input_hash = _hash_inputs([*base_inputs, list_data_files(spark, path)])
        if store.latest_manifest().get("input_files") != input_hash:
            version = store.next()
            output = write_parquet(
                stage(spark, docs, data_dir), f"{store.folder(version)}/rows"
            )
            store.commit(
                version,
                {
                    "input_files": input_hash,
                    "rows": output.count(),
                    "schema": output.schema.jsonValue(),
                },
            )
        manifest = store.latest_manifest()
        path = store.current("rows")
        docs = spark.read.schema(StructType.fromJson(manifest["schema"])).parquet(path)
        results.append(StageResult(name, docs, manifest["rows"], path))
    return results


def _hash_inputs(inputs: list) -> str:
    return hashlib.sha256(json.dumps(inputs, sort_keys=True).encode()).hexdigest()
