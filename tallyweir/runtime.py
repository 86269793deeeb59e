"""Spark session setup, execution helpers and the shared directory for intermediate results."""

import math
import re
import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import xxhash64

SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the Python call site of every column expression triples the time it takes to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}
# Number of typical rows a task can sort or aggregate without spilling.
_ROWS_PER_TASK = 500_000
# Wide rows are partitioned by byte size instead.
_BYTES_PER_TASK = 32 << 20


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Return a session with the recommended settings. If ``master`` is omitted, ``spark-submit`` provides it."""
    builder = SparkSession.builder.appName("tallyweir").config(
        map={**SESSION_SETTINGS, **(settings or {})}
    )
    if master:
        builder = builder.master(master)
    return builder.getOrCreate()


def get_conf_bytes(spark: SparkSession, name: str) -> int:
    """Return a size config value, such as ``10MB``, in bytes."""
    amount, unit = re.fullmatch(
        r"(-?\d+)([kmgtp]?)b?", spark.conf.get(name).strip().lower()
    ).groups()
    return int(amount) * 1024 ** ["", "k", "m", "g", "t", "p"].index(unit)


@contextmanager
def planner_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override session config. Other threads see the overrides too, so they must not affect results."""
    original_settings = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_settings.items():
            spark.conf.set(name, value)


def scan_with_settings(
    spark: SparkSession,
    settings: Mapping[str, object],
    read: Callable[[SparkSession], DataFrame],
) -> DataFrame:
    """Read files with scan-specific split settings that apply whenever the result is evaluated.

    A scan takes these settings from the session that defined it, so it is defined in a new session and passed back
    through a global temp view.
    """
    scan_session = spark.newSession()
    view_name = f"scan_{uuid.uuid4().hex}"
    for name, value in settings.items():
        scan_session.conf.set(name, str(value))
    read(scan_session).createGlobalTempView(view_name)
    try:
        return spark.table(
            f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
    finally:
        spark.catalog.dropGlobalTempView(view_name)


def get_shared_dir(spark: SparkSession) -> str:
    """Return the folder named by ``spark.checkpoint.dir``, which every executor can reach.

    A local session without that setting gets a temporary folder. A cluster has to name one, because a
    machine's own disk disappears with the machine.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if shared_dir:
        return shared_dir
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tallyweir-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path inside the shared directory."""
    return f"{get_shared_dir(spark).rstrip('/')}/{purpose}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared directory, so later passes see the same rows even after a failure."""
    sc = df.sparkSession.sparkContext
    shared_dir = get_shared_dir(df.sparkSession)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    return df.checkpoint()


def run_concurrently(spark: SparkSession, *steps: Callable[[], object]) -> list:
    """Run independent steps in threads, keeping cores busy while a step is planning or waiting on stragglers.

    Their jobs inherit the caller's job group. Waits for all steps before returning the results or raising the first
    failure.
    """
    with ThreadPoolExecutor(max(1, len(steps))) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
    return [future.result() for future in futures]


def get_shuffle_parallelism(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions, with a minimum of one per core."""
    return max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )


def estimate_num_tasks(spark: SparkSession, n_rows: int, n_bytes: int = 0) -> int:
    """Estimate the number of tasks needed to hold the rows in memory, at least :func:`get_shuffle_parallelism`."""
    return max(
        get_shuffle_parallelism(spark),
        math.ceil(n_rows / _ROWS_PER_TASK),
        math.ceil(n_bytes / _BYTES_PER_TASK),
    )


def spread(
    df: DataFrame, key: str | None = None, scan: DataFrame | None = None
) -> DataFrame:
    """Repartition an input with too few splits across all cores, ahead of expensive per-row work.

    A unique ``key`` avoids the sort that Spark uses to make round-robin partitioning deterministic. If ``df`` has been
    shuffled since it was read, pass the source read as ``scan``. This is a no-op when the input already has enough
    partitions, so large inputs incur no extra shuffle.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    if 2 * (df if scan is None else scan).rdd.getNumPartitions() > num_cores:
        return df
    # Hash the key, or Spark would drop this shuffle as redundant with an earlier one and coalesce the partitions.
    return (
        df.repartition(num_cores, xxhash64(key)) if key else df.repartition(num_cores)
    )
