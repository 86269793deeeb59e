"""Read a landing directory as a stream."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tallyweir.sources.tables import SCHEMAS


@dataclass(frozen=True)
class Landing:
    """A directory that receives a feed's Parquet files."""

    path: str
    files_per_batch: int = 10_000

    def drain(
        self,
        spark: SparkSession,
        feed: str,
        target_dir: str,
        process_batch: Callable[[DataFrame, int], None],
    ) -> None:
        """Pass all files not yet processed for a target to ``process_batch`` in micro-batches, then stop.

        The checkpoint is stored in the target directory so that the two stay in sync. After a failure, the last
        batch is replayed with the same batch ID.
        """
        (
            spark.readStream.schema(SCHEMAS[feed])
            .option("maxFilesPerTrigger", self.files_per_batch)
            .parquet(self.path)
            .writeStream.foreachBatch(process_batch)
            .option("checkpointLocation", f"{target_dir}/_progress")
            .trigger(availableNow=True)
            .start()
            .awaitTermination()
        )
