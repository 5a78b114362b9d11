"""Shared streaming components: a file source and a base job with exactly-once writes."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from matweave.sources.merge_table import MergeFunction, MergeTable

# Limits how much data is reprocessed after a restart.
BYTES_PER_BATCH = 256 * 2**30


def read_parquet_stream(
    spark: SparkSession, path: str, schema: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream Parquet files from a folder or glob pattern."""
    reader = spark.readStream.schema(schema)
    if files_per_batch is None:
        return reader.option("maxBytesPerTrigger", BYTES_PER_BATCH).parquet(path)
    return reader.option("maxFilesPerTrigger", files_per_batch).parquet(path)


class StreamJob(ABC):
    """Base class for streaming jobs that store their tables and checkpoint in one folder.

    After a restart Spark may replay the last micro-batch with the same batch ID. Table merges are
    idempotent per batch ID, so no data is lost or duplicated.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._spark, self._folder = spark, folder

    def _table(
        self, name: str, schema: str, merge_fn: MergeFunction | None = None
    ) -> MergeTable:
        return MergeTable(self._spark, f"{self._folder}/{name}", schema, merge_fn)

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Apply the transformations that run in the streaming plan, before ``foreachBatch``."""
        return stream

    @abstractmethod
    def store(self, rows: DataFrame, batch_id: str) -> None:
        """Merge one micro-batch of prepared rows into the job's tables."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Read the current result from the job's tables."""

    def start(self, stream: DataFrame, **trigger_options) -> StreamingQuery:
        """Start the query with the given Spark trigger options, resuming from the last checkpoint."""
        writer = (
            self.prepare(stream)
            .writeStream.outputMode("update")
            .option("checkpointLocation", f"{self._folder}/progress")
            .foreachBatch(lambda rows, batch_id: self.store(rows, str(batch_id)))
        )
        return (
            writer.trigger(**trigger_options) if trigger_options else writer
        ).start()

    def catch_up(self, stream: DataFrame) -> DataFrame:
        """Process all available input, stop the query, and return the ``result``."""
        self.start(stream, availableNow=True).awaitTermination()
        return self.result()
