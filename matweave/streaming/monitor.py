"""Daily run metrics per method, computed from lines appended to results files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from matweave.history.records import parse_records
from matweave.sources.merge_table import latest_by_key
from matweave.streaming.base import StreamJob

_STATE_STORE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


class RunMonitor(StreamJob):
    """Counts each line exactly once by its ``written_at`` date, even with late or duplicate delivery.

    Unbounded lateness rules out a watermark, so every line's position stays in the state store.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        # The daily run count increases monotonically, so the highest count identifies the latest row.
        self._days = self._table(
            "days",
            "run_date date, method string, n_runs bigint, n_failed bigint, "
            "mean_sec double, max_sec double",
            latest_by_key(["run_date", "method"], ["n_runs"]),
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        duration_sec = F.expr("if(time_sec > 0, time_sec, NULL)")
        return (
            parse_records(stream.filter("written_at IS NOT NULL"))
            .groupBy(F.to_date("written_at").alias("run_date"), "method")
            .agg(
                F.count("*").alias("n_runs"),
                F.count_if("failed").alias("n_failed"),
                F.avg(duration_sec).alias("mean_sec"),
                F.max(duration_sec).alias("max_sec"),
            )
        )

    def start(self, stream: DataFrame, **trigger_options) -> StreamingQuery:
        """Start the query, using RocksDB to keep unbounded state on disk unless a provider is configured."""
        conf = stream.sparkSession.conf
        if conf.get(_STATE_STORE_PROVIDER_KEY, None):
            return super().start(stream, **trigger_options)
        conf.set(_STATE_STORE_PROVIDER_KEY, _ROCKSDB_PROVIDER)
        try:
            return super().start(stream, **trigger_options)
        finally:
            conf.unset(_STATE_STORE_PROVIDER_KEY)

    def store(self, rows: DataFrame, batch_id: str) -> None:
        if self._days.has(batch_id):
            # A replayed batch must still be evaluated, or Spark would not commit its state.
            rows.write.format("noop").mode("append").save()
        self._days.merge(batch_id, rows)

    def result(self) -> DataFrame:
        """Return run and failure counts and the mean and max successful run time per day and method."""
        return self._days.read()
