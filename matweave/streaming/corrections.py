"""Track the latest correction per cell from a change feed with late and duplicate events."""

from pyspark.sql import DataFrame, SparkSession

from matweave.jobs.corrections import (
    CELL_KEY,
    VERSION_SCHEMA,
    get_latest_versions,
    get_latest_valid_changes,
)
from matweave.streaming.base import StreamJob


class LatestCorrections(StreamJob):
    """Upserts each batch of changes, resolving conflicts by event time rather than arrival order."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self._versions = self._table("cells", VERSION_SCHEMA, get_latest_versions)

    def store(self, rows: DataFrame, batch_id: str) -> None:
        self._versions.merge(batch_id, get_latest_valid_changes(rows))

    def result(self) -> DataFrame:
        """Return the latest ``change_id``, ``deleted`` flag and value for each corrected cell."""
        return self._versions.read().selectExpr(
            *CELL_KEY, "change_id", "val IS NULL AS deleted", "val"
        )
