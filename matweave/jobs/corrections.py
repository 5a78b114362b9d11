"""Validate a change feed of cell corrections and merge it into two stored matrices."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from matweave.functions.numeric import is_finite
from matweave.operators.cells import CELL_SCHEMA, COORDINATES, union_sides, canonical
from matweave.sources.merge_table import MergeTable, latest_by_key
from matweave.sources.tables import SCHEMAS

CELL_KEY = ["side", *COORDINATES]
# A deleted cell is kept as a tombstone (null value), so that an older "set" cannot restore it.
VERSION_SCHEMA = (
    f"side string, {CELL_SCHEMA}, changed_at timestamp_ntz, change_id bigint"
)

get_latest_versions = latest_by_key(CELL_KEY, ["changed_at", "change_id"])


def _is_valid_change() -> Column:
    kind = F.col("change_kind")
    has_required_fields = F.expr(
        "side IN ('A', 'B') AND row_idx IS NOT NULL AND col_idx IS NOT NULL "
        "AND changed_at IS NOT NULL"
    )
    is_valid_operation = (kind == "delete") | (
        (kind == "set") & is_finite(F.col("val"))
    )
    return F.coalesce(has_required_fields & is_valid_operation, F.lit(False))


def get_latest_valid_changes(changes: DataFrame) -> DataFrame:
    """Return each cell's latest valid change as a version row, by ``changed_at`` then ``change_id``."""
    versions = changes.filter(_is_valid_change()).selectExpr(
        *CELL_KEY,
        "if(change_kind = 'set', val, NULL) AS val",
        "changed_at",
        "change_id",
    )
    return get_latest_versions(versions)


class VersionedMatrixPair:
    """Two stored matrices, sides A and B, that tolerate out-of-order and duplicate corrections."""

    def __init__(self, spark: SparkSession, path: str):
        self.versions = MergeTable(
            spark, f"{path}/cells", VERSION_SCHEMA, get_latest_versions
        )
        self.quarantine = MergeTable(
            spark, f"{path}/quarantine", SCHEMAS["cell_changes"], DataFrame.distinct
        )

    def load(self, left: DataFrame, right: DataFrame) -> None:
        """Store the initial matrices if they have not been loaded yet."""
        cells = canonical(union_sides(left, right), ["side"])
        null_change_columns = dict.fromkeys(["changed_at", "change_id"], F.lit(None))
        self.versions.merge("original", cells.withColumns(null_change_columns))

    def apply(self, changes: DataFrame, feed: str) -> DataFrame:
        """Merge the batch named ``feed``, quarantine its invalid changes, and return its version rows."""
        self.quarantine.merge(f"feed.{feed}", changes.filter(~_is_valid_change()))
        self.versions.merge(f"feed.{feed}", get_latest_valid_changes(changes))
        return self.versions.batch(f"feed.{feed}")

    def cells(self) -> DataFrame:
        """Return the current cells with the ``change_id`` that set them (null for original cells)."""
        return self.versions.read().filter("val IS NOT NULL").drop("changed_at")
