"""Skew-resistant equi-joins for keys that account for a large share of the input or output rows.

A key too large for one task is salted over a two-dimensional grid of buckets. Each left row is
replicated across one grid row and each right row across one grid column, so every matching pair
is still joined exactly once.
"""

from collections.abc import Sequence
from contextlib import AbstractContextManager

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matweave.functions.draws import choice
from matweave.plans.load import JoinStats, measure_join, measure_lookup
from matweave.session import stage

# Maximum row count for broadcasting a lookup table.
MAX_BROADCAST_ROWS = 500_000

_LEFT_PIECE, _RIGHT_PIECE = _PIECES = ["_left_piece", "_right_piece"]

RowId = Sequence[Column | str]


class JoinLayout:
    """A partitioning scheme that balances a join across tasks by salting its hot keys.

    The salt is a hash of the ``row_id`` columns, which must vary within a key. It is deterministic,
    so a retried task assigns every row to the same bucket. With ``copy_left=False``, left rows are
    not replicated, as required for outer, semi and anti joins.
    """

    def __init__(
        self, stats: JoinStats, tasks: int | None = None, copy_left: bool = True
    ):
        self._tasks = tasks or stats.tasks()
        self._on = self.keys = stats.counts.columns[:-2]
        self._grids = None
        if (hot_keys := stats.hot_keys(self._tasks)) is not None:
            # Choose the grid shape that minimizes row replication.
            optimal_left_buckets = (
                "least(pieces, ceil(sqrt(pieces * (n_left + 1) / (n_right + 1))))"
            )
            left_buckets = optimal_left_buckets if copy_left else "pieces"
            shape_exprs = (
                f"{left_buckets} AS {_LEFT_PIECE}",
                f"ceil(pieces / {left_buckets}) AS {_RIGHT_PIECE}",
            )
            aliased_keys = [f"{key} AS _hot_{key}" for key in self._on]
            self._grids = F.broadcast(hot_keys.selectExpr(*aliased_keys, *shape_exprs))
            self.keys = [*self._on, *_PIECES]

    def _with_grids(self, rows: DataFrame, how: str) -> DataFrame:
        """Null-safe join to the salt grids, since outer and anti joins still shuffle unmatched null keys."""
        join_condition = [
            F.col(key).eqNullSafe(F.col(f"_hot_{key}")) for key in self._on
        ]
        return rows.join(self._grids, join_condition, how).drop(
            *(f"_hot_{key}" for key in self._on)
        )

    def hot_and_other(self, rows: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split ``rows`` into those with hot keys and the rest."""
        if self._grids is None:
            return rows.filter("false"), rows
        return self._with_grids(rows, "left_semi"), self._with_grids(rows, "left_anti")

    def _place(
        self, rows: DataFrame, row_id: RowId, salt_col: str, other_salt_col: str
    ) -> DataFrame:
        """Assign each row one ``salt_col`` value, replicate it across ``other_salt_col``, and repartition."""
        if self._grids is not None:
            rows = (
                self._with_grids(rows, "left")
                .withColumn(salt_col, choice(F.expr(f"nvl({salt_col}, 1)"), *row_id))
                .withColumn(
                    other_salt_col,
                    F.expr(f"explode(sequence(0, nvl({other_salt_col}, 1) - 1))"),
                )
            )
        return rows.repartition(self._tasks, *self.keys)

    def left(self, rows: DataFrame, row_id: RowId) -> DataFrame:
        return self._place(rows, row_id, _LEFT_PIECE, _RIGHT_PIECE)

    def right(self, rows: DataFrame, row_id: RowId) -> DataFrame:
        return self._place(rows, row_id, _RIGHT_PIECE, _LEFT_PIECE)

    def join(self, left: DataFrame, right: DataFrame, how: str = "inner") -> DataFrame:
        """Join co-partitioned inputs without reshuffling, using a sort-merge join that can spill to disk."""
        return left.join(right.hint("merge"), self.keys, how).drop(*_PIECES)


def balanced_join(
    left: DataFrame, right: DataFrame, on: Sequence[str], left_id: str, right_id: str
) -> DataFrame:
    """Run a skew-resistant many-to-many inner join. Both inputs are read twice, so stage expensive ones."""
    layout = JoinLayout(measure_join(left, right, on))
    return layout.join(layout.left(left, [left_id]), layout.right(right, [right_id]))


def lookup_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    row_id: RowId,
    how: str = "inner",
    n_records: int | None = None,
    is_costly: bool = False,
) -> DataFrame:
    """Join ``rows`` to a narrow lookup table with at most one record per key.

    ``lookup_df`` is counted, unless ``n_records`` gives an upper bound, and broadcast if it is small.
    Otherwise both sides are shuffled, with hot keys salted by the ``row_id`` columns. ``how`` is
    inner, left, left_semi or left_anti. Detecting hot keys takes an extra pass over ``rows``, so
    they are staged first when ``is_costly`` is set.
    """
    n_records = lookup_df.count() if n_records is None else n_records
    if n_records <= MAX_BROADCAST_ROWS:
        return rows.join(F.broadcast(lookup_df), list(on), how)
    rows = stage(rows) if is_costly else rows
    layout = JoinLayout(measure_lookup(rows, on, n_records), copy_left=False)
    return layout.join(layout.left(rows, row_id), layout.right(lookup_df, on), how)


class CachedLookupJoin(AbstractContextManager):
    """Partitions and caches rows once, for joining to a new lookup table in every iteration.

    Partitions lost to executor failure are recomputed from ``rows``, which should be staged.
    """

    def __init__(self, rows: DataFrame, on: Sequence[str], row_id: RowId):
        stats = measure_lookup(rows, on)
        self._on = on
        self._layout = JoinLayout(stats, copy_left=False)
        partitioned_df = self._layout.left(rows, row_id)
        self._cached = partitioned_df.sortWithinPartitions(*self._layout.keys).persist()
        self.rows = self._cached.drop(*_PIECES)
        self.count = stats.n_left

    def join(self, lookup_df: DataFrame, how: str = "inner") -> DataFrame:
        """Join the cached rows to a table with at most one record per key. Only ``lookup_df`` is shuffled."""
        return self._layout.join(
            self._cached, self._layout.right(lookup_df, self._on), how
        )

    def __exit__(self, *exc_info) -> None:
        self._cached.unpersist()
