"""Join size statistics and task count selection.

Adaptive query execution sizes a join by its input bytes, but a product's cost depends on its output:
a join key with a million rows on each side takes a few megabytes and yields 10^12 pairs. Rows are
therefore counted per key before the join.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from matweave.session import create_local_df, stage

ROWS_PER_TASK = 2_000_000
# Join output is streamed without buffering or sorting, so a task can handle more pairs than input rows.
PAIRS_PER_ROW = 8
# Minimum workload, in rows, that justifies a separate task.
SMALLEST_SHARE = 50_000
MAX_TASKS = 200_000

KEY_ROWS = "n_left + n_right"
KEY_PAIRS = "double(n_left) * n_right"

# Limits on how many of the largest keys are collected to the driver along with the totals.
_FETCHED_KEYS_PER_CORE = 32
_MAX_FETCHED_KEYS = 100_000


def choose_task_count(spark: SparkSession, rows: float) -> int:
    """Choose the task count for a stage of ``rows`` rows: a multiple of the core count, or fewer for small inputs."""
    cores = spark.sparkContext.defaultParallelism
    waves = math.ceil(rows / ROWS_PER_TASK / cores)
    return max(1, min(waves * cores, math.ceil(rows / SMALLEST_SHARE), MAX_TASKS))


@dataclass(frozen=True)
class JoinStats:
    """Join size statistics: input rows and matching pairs, in total and for the largest key.

    ``counts`` has ``n_left`` and ``n_right`` for every key. ``largest`` is a collected subset of its
    rows that includes every key whose weight exceeds ``unlisted_weight``.
    """

    n_left: int
    n_right: int
    n_pairs: float
    most_rows: int
    most_pairs: float
    counts: DataFrame
    largest: list[tuple]
    unlisted_weight: float

    def tasks(self) -> int:
        rows = self.n_left + self.n_right + self.n_pairs / PAIRS_PER_ROW
        return choose_task_count(self.counts.sparkSession, rows)

    def shares(self, tasks: int) -> tuple[float, float]:
        """Return the per-key skew thresholds for rows and pairs: a quarter of the average task's load."""
        row_limit = (self.n_left + self.n_right) / (4 * tasks)
        pair_limit = self.n_pairs / (4 * tasks)
        return max(SMALLEST_SHARE, row_limit), max(
            SMALLEST_SHARE * PAIRS_PER_ROW, pair_limit
        )

    def hot_keys(self, tasks: int) -> DataFrame | None:
        """Return the counts of skewed keys and the ``pieces`` to split each into, or None if there are none.

        The thresholds are fractions of the totals, so there are fewer than eight hot keys per task.
        Counts are recomputed only if the collected keys might not include every hot key.
        """
        row_limit, pair_limit = self.shares(tasks)
        if tasks == 1 or (
            self.most_rows <= row_limit and self.most_pairs <= pair_limit
        ):
            return None

        def filter_hot_keys(counts: DataFrame) -> DataFrame:
            n_splits = F.ceil(
                F.greatest(F.expr(KEY_ROWS) / row_limit, F.expr(KEY_PAIRS) / pair_limit)
            )
            return counts.withColumn("pieces", n_splits).filter("pieces > 1")

        if self.unlisted_weight > min(row_limit, pair_limit / PAIRS_PER_ROW):
            return stage(filter_hot_keys(self.counts))
        return filter_hot_keys(
            create_local_df(
                self.counts.sparkSession, self.largest, self.counts.schema.toDDL()
            )
        )


def summarize_key_counts(
    key_counts: DataFrame,
    keys: Sequence[str],
    variants: Sequence[int] = (0,),
    extra: Sequence[Column] = (),
) -> tuple[JoinStats, list[Row]]:
    """Aggregate per-key ``n_left`` and ``n_right`` counts into ``JoinStats`` in a single job.

    The same job computes the ``extra`` aggregates once for each value of the ``variant`` column.
    """
    weight_sql = f"greatest({KEY_ROWS}, {KEY_PAIRS} / {PAIRS_PER_ROW})"
    total_exprs = [
        "sum(n_left)",
        "sum(n_right)",
        f"sum({KEY_PAIRS})",
        f"max({KEY_ROWS})",
        f"max({KEY_PAIRS})",
    ]
    variants_sql = ", ".join(map(str, variants))
    cores = key_counts.sparkSession.sparkContext.defaultParallelism
    fetch_limit = min(_FETCHED_KEYS_PER_CORE * cores, _MAX_FETCHED_KEYS)

    # Every key contributes to each variant. A large key also gets its own group, with a null variant.
    grouped = key_counts.selectExpr(
        "*",
        f"explode(if({weight_sql} > {SMALLEST_SHARE}, array({variants_sql}, NULL), array({variants_sql}))) AS variant",
    ).groupBy("variant", *(F.expr(f"if(variant IS NULL, {key}, NULL)") for key in keys))
    agg_exprs = (
        F.expr(f"struct({', '.join(total_exprs)}) AS totals"),
        F.expr(f"max({weight_sql}) AS weight"),
        *extra,
    )
    ranked = grouped.agg(*agg_exprs).orderBy(
        F.asc_nulls_last("variant"), F.desc("weight")
    )
    rows = ranked.take(len(variants) + fetch_limit)
    variant_rows = rows[: len(variants)]
    large_key_rows = rows[len(variants) :]
    stats = JoinStats(
        *(variant_rows[0].totals if variant_rows else [0] * len(total_exprs)),
        counts=key_counts.select(*keys, "n_left", "n_right"),
        largest=[(*row[1 : 1 + len(keys)], *row.totals[:2]) for row in large_key_rows],
        unlisted_weight=(
            large_key_rows[-1].weight
            if len(large_key_rows) == fetch_limit
            else SMALLEST_SHARE
        ),
    )
    return stats, variant_rows


def measure_join(left: DataFrame, right: DataFrame, on: Sequence[str]) -> JoinStats:
    """Count both sides' rows per join key, using one pre-aggregated shuffle of only the key columns."""
    key_counts = (
        left.selectExpr(*on, "true AS is_left")
        .union(right.selectExpr(*on, "false"))
        .groupBy(*on)
        .agg(
            F.expr("count_if(is_left) AS n_left"),
            F.expr("count_if(NOT is_left) AS n_right"),
        )
    )
    return summarize_key_counts(key_counts, on)[0]


def measure_lookup(rows: DataFrame, on: Sequence[str], n_records: int = 0) -> JoinStats:
    """Like ``measure_join``, for a lookup table with one record per key and at least ``n_records`` in total."""
    stats, _ = summarize_key_counts(
        rows.groupBy(*on).agg(F.expr("count(*) AS n_left"), F.expr("1L AS n_right")), on
    )
    return replace(stats, n_right=max(stats.n_right, n_records))
