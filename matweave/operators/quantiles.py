"""Quantiles of groups that may be too large for one task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from matweave.plans.skew import lookup_join
from matweave.session import stage

# The relative rank error of percentile_approx is at most 1 / _ACCURACY.
_ACCURACY = 10_000


def value_quantiles(cells: DataFrame, percentiles: Sequence[int]) -> DataFrame:
    """Return a stored ``val`` approximating each percentile ``pct``, with the exact count ``n_cells``."""
    summary = cells.agg(
        F.percentile_approx("val", [pct / 100 for pct in percentiles], _ACCURACY).alias(
            "val"
        ),
        F.count("*").alias("n_cells"),
    )
    with_percentiles = summary.withColumn("pct", F.lit(list(percentiles)))
    return with_percentiles.select(F.inline(F.arrays_zip("pct", "val")), "n_cells")


def exact_medians(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Return the count ``n``, minimum ``least`` and exact ``median`` for each group of ``keys``.

    Spark's built-in ``median`` holds an entire group in one task. Instead, this bounds each median
    with approximate percentiles and clamps values to those bounds. Clamping preserves the median
    and enables map-side aggregation, so only a small fraction of each group is sorted.
    """
    margin = 3 / _ACCURACY
    median_bounds = stage(
        df.groupBy(*keys).agg(
            F.percentile_approx(
                value_col, [0.5 - margin, 0.5 + margin], _ACCURACY
            ).alias("bracket")
        )
    )
    clamped = F.least(F.greatest(value_col, F.col("bracket")[0]), F.col("bracket")[1])
    value_counts = (
        lookup_join(
            df.groupBy(*keys, value_col).count(), median_bounds, keys, [value_col]
        )
        .groupBy(*keys, clamped.alias("step"))
        .agg(F.sum("count").alias("n_step"), F.min(value_col).alias("least"))
    )
    window = Window.partitionBy(*keys)
    cumulative_counts = value_counts.withColumns(
        {
            "n": F.sum("n_step").over(window),
            "upto": F.sum("n_step").over(window.orderBy("step")),
        }
    )
    lower_median = F.expr("min(step) FILTER (WHERE 2 * upto >= n)")
    upper_median = F.expr("min(step) FILTER (WHERE 2 * upto > n)")
    return cumulative_counts.groupBy(*keys).agg(
        F.max("n").alias("n"),
        F.min("least").alias("least"),
        ((lower_median + upper_median) / 2).alias("median"),
    )
