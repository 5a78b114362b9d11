"""Running totals that avoid sorting an entire group in a single task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def with_running_totals(
    df: DataFrame,
    by: Sequence[str],
    band: Column,
    order: Sequence[Column | str],
    totals: Mapping[str, str],
) -> DataFrame:
    """For each ``name: column`` in ``totals``, add the inclusive running total of ``column`` as ``name``.

    Rows are grouped on the ``by`` columns, including null keys, and sorted by ``band`` and then by
    ``order``. One window runs over the per-band sums and another within each band, so a task
    processes either one band or one row per band. ``df`` is scanned twice.
    """
    banded = df.withColumn(
        "_band", F.struct(F.struct(*by, F.lit(0)).alias("group"), band.alias("rank"))
    )
    offset_window = (
        Window.partitionBy("_band.group")
        .orderBy("_band.rank")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    band_window = (
        Window.partitionBy("_band")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    band_sums = banded.groupBy("_band").agg(
        *(F.sum(column).alias(name) for name, column in totals.items())
    )
    band_offsets = band_sums.select(
        "_band", *(F.sum(name).over(offset_window).alias(name) for name in totals)
    )
    running_totals = {
        name: F.zeroifnull(name) + F.sum(column).over(band_window)
        for name, column in totals.items()
    }
    return banded.join(band_offsets, "_band").withColumns(running_totals).drop("_band")
