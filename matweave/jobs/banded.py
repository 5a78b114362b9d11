"""Write a large matrix product in row bands, so that an interrupted run can resume with little rework."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matweave.functions.blocks import block_index
from matweave.functions.draws import choice
from matweave.operators.cells import CELL_SCHEMA, COORDINATES, drop_incomplete_cells
from matweave.operators.product import multiply
from matweave.operators.totals import moments
from matweave.plans.skew import lookup_join
from matweave.session import ScratchTables
from matweave.sources.files import HadoopFileSystem, escape_glob

BAND_ROWS = 1000


def _replicate_right_by_wave(
    left: DataFrame, right: DataFrame, scratch: ScratchTables
) -> DataFrame:
    """Replicate each cell of ``right`` to every ``wave`` of ``left`` that contains its inner index."""
    waves = left.groupBy(F.col("col_idx").alias("row_idx")).agg(
        F.collect_set("wave").alias("waves")
    )
    joined = lookup_join(right, scratch.stage(waves), ["row_idx"], ["col_idx"])
    return joined.withColumn("wave", F.explode("waves")).drop("waves")


class BandedProduct:
    """A product table written incrementally in waves, each a batch of row bands.

    Each wave has its own directory, where ``cells`` is written first and ``bands`` last. The
    ``bands`` table acts as the commit marker: the cells of an uncommitted wave are never read.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._spark, self._path = spark, path

    def _read(self, part: str, schema: str) -> DataFrame:
        fs = HadoopFileSystem(self._spark)
        wave_dirs = (f"{self._path}/{name}" for name in fs.names(self._path))
        committed_dirs = [
            wave_dir
            for wave_dir in wave_dirs
            if fs.exists(f"{wave_dir}/bands/_SUCCESS")
        ]
        paths = (escape_glob(f"{wave_dir}/{part}") for wave_dir in committed_dirs)
        return self._spark.read.schema(schema).parquet(*paths)

    def cells(self) -> DataFrame:
        return self._read("cells", CELL_SCHEMA)

    def finished_bands(self) -> DataFrame:
        return self._read("bands", "band bigint")

    def band_totals(self) -> DataFrame:
        """Return ``n_cells``, ``total`` and ``sum_squares`` for each stored band."""
        return moments(
            self.cells(), "n_cells", block_index("row_idx", BAND_ROWS).alias("band")
        )

    def write(
        self,
        left: DataFrame,
        right: DataFrame,
        waves: int = 8,
        stop_after: int | None = None,
    ) -> int:
        """Write the pending bands of ``left`` times ``right`` and return the number of waves written.

        The inputs are partitioned by wave once, so each wave reads only the cells it multiplies.
        ``stop_after`` limits the number of waves, for jobs that must fit into a time window.
        """
        left = drop_incomplete_cells(left).withColumn(
            "band", block_index("row_idx", BAND_ROWS)
        )
        pending_bands = (
            left.select("band")
            .distinct()
            .join(self.finished_bands(), "band", "left_anti")
        )
        with ScratchTables(self._spark) as scratch:
            bands = scratch.stage(
                pending_bands.withColumn("wave", choice(waves, "band"))
            )
            pending_waves = sorted(
                wave for (wave,) in bands.select("wave").distinct().collect()
            )[:stop_after]
            if pending_waves:
                bands = bands.filter(F.col("wave") <= pending_waves[-1])
                staged_left = scratch.stage(
                    lookup_join(left, bands, ["band"], COORDINATES), by="wave"
                )
                staged_right = scratch.stage(
                    _replicate_right_by_wave(
                        staged_left, drop_incomplete_cells(right), scratch
                    ),
                    by="wave",
                )
            for wave in pending_waves:
                in_wave, wave_dir = (
                    F.col("wave") == wave,
                    f"{self._path}/wave-{uuid.uuid4().hex}",
                )
                multiply(
                    staged_left.filter(in_wave), staged_right.filter(in_wave)
                ).write.parquet(f"{wave_dir}/cells")
                bands.filter(in_wave).select("band").write.parquet(f"{wave_dir}/bands")
        return len(pending_waves)
