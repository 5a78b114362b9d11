"""Write multiple folders in one Spark job and publish each one atomically."""

import uuid
from collections.abc import Callable, Iterable, Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matweave.functions.draws import uniform
from matweave.plans.load import choose_task_count
from matweave.plans.skew import lookup_join
from matweave.session import create_local_df
from matweave.sources.files import HadoopFileSystem

BACKUP_NAME = "_replaced"
# The conventional marker file for a completely written folder.
SUCCESS_MARKER = "_SUCCESS"


def repartition_by_folder(df: DataFrame, folder_sizes: DataFrame) -> DataFrame:
    """Repartition shuffled rows to colocate those of each output folder.

    Otherwise every task would write a small file into every folder. ``folder_sizes`` has each folder's
    key columns followed by its maximum row count. Folders get contiguous row ranges, which are split into
    equal partitions by row count, because a writer sorts all of its rows regardless of their shuffle size.
    """
    spark = df.sparkSession
    keys = folder_sizes.columns[:-1]
    ranges = []
    total_rows = 0.0
    for *folder_key, size in folder_sizes.collect():
        ranges.append((*folder_key, total_rows, float(size)))
        total_rows += size
    n_tasks = choose_task_count(spark, total_rows)
    ranges_df = create_local_df(
        spark,
        ranges,
        f"{folder_sizes.select(*keys).schema.toDDL()}, _start double, _size double",
    )
    position = F.col("_start") + F.col("_size") * uniform(*df.columns)
    partition_id = F.least(
        F.floor(position * (n_tasks / max(total_rows, 1))), F.lit(n_tasks - 1)
    ).cast("int")
    assigned_df = lookup_join(
        df, ranges_df, keys, df.columns, "left", len(ranges)
    ).select(*df.columns, partition_id.alias("_writer"))
    return assigned_df.repartitionById(n_tasks, "_writer").drop("_writer")


def publish_folders(
    df: DataFrame,
    keys: Sequence[str],
    folder_name_fn: Callable[..., str],
    root: str,
    file_format: str,
    expected_folders: Iterable[str] = (),
    marker: str | None = None,
) -> None:
    """Write ``df`` to one folder ``root/folder_name_fn(*values)`` per value of the string columns ``keys``.

    The non-key columns are written to a staging folder, and each output folder is then
    renamed into place. Folders in ``expected_folders`` are published even without rows, and
    every folder gets an empty file named ``marker``, if given.

    Existing data is never deleted: a replaced folder is backed up under ``root/_replaced``,
    which readers ignore, and can be restored from there.
    """
    fs = HadoopFileSystem(df.sparkSession)
    staging = fs.own_folder(root, "_staging")
    backup_path = (
        f"{root}/{BACKUP_NAME}/{datetime.now(UTC):%Y%m%d_%H%M%S}_{uuid.uuid4().hex[:8]}"
    )
    # Hex-encode the keys so that they form a valid folder name on any file system and in any encoding.
    partition_tag = F.concat_ws("-", F.lit("x"), *map(F.hex, keys))
    try:
        tagged_df = df.withColumn("tag", partition_tag).drop(*keys)
        tagged_df.write.format(file_format).partitionBy("tag").save(staging.path)
        staged_folders = {
            folder_name_fn(
                *(bytes.fromhex(part).decode() for part in folder.split("-")[1:])
            ): folder
            for folder in fs.names(staging.path)
            if folder.startswith("tag=")
        }
        existing_names = set(fs.names(root))
        for name in sorted({*staged_folders, *expected_folders}):
            staged_path = f"{staging.path}/{staged_folders.get(name, 'empty')}"
            if name not in staged_folders:
                fs.make_folder(staged_path)
            if marker:
                fs.append_text(f"{staged_path}/{marker}", "")
            if name in existing_names:
                fs.make_folder(backup_path)
                fs.rename(f"{root}/{name}", f"{backup_path}/{name}")
            fs.rename(staged_path, f"{root}/{name}")
    finally:
        staging.remove()
