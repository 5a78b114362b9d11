"""Spark session setup and shared storage for intermediate results that must survive executor loss."""

import os
import re
import tempfile
import uuid
from collections import deque
from collections.abc import Iterable, Mapping, Sequence
from contextlib import AbstractContextManager
from weakref import WeakKeyDictionary

import pyarrow as pa
from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from matweave.sources.files import HadoopFileSystem, OwnFolder

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    # With one session per application, a class loader per session only slows code generation.
    "spark.sql.artifact.isolation.enabled": "false",
    # Iterative jobs and sweeps reuse far more distinct stages than the default cache size of 100.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every column costs more than planning a small query.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Parquet v2 delta-encodes sorted indices, but dictionary encoding takes precedence if enabled.
_COMPACT = {
    "compression": "zstd",
    "parquet.writer.version": "v2",
    "parquet.enable.dictionary": "false",
}

_work_folders: WeakKeyDictionary[SparkContext, dict[str, str]] = WeakKeyDictionary()


def build_session(name: str, settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session with the library's defaults. The master comes from ``spark-submit``."""
    options = {**_DEFAULTS, **(settings or {})}
    return SparkSession.builder.appName(name).config(map=options).getOrCreate()


def _get_shared_folder(spark: SparkSession) -> str:
    sc = spark.sparkContext
    configured_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    )
    if configured_dir:
        return configured_dir
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    return "file:" + os.path.abspath(tempfile.gettempdir())


def work_folder(spark: SparkSession) -> str:
    """Return the application's work directory on shared storage. It is deleted when Spark exits."""
    shared_dir = _get_shared_folder(spark)
    work_dirs = _work_folders.setdefault(spark.sparkContext, {})
    if shared_dir not in work_dirs:
        work_dir = HadoopFileSystem(spark).own_folder(shared_dir, "matweave")
        work_dir.remove_at_exit()
        work_dirs[shared_dir] = work_dir.path
    return work_dirs[shared_dir]


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the application's work directory."""
    return f"{work_folder(spark)}/{prefix}-{uuid.uuid4().hex[:12]}"


def stage(
    df: DataFrame, path: str | None = None, by: str | None = None, compact: bool = False
) -> DataFrame:
    """Materialize ``df`` as Parquet on shared storage and read it back.

    This truncates lineage, protects against executor loss, enables column pruning and gives the
    optimizer accurate size statistics. ``by`` is the partition column, so filters on it use
    partition pruning. ``compact`` reduces file size for large numeric tables.
    """
    spark = df.sparkSession
    path = path or scratch_path(spark, "stage")
    df.write.options(**(_COMPACT if compact else {})).parquet(path, partitionBy=by)
    return spark.read.schema(df.schema).parquet(path)


class ScratchTables(AbstractContextManager):
    """Context manager that stages temporary tables and deletes them on exit."""

    def __init__(self, spark: SparkSession, compact: bool = False):
        self._folder = HadoopFileSystem(spark).own_folder(work_folder(spark), "scratch")
        self._compact = compact

    def path(self, prefix: str = "stage") -> str:
        return f"{self._folder.path}/{prefix}-{uuid.uuid4().hex[:12]}"

    def stage(self, df: DataFrame, by: str | None = None) -> DataFrame:
        return stage(df, self.path(), by, self._compact)

    def __exit__(self, *exc_info) -> None:
        self._folder.remove()


class CheckpointManager:
    """Checkpoints each iteration's state to shared storage, retaining the latest two checkpoints."""

    def __init__(self, spark: SparkSession):
        self._files = HadoopFileSystem(spark)
        self._parent = work_folder(spark)
        self._saved: deque[OwnFolder] = deque()

    def save(self, state: DataFrame) -> DataFrame:
        """Checkpoint ``state`` to truncate its lineage. The result is deleted after two more saves."""
        self._saved.append(self._files.own_folder(self._parent, "iteration"))
        checkpoint = stage(state, self._saved[-1].path)
        if len(self._saved) > 2:
            self._saved.popleft().remove()
        return checkpoint


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame from local rows. Its size is known and scans need no Python worker."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )
