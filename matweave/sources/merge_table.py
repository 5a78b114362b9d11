"""A Parquet table with exactly-once merges of named batches.

Each batch is written to a new folder and is committed once Spark writes its ``_SUCCESS`` marker.
The cost of a merge therefore depends on the batch size rather than the table size, an interrupted
job leaves the table unchanged, and no file is ever overwritten. Concurrent writers are not
supported.
"""

import re
from collections.abc import Callable, Sequence
from functools import cache
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from matweave.sources.files import HadoopFileSystem, escape_glob

MergeFunction = Callable[[DataFrame], DataFrame]

_FOLDER_PATTERN = re.compile(r"(\d{10})-(batch|snapshot)-([\w.-]+)", re.ASCII)
# Compact once there are this many batches and together they are as large as the last snapshot,
# which keeps total compaction cost proportional to the data size. Always compact at _MAX_BATCHES.
_MIN_BATCHES_TO_COMPACT = 8
_MAX_BATCHES = 256


def sum_by_key(keys: Sequence[str]) -> MergeFunction:
    """Return a merge function that groups by ``keys`` and sums all other columns."""
    return lambda df: df.groupBy(*keys).agg(
        *(F.sum(name).alias(name) for name in df.columns if name not in keys)
    )


def latest_by_key(keys: Sequence[str], order_by: Sequence[str]) -> MergeFunction:
    """Return a merge function that keeps the latest row per key by ``order_by``. Nulls sort first."""

    def deduplicate(df: DataFrame) -> DataFrame:
        value_cols = [name for name in df.columns if name not in (*keys, *order_by)]
        latest_df = df.groupBy(*keys).agg(
            F.max(F.struct(*order_by, *value_cols)).alias("winner")
        )
        return latest_df.select(*keys, "winner.*").select(*df.columns)

    return deduplicate


class _TableFolder(NamedTuple):
    kind: str
    name: str
    path: str


class MergeTable:
    """A stored table containing the union of its batches, reduced by ``merge_fn``."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        merge_fn: MergeFunction | None = None,
    ):
        self._spark = spark
        self._path = path
        self._combine = merge_fn
        self._schema = StructType.fromDDL(schema)
        self._files = HadoopFileSystem(spark)
        matches = [
            match
            for name in self._files.names(path)
            if (match := _FOLDER_PATTERN.fullmatch(name))
        ]
        self.next_version = 1 + max((int(match[1]) for match in matches), default=0)
        self._folders = [
            _TableFolder(match[2], match[3], f"{path}/{match[0]}") for match in matches
        ]
        # Check success markers lazily, so folders older than the latest snapshot need no extra I/O.
        self._is_whole = cache(
            lambda folder: self._files.exists(f"{folder.path}/_SUCCESS")
        )

    def _position(self, batch_name: str | None) -> int | None:
        matching_indices = (
            i for i, folder in enumerate(self._folders) if folder.name == batch_name
        )
        return next(
            (i for i in matching_indices if self._is_whole(self._folders[i])), None
        )

    def _current(self, before: str | None = None) -> list[_TableFolder]:
        active_folders = []
        for folder in filter(
            self._is_whole, reversed(self._folders[: self._position(before)])
        ):
            active_folders.append(folder)
            if folder.kind == "snapshot":
                break
        return active_folders[::-1]

    def _load(self, folders: Sequence[_TableFolder]) -> DataFrame:
        paths = [escape_glob(folder.path) for folder in folders]
        return self._spark.read.schema(self._schema).parquet(*paths)

    def _write(self, kind: str, name: str, df: DataFrame) -> None:
        folder = f"{self.next_version:010d}-{kind}-{name}"
        if not _FOLDER_PATTERN.fullmatch(folder):
            raise ValueError(
                f"batch name {name!r} may only have letters, digits and _.-"
            )
        self.next_version += 1
        df.to(self._schema).write.parquet(f"{self._path}/{folder}")
        self._folders.append(_TableFolder(kind, name, f"{self._path}/{folder}"))

    def _is_due_for_folding(self) -> bool:
        base, *deltas = self._current()
        if self._combine is None or len(deltas) < _MIN_BATCHES_TO_COMPACT:
            return False
        delta_bytes = sum(self._files.size(folder.path) for folder in deltas)
        return len(deltas) >= _MAX_BATCHES or delta_bytes >= self._files.size(base.path)

    def has(self, batch_name: str) -> bool:
        return self._position(batch_name) is not None

    def merge(self, batch_name: str, df: DataFrame) -> None:
        """Merge ``df`` as ``batch_name``. This is a no-op if that batch is already committed."""
        if self.has(batch_name):
            return
        self._write("batch", batch_name, df)
        if self._is_due_for_folding():
            self.compact()

    def replace(self, batch_name: str, df: DataFrame) -> None:
        """Like ``merge``, but replace the table's contents with ``df``, which may be derived from the table."""
        if not self.has(batch_name):
            self._write("snapshot", batch_name, df)

    def compact(self) -> None:
        """Compact all batches into a single snapshot."""
        if len(self._current()) > 1:
            self._write("snapshot", self._folders[-1].name, self.read())

    def batch(self, batch_name: str) -> DataFrame:
        """Read the rows that were committed as ``batch_name``."""
        return self._load([self._folders[self._position(batch_name)]])

    def unmerged(self, before: str | None = None) -> DataFrame:
        """Like ``read``, but without applying the merge function."""
        return self._load(self._current(before))

    def read(self, before: str | None = None) -> DataFrame:
        """Read the current table, or its state just before the batch named ``before``."""
        folders = self._current(before)
        is_compacted = [folder.kind for folder in folders] == ["snapshot"]
        df = self._load(folders)
        return df if is_compacted or self._combine is None else self._combine(df)
