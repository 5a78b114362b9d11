"""The results file of the runs: one line ``scenario,method,time_sec,nnz`` for each.

A declarative run forms no product, so its line ends after the time.
"""

import re
from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import SparkSession

from matweave.sources.files import HadoopFileSystem

HEADER = "# scenario,method,time_sec,nnz"
SUM_HEADER = "scenario,method,time_sec"
FAILED_TIME = -1.0

_RECORD_PATTERN = re.compile(
    r"^(.*),([^,\n]+),(-?\d+\.\d{4})(?:,(\d+))?\n", re.MULTILINE
)


class RunRecord(NamedTuple):
    scenario: str
    method: str
    time_sec: float
    nnz: int | None = None

    @property
    def failed(self) -> bool:
        return self.time_sec < 0

    def line(self) -> str:
        prefix = f"{self.scenario},{self.method},{self.time_sec:.4f}"
        return prefix if self.nnz is None else f"{prefix},{self.nnz}"


class ResultsFile:
    """An append-only text file of run records."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        self._files = HadoopFileSystem(spark)

    def start(self, header: str = HEADER) -> None:
        """Create the file with its header if it does not exist."""
        if not self._files.exists(self.path):
            self._files.append_text(self.path, header + "\n")

    def append(self, records: Iterable[RunRecord]) -> None:
        self._files.append_text(
            self.path, "".join(record.line() + "\n" for record in records)
        )

    def records(self) -> list[RunRecord]:
        """Read all complete records from the file."""
        return [
            RunRecord(scenario, method, float(time_sec), int(nnz) if nnz else None)
            for scenario, method, time_sec, nnz in _RECORD_PATTERN.findall(
                self._files.read_text(self.path)
            )
        ]
