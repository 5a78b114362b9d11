"""Per-run logs that record the result and execution time, or the cause of failure."""

import re
import traceback

from pyspark.sql import SparkSession

from matweave.sources.files import HadoopFileSystem
from matweave.sources.folders import MalformedInputError

# Prefix of the execution time line, whose fourth word is the duration in seconds.
TIME_MARKER = "Total execution time"
# Log patterns for each failure cause (ASCII case-insensitive). The first matching cause is used.
ERROR_PATTERNS = {"memory": "memoryerror", "timeout": "timeout|timed out"}


def _classify_error(error: Exception) -> str:
    if isinstance(error, FileNotFoundError):
        return "missing_input"
    if isinstance(error, MalformedInputError):
        return "malformed_input"
    return next(
        (
            cause
            for cause, pattern in ERROR_PATTERNS.items()
            if re.search(f"(?i){pattern}", str(error))
        ),
        "other",
    )


class RunLog:
    """A small text log for one run. A restarted run appends to it, and only the latest attempt is used."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        self._files = HadoopFileSystem(spark)

    def started(self, *metadata: str) -> None:
        self._files.append_text(self.path, f"Started: {metadata!r}\n")

    def finished(self, metric_name: str, value: float, seconds: float) -> None:
        self._files.append_text(
            self.path, f"{metric_name}: {value!r}\n{TIME_MARKER}: {seconds:.4f} sec.\n"
        )

    def failed(self, error: Exception) -> None:
        stack_trace = "".join(traceback.format_exception(error)).replace("\n", "\n    ")
        self._files.append_text(
            self.path, f"Failed: {_classify_error(error)}\n    {stack_trace.rstrip()}\n"
        )

    def facts(self) -> dict[str, str]:
        """Parse the ``name: value`` lines of the latest attempt, such as ``Sum`` or ``Failed``."""
        text = self._files.read_text(self.path) if self._files.exists(self.path) else ""
        return dict(
            re.findall(
                r"^(\w[\w ]*): (\S+)",
                re.split(r"(?m)^Started: .*", text)[-1],
                re.MULTILINE,
            )
        )
