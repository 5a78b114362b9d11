"""Input layout for runs: one ``<side>_<scenario>`` folder of text files per matrix.

Any number of matrices can be read in a single scan, with rows tagged by ``scenario`` and ``side``.
"""

import re
from collections import defaultdict
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F

from matweave.functions.text import to_single_line
from matweave.plans.skew import lookup_join
from matweave.session import create_local_df
from matweave.sources.files import HadoopFileSystem, escape_glob
from matweave.sources.publish import publish_folders

MATRIX_KEY = ["scenario", "side"]

_NO_SIDE_PLACEHOLDER = "~"


class MalformedInputError(ValueError):
    """Raised when a matrix's lines do not match the format its reader expects."""


class MatrixSource(NamedTuple):
    """The text input of one matrix. ``path`` is a folder of files or a single file."""

    scenario: str
    side: str
    path: str


def _escape(name: str, extra_chars: str = "") -> str:
    """Encode ``extra_chars`` and bytes outside ``A-Za-z0-9._-`` as ``~XX``, which every store accepts."""
    unsafe_pattern = rf"[^A-Za-z0-9._-]|[~{extra_chars}]"
    return re.sub(
        unsafe_pattern, lambda match: "~" + match[0].encode().hex("~").upper(), name
    )


def _unescape(name: str) -> str:
    def decode(match: re.Match) -> str:
        return bytes.fromhex(match[0].replace("~", "")).decode(errors="replace")

    return re.sub(r"(?:~[0-9A-F]{2})+", decode, name)


def escape_file_name(name: str) -> str:
    """Escape ``name`` for use as a file name prefix. Spark skips files that start with a dot or an underscore."""
    return _escape(name[:1], "._") + _escape(name[1:])


def folder_name(scenario: str, side: str) -> str:
    """Return the folder name of a matrix, such as ``A_Dense_500``."""
    # Spark skips folders that start with a dot or an underscore.
    return f"{_escape(side, '._') or _NO_SIDE_PLACEHOLDER}_{_escape(scenario)}"


def find_matrices(spark: SparkSession, root: str) -> list[MatrixSource]:
    """List the matrices that have a folder in ``root``."""
    sources = []
    for name in HadoopFileSystem(spark).names(root):
        side, separator, scenario = name.partition("_")
        if separator and not name.startswith(("_", ".")):
            side = "" if side == _NO_SIDE_PLACEHOLDER else _unescape(side)
            sources.append(MatrixSource(_unescape(scenario), side, f"{root}/{name}"))
    return sources


def _parent_folder(uri: str) -> str:
    return uri.rpartition("/")[0]


def scan_matrices(spark: SparkSession, sources: Sequence[MatrixSource]) -> DataFrame:
    """Read ``line_text`` from all ``sources``, with the matrix key, ``file_path`` and ``split_start``.

    A file shared by several sources is read once and its rows are emitted for each source.
    """
    fs = HadoopFileSystem(spark)
    sources_by_uri = defaultdict(list)
    for source in sources:
        sources_by_uri[fs.uri(source.path)].append(source)
    scan = text_reader(spark).load(
        [
            escape_glob(group[0].path)
            for uri, group in sources_by_uri.items()
            if _parent_folder(uri) not in sources_by_uri
        ]
    )

    # One lookup row per source, regardless of file count. A single-file source also belongs to its folder's matrix.
    file_uris = [
        uri for uri, group in sources_by_uri.items() if fs.is_file(group[0].path)
    ]
    lookup_rows = [
        (uri, *source[:2]) for uri, group in sources_by_uri.items() for source in group
    ]
    lookup_rows += [
        (uri, *source[:2])
        for uri in file_uris
        for source in sources_by_uri.get(_parent_folder(uri), [])
    ]
    path = F.col("file_path")
    folder_bytes = (
        F.octet_length(path) - F.octet_length(F.substring_index(path, "/", -1)) - 1
    )
    folder = F.substring(path.cast("binary"), 1, folder_bytes).cast("string")
    with_metadata = scan.selectExpr(
        "*", "_metadata.file_path", "_metadata.file_block_start AS split_start"
    )
    lines = lookup_join(
        with_metadata.withColumn(
            "owner", F.when(path.isin(file_uris), path).otherwise(folder)
        ),
        create_local_df(
            spark, lookup_rows, "owner string, scenario string, side string"
        ),
        ["owner"],
        ["file_path", "split_start"],
        "left",
        len(lookup_rows),
    )
    # Fail rather than drop lines when a file is unmatched (in a subfolder, or its URI is formatted differently).
    unmatched_error = F.raise_error(F.concat(F.lit("no matrix owns "), path))
    return lines.withColumn("scenario", F.coalesce("scenario", unmatched_error)).drop(
        "owner"
    )


def text_reader(spark: SparkSession) -> DataFrameReader:
    """Return a reader for ``line_text``. Only a line feed ends a line; a carriage return is whitespace."""
    return spark.read.format("text").schema("line_text string").option("lineSep", "\n")


def read_lines(spark: SparkSession, sources: Sequence[MatrixSource]) -> DataFrame:
    """Read every line of ``sources`` as ``scenario``, ``side`` and ``line_text``."""
    return scan_matrices(spark, sources).select(*MATRIX_KEY, "line_text")


def write_lines(
    lines: DataFrame,
    root: str,
    expected_keys: Sequence[tuple[str, str]] = (),
    marker: str | None = None,
) -> None:
    """Publish each matrix's ``line_text`` to its folder in ``root``, replacing any existing folder.

    The (scenario, side) pairs in ``expected_keys`` get a folder even if they have no lines.
    """
    text_df = lines.select(
        *MATRIX_KEY, to_single_line(F.col("line_text")).alias("line_text")
    )
    expected_folders = [folder_name(*key) for key in expected_keys]
    publish_folders(
        text_df, MATRIX_KEY, folder_name, root, "text", expected_folders, marker
    )


def encode_line_provenance(lines: DataFrame) -> DataFrame:
    """Prefix each ``line_text`` with ``file_name<TAB>line_no<TAB>``, URL-encoding the file name.

    This preserves each line's origin when lines are reordered or written to other files.
    """
    return lines.withColumn(
        "line_text",
        F.concat_ws("\t", F.url_encode("file_name"), "line_no", "line_text"),
    )


def decode_line_provenance(lines: DataFrame) -> DataFrame:
    """Restore the columns encoded by ``encode_line_provenance``."""
    name, line_no, text = (F.get(F.split("line_text", "\t", 3), i) for i in range(3))
    return lines.withColumns(
        {
            "file_name": F.url_decode(name),
            "line_no": line_no.cast("long"),
            "line_text": text,
        }
    )
