"""Generate random matrices for scenarios and publish them to the input directory that runs read."""

import hashlib
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matweave.session import create_local_df, stage
from matweave.sources.files import HadoopFileSystem
from matweave.sources.folders import MatrixSource, folder_name, read_lines, write_lines
from matweave.sources.generate import (
    DEFAULT_SEED,
    REQUEST_KEY,
    generate_cells,
    build_matrix_requests,
)
from matweave.sources.publish import SUCCESS_MARKER
from matweave.sources.text import format_cell_line


def _build_matrix_source(root: str, name: str, side: str) -> MatrixSource:
    return MatrixSource(name, side, f"{root}/{folder_name(name, side)}")


def generate_matrices(
    specs: DataFrame, store_dir: str, seed: int = DEFAULT_SEED
) -> list[MatrixSource]:
    """Write both matrices of each valid request as text, skipping complete ones, and return sorted sources."""
    spark = specs.sparkSession
    requests = build_matrix_requests(specs)
    # Collects only one row per matrix directory.
    valid_requests = (
        requests.filter("regime IS NOT NULL").select(*REQUEST_KEY, "regime").collect()
    )
    regimes = {(name, side): regime for name, side, regime in valid_requests}
    sources = [_build_matrix_source(store_dir, *key) for key in sorted(regimes)]
    fs = HadoopFileSystem(spark)
    if missing_keys := [
        source[:2]
        for source in sources
        if not fs.exists(f"{source.path}/{SUCCESS_MARKER}")
    ]:
        pending = requests.join(
            create_local_df(spark, missing_keys, "spec_name string, side string"),
            REQUEST_KEY,
        )
        cells = generate_cells(
            pending, seed, sorted({regimes[key] for key in missing_keys})
        )
        lines = cells.select(
            F.col("spec_name").alias("scenario"), "side", format_cell_line()
        )
        write_lines(lines, store_dir, missing_keys, SUCCESS_MARKER)
    return sources


def _publish_matrices(
    spark: SparkSession, sources: Sequence[MatrixSource], input_dir: str
) -> list[MatrixSource]:
    """Copy matrices to ``input_dir``, marking each copy as current until either directory changes."""
    fs = HadoopFileSystem(spark)
    targets = {
        source: _build_matrix_source(input_dir, *source[:2]) for source in sources
    }

    def get_marker_path(source: MatrixSource) -> str:
        paths = source.path, targets[source].path
        file_names = [
            name
            for path in paths
            for name in fs.names(path)
            if not name.startswith("_")
        ]
        digest = hashlib.sha256(
            repr([file_names, *map(fs.size, paths)]).encode()
        ).hexdigest()
        return f"{targets[source].path}/_COPY_{digest[:16]}"

    if pending := [
        src
        for src in sources
        if not (fs.exists(targets[src].path) and fs.exists(get_marker_path(src)))
    ]:
        write_lines(
            read_lines(spark, pending), input_dir, [source[:2] for source in pending]
        )
    for source in pending:
        fs.append_text(get_marker_path(source), "")
    return list(targets.values())


def generate_inputs(
    specs: DataFrame, store_dir: str, input_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Generate both matrices of each valid request in ``specs`` as text and publish them.

    Matrices are generated in ``store_dir`` and copied to ``input_dir`` as ``A_<name>`` and
    ``B_<name>``, overwriting anything that is not an up-to-date copy. A directory becomes visible in
    either location only once complete, so rerunning an interrupted job does only the remaining work.

    Returns the ``status`` and ``regime`` of each side, and the ``n_lines`` read back.
    """
    spark = specs.sparkSession
    published = read_lines(
        spark,
        _publish_matrices(spark, generate_matrices(specs, store_dir, seed), input_dir),
    )
    line_counts = published.groupBy(
        F.col("scenario").alias("spec_name"), "side"
    ).count()
    return (
        build_matrix_requests(specs)
        .join(stage(line_counts), REQUEST_KEY, "left")
        .selectExpr(
            *REQUEST_KEY,
            "if(regime IS NULL, 'rejected', 'published') AS status",
            "regime",
            "if(regime IS NULL, NULL, nvl(count, 0)) AS n_lines",
        )
    )
