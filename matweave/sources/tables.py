"""A dataset is a folder with one Parquet file or folder, ``<name>.parquet``, for each table."""

from pyspark.sql import DataFrame, SparkSession

from matweave.operators.cells import CELL_SCHEMA

# The columns that the library reads from each table.
SCHEMAS = {
    "cells_a": CELL_SCHEMA,
    "cells_b": CELL_SCHEMA,
    "tall_cells": CELL_SCHEMA,
    "small_cells": CELL_SCHEMA,
    "vector_cells": "row_idx bigint, val double",
    "matrix_lines": (
        "scenario string, side string, file_name string, line_no bigint, line_text string"
    ),
    "scenarios": "scenario string, series string, n_rows bigint, n_cols bigint, density double",
    "matrix_specs": (
        "spec_name string, a_rows bigint, a_cols bigint, b_rows bigint, b_cols bigint, "
        "a_density double, b_density double"
    ),
    "cell_changes": (
        "change_id bigint, side string, row_idx bigint, col_idx bigint, change_kind string, "
        "val double, changed_at timestamp_ntz, received_at timestamp_ntz"
    ),
    "launches": (
        "launch_id bigint, scenario string, method_name string, started_at timestamp_ntz, "
        "ended_at timestamp_ntz, exit_code int, cores int, memory_mb int, block_size int, "
        "shuffle_text string"
    ),
    "run_lines": "file_name string, line_no bigint, line_text string, written_at timestamp_ntz",
    "log_lines": "launch_id bigint, line_no bigint, line_text string",
    "event_lines": "launch_id bigint, line_no bigint, line_text string",
    "lineitem": "l_suppkey bigint, l_partkey bigint, l_quantity double",
    "embeddings": "vec_id bigint, embedding array<float>",
}


def table_path(dataset: str, name: str) -> str:
    return f"{dataset.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, dataset: str, name: str) -> DataFrame:
    """Read a table with its declared schema to avoid a schema inference job."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(dataset, name))
