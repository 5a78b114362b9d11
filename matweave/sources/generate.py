"""Reproducible random matrices with standard normal values.

Each cell is determined by the seed, its matrix and its ordinal. As a result, cells are never shuffled,
the work is partitioned evenly for any shape, and every cluster produces the same matrices.
"""

from collections.abc import Callable, Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from matweave.functions.draws import choice, normal, uniform
from matweave.functions.numeric import is_finite, integer_divide
from matweave.operators.cells import CELL_COLUMNS
from matweave.plans.load import choose_task_count
from matweave.session import create_local_df
from matweave.sources.tables import SCHEMAS

DEFAULT_SEED = 42
# Minimum densities for the dense regime (all cells) and the Bernoulli regime (per-cell sampling).
DENSE_MIN_DENSITY = 0.999999
BERNOULLI_MIN_DENSITY = 0.3

REQUEST_KEY = ["spec_name", "side"]

# Size and density of the square matrices used in the standard experiments.
_STANDARD_SCENARIOS = {
    **{f"Dense_{size}": (size, 1.0) for size in (500, 1000, 2000)},
    **{f"Scale_0.01_{size}": (size, 0.01) for size in (5000, 10_000, 20_000, 50_000)},
    **{f"Sparsity_{density}_5000": (5000, density) for density in (0.001, 0.05, 0.1)},
}

_CHUNK_SIZE = 2**14
_SCRAMBLE_PASSES = 3
_MAX_LONG = 2**63 - 1


def build_matrix_requests(specs: DataFrame) -> DataFrame:
    """Unpivot each pair in ``specs`` into one row per side, with its dimensions, ``density`` and ``regime``.

    The regime is null on both sides of an invalid spec: one with a null, a dimension below 1, a
    negative or non-finite density, or mismatched inner dimensions.
    """
    is_valid = F.col("a_cols") == F.col("b_rows")
    for prefix in "ab":
        side_density = F.col(f"{prefix}_density")
        is_valid &= (
            F.expr(f"{prefix}_rows > 0 AND {prefix}_cols > 0")
            & is_finite(side_density)
            & (side_density >= 0)
        )
    requests = specs.select(
        "spec_name",
        is_valid.alias("valid"),
        F.expr(
            "stack(2, 'A', a_rows, a_cols, a_density, 'B', b_rows, b_cols, b_density) "
            "AS (side, n_rows, n_cols, density)"
        ),
    )
    density = F.col("density")
    regime = (
        F.when(density >= DENSE_MIN_DENSITY, "dense")
        .when(density >= BERNOULLI_MIN_DENSITY, "bernoulli")
        .otherwise("exact")
    )
    return requests.withColumn("regime", F.when(F.col("valid"), regime)).drop("valid")


def build_standard_catalog(spark: SparkSession) -> DataFrame:
    """Return the standard experiments with the schema of the ``scenarios`` table."""
    rows = [
        (name, name.split("_")[0], size, size, density)
        for name, (size, density) in _STANDARD_SCENARIOS.items()
    ]
    return create_local_df(spark, rows, SCHEMAS["scenarios"])


def catalog_to_specs(catalog: DataFrame) -> DataFrame:
    """Convert each catalog scenario to a spec where A is ``n_rows`` x ``n_cols`` and B is square."""
    specs = catalog.select(
        "scenario", "n_rows", "n_cols", "n_cols", "n_cols", "density", "density"
    )
    return specs.toDF(
        "spec_name", "a_rows", "a_cols", "b_rows", "b_cols", "a_density", "b_density"
    )


def expected_cell_count() -> Column:
    """Return a request's cell count: the expected value in the ``bernoulli`` regime, otherwise exact."""
    density = F.when(F.col("regime") == "dense", 1.0).otherwise(F.col("density"))
    return (F.col("n_rows").cast("double") * F.col("n_cols") * density).try_cast("long")


def _explode_ordinals(requests: DataFrame, count: Column) -> DataFrame:
    """Explode each request into ``count`` rows, with ``ordinal`` from 0 to ``n - 1``.

    Only chunk offsets are shuffled. They are range-partitioned so that each task covers few matrices.
    """
    nonempty_requests = requests.withColumn("n", count).filter("n > 0")
    total_rows = nonempty_requests.agg(F.sum(F.col("n").cast("double"))).first()[0] or 0

    def explode_range(first: Column, span: Column | int, step: int) -> Column:
        last = first + F.least(F.col("n") - first, F.lit(span)) - 1
        return F.explode(F.sequence(first, last, F.lit(step)))

    return (
        nonempty_requests.withColumn(
            "ordinal", explode_range(F.lit(0), F.col("n"), _CHUNK_SIZE**2)
        )
        .withColumn(
            "ordinal", explode_range(F.col("ordinal"), _CHUNK_SIZE**2, _CHUNK_SIZE)
        )
        .repartitionByRange(
            choose_task_count(nonempty_requests.sparkSession, total_rows),
            "key",
            "ordinal",
        )
        .withColumn("ordinal", explode_range(F.col("ordinal"), _CHUNK_SIZE, 1))
    )


def _at(df: DataFrame, linear_index: Column) -> DataFrame:
    n_cols = F.col("n_cols")
    return df.withColumns(
        {
            "row_idx": integer_divide(linear_index, n_cols),
            "col_idx": linear_index % n_cols,
        }
    )


def _generate_dense(requests: DataFrame) -> DataFrame:
    return _at(
        _explode_ordinals(requests, F.col("n_rows") * F.col("n_cols")), F.col("ordinal")
    )


def _generate_bernoulli(requests: DataFrame) -> DataFrame:
    return _generate_dense(requests).filter(
        uniform("key", F.lit("keep"), "ordinal") < F.col("density")
    )


def _generate_exact(requests: DataFrame) -> DataFrame:
    """Generate an exact number of distinct cells without resampling or deduplication.

    Uses stratified sampling: the matrix positions are split into contiguous strata and one cell is drawn
    from each. A Feistel network over (row, column), which is a bijection, then removes the regular spacing.
    """
    count = (F.col("n_rows").cast("double") * F.col("n_cols") * F.col("density")).cast(
        "long"
    )
    n_positions = F.coalesce(F.try_multiply("n_rows", "n_cols"), F.lit(_MAX_LONG))
    n, ordinal = F.col("n"), F.col("ordinal")

    def stratum_start(index: Column) -> Column:
        remainder = n_positions % n
        return index * integer_divide(n_positions, n) + F.least(
            F.floor(index * (remainder / n)), remainder
        )

    start = stratum_start(ordinal)
    linear_index = start + choice(
        stratum_start(ordinal + 1) - start, "key", F.lit("place"), ordinal
    )
    cells = _at(_explode_ordinals(requests, count), linear_index)
    for pass_idx in range(_SCRAMBLE_PASSES):
        for shifted_col, size_col, fixed_col in (
            ("row_idx", "n_rows", "col_idx"),
            ("col_idx", "n_cols", "row_idx"),
        ):
            shift = choice(
                F.col(size_col), "key", F.lit(f"{shifted_col} {pass_idx}"), fixed_col
            )
            cells = cells.withColumn(
                shifted_col, F.pmod(F.col(shifted_col) - shift, size_col)
            )
    # Block predicate pushdown through the Feistel rounds, each of which would double the predicate's size.
    return cells.selectExpr(
        *REQUEST_KEY, "key", "stack(1, row_idx, col_idx) AS (row_idx, col_idx)"
    )


_REGIME_GENERATORS: dict[str, Callable[[DataFrame], DataFrame]] = {
    "dense": _generate_dense,
    "bernoulli": _generate_bernoulli,
    "exact": _generate_exact,
}


def generate_cells(
    requests: DataFrame,
    seed: int = DEFAULT_SEED,
    regimes: Iterable[str] = tuple(_REGIME_GENERATORS),
) -> DataFrame:
    """Generate cells, with ``spec_name`` and ``side``, for the ``build_matrix_requests`` rows in ``regimes``.

    ``dense`` generates every cell, ``bernoulli`` keeps each with probability ``density``, and
    ``exact`` generates rows * cols * density cells, rounded down.
    """
    keyed_requests = requests.withColumn(
        "key", F.xxhash64(F.lit(seed).cast("long"), *REQUEST_KEY)
    )
    value = normal("key", "row_idx", "col_idx").alias("val")
    regime_dfs = [
        _REGIME_GENERATORS[regime](
            keyed_requests.filter(F.col("regime") == regime)
        ).select(*REQUEST_KEY, "row_idx", "col_idx", value)
        for regime in regimes
    ]
    return reduce(DataFrame.unionByName, regime_dfs)


def random_pair(
    spark: SparkSession,
    left: tuple[int, int, float],
    right: tuple[int, int, float],
    seed: int = DEFAULT_SEED,
) -> tuple[DataFrame, DataFrame]:
    """Generate two independent matrices from (rows, cols, density) tuples with matching inner dimensions."""
    spec = ("", *left[:2], *right[:2], left[2], right[2])
    requests = build_matrix_requests(
        create_local_df(spark, [spec], SCHEMAS["matrix_specs"])
    )
    regimes = dict(requests.select("side", "regime").collect())
    if None in regimes.values():
        raise ValueError(
            f"cannot generate a pair of (rows, cols, density) {left} and {right}"
        )
    left_cells, right_cells = (
        generate_cells(requests.filter(F.col("side") == side), seed, [regimes[side]])
        for side in "AB"
    )
    return left_cells.select(*CELL_COLUMNS), right_cells.select(*CELL_COLUMNS)


def random_matrix(
    spark: SparkSession,
    n_rows: int,
    n_cols: int,
    density: float,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Generate a random matrix with the given dimensions and density."""
    return random_pair(spark, (n_rows, n_cols, density), (n_cols, 1, 0.0), seed)[0]
