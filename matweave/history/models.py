"""Models that predict the run time and failure risk of a planned launch.

Both are linear models over log-transformed size and resource features, with per-method coefficients.
This lets them extrapolate to unseen sizes, and training takes only a few aggregations over the launches.
"""

from collections.abc import Callable

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from matweave.history.launches import filter_successful_launches, join_catalog
from matweave.history.records import PRODUCT_METHODS, TIME_COLUMNS
from matweave.plans.skew import balanced_join
from matweave.session import stage
from matweave.solvers.iteration import ConvergenceError

Scorer = Callable[[DataFrame], DataFrame]

# Values imputed when a setting or size is missing, non-positive or non-finite.
_FEATURE_DEFAULTS = {
    "n_rows": 2000,
    "n_cols": 2000,
    "density": 0.01,
    "cores": 12,
    "memory_mb": 4096,
    "block_size": 1000,
}
# Log-scale features. Overhead dominates small runs and compute dominates large ones, so the fit is
# piecewise linear and resources interact with ``load``. The optimal block size depends on the matrix size.
_FEATURE_EXPRS = [
    "1D",
    "work",
    *(f"greatest(work - {knot}, 0)" for knot in (14, 17, 20, 23)),
    "area",
    "greatest(least(work, area) - 14, 0)",
    *("more_cores", "more_cores * load", "more_memory"),
    *(
        "larger_blocks",
        "larger_blocks * larger_blocks * load",
        "larger_blocks * size * load",
    ),
]
# Clamp the predicted log time so that the predicted time stays positive and finite.
_LOG_SECONDS_LIMIT = 50.0
# Round scores because further digits depend on the order in which training tasks finish.
_DECIMALS = 6
_CONFIG_COLUMNS = ["method_name", "cores", "memory_mb", "block_size"]


def _with_features(launches: DataFrame) -> DataFrame:
    ln = {
        name: f"ln(if({name} > 0 AND {name} < double('inf'), {name}, {default}))"
        for name, default in _FEATURE_DEFAULTS.items()
    }
    method_terms = (
        f"if(method_name = '{method}', terms, array_repeat(0D, {len(_FEATURE_EXPRS)}))"
        for method in TIME_COLUMNS
    )
    featurized = launches.selectExpr(
        "*",
        f"{ln['n_rows']} + {ln['n_cols']} AS area",
        f"{ln['n_rows']} + 2 * {ln['n_cols']} + 2 * {ln['density']} AS work",
        "least(greatest((work - 14) / 6, 0), 1) AS load",
        f"least(greatest({ln['n_cols']} - 8.5, -3), 3) AS size",
        f"{ln['cores']} - ln({_FEATURE_DEFAULTS['cores']}) AS more_cores",
        f"{ln['memory_mb']} - ln({_FEATURE_DEFAULTS['memory_mb']}) AS more_memory",
        f"{ln['block_size']} - ln({_FEATURE_DEFAULTS['block_size']}) AS larger_blocks",
    ).withColumn("terms", F.expr(f"array({', '.join(_FEATURE_EXPRS)})"))
    # The first set of terms is shared across methods, so a method without history uses the pooled fit.
    features = array_to_vector(F.expr(f"concat(terms, {', '.join(method_terms)})"))
    return featurized.select(*launches.columns, features.alias("features"))


def fit_run_time(launches: DataFrame) -> Scorer:
    """Train on successful launches with scenario sizes and return a scorer that adds ``predicted_sec``."""
    train_df = filter_successful_launches(launches).withColumn(
        "label", F.log("duration_sec")
    )
    if train_df.isEmpty():
        return lambda df: df.withColumn("predicted_sec", F.lit(1.0))
    model = LinearRegression(solver="normal", regParam=0.003).fit(
        _with_features(train_df)
    )
    clamped = F.greatest(
        F.least("prediction", F.lit(_LOG_SECONDS_LIMIT)), F.lit(-_LOG_SECONDS_LIMIT)
    )

    def score(df: DataFrame) -> DataFrame:
        scored = model.transform(_with_features(df))
        return scored.select(
            *df.columns, F.exp(F.round(clamped, _DECIMALS)).alias("predicted_sec")
        )

    return score


def with_outcome(launches: DataFrame) -> DataFrame:
    """Keep launches with a known exit code and add a ``failed`` flag."""
    return launches.filter("exit_code IS NOT NULL").withColumn(
        "failed", F.col("exit_code") != 0
    )


def fit_failure_risk(launches: DataFrame, max_iterations: int = 1000) -> Scorer:
    """Train on launches with scenario sizes and return a scorer that adds failure probability as ``risk``."""
    train_df = with_outcome(launches).withColumn(
        "label", F.col("failed").cast("double")
    )
    n, n_failed = train_df.agg(F.count("*"), F.count_if("failed")).first()
    if n_failed in (0, n):
        return lambda df: df.withColumn("risk", F.lit((n_failed + 1) / (n + 2)))
    model = LogisticRegression(regParam=0.002, maxIter=max_iterations, tol=1e-4).fit(
        _with_features(train_df)
    )
    if model.summary.totalIterations >= max_iterations:
        raise ConvergenceError(
            f"the loss still falls after {max_iterations} iterations"
        )

    def score(df: DataFrame) -> DataFrame:
        scored = model.transform(_with_features(df))
        risk = F.round(vector_to_array("probability")[1], _DECIMALS)
        return scored.select(*df.columns, risk.alias("risk"))

    return score


def recommend_configs(
    launches: DataFrame, catalog: DataFrame, max_risk: float = 0.1
) -> DataFrame:
    """Recommend the configuration with the lowest predicted run time for every catalog scenario.

    Candidates are all configurations that have successfully computed a product. The declarative method
    is excluded because it computes only the sum. The fastest candidate within ``max_risk`` is selected,
    or the lowest-risk one if none ``is_safe``. ``n_past_launches`` is 0 for scenarios without history.
    """
    history = stage(join_catalog(launches, catalog))
    successful_configs = stage(
        filter_successful_launches(history)
        .filter("cores > 0 AND memory_mb > 0")
        .select(*_CONFIG_COLUMNS)
        .distinct()
    )
    scenario_methods = catalog.withColumn(
        "method_name", F.explode(F.lit(PRODUCT_METHODS))
    )
    configs = successful_configs.withColumn("setup", F.xxhash64(*_CONFIG_COLUMNS))
    candidates = balanced_join(
        scenario_methods, configs, ["method_name"], "scenario", "setup"
    )
    scored = fit_failure_risk(history)(fit_run_time(history)(candidates))

    is_safe = F.col("risk") <= max_risk
    rank_window = Window.partitionBy("scenario").orderBy(
        F.greatest("risk", F.lit(max_risk)), "predicted_sec", *_CONFIG_COLUMNS
    )
    best_configs = scored.withColumn("place", F.row_number().over(rank_window)).filter(
        "place = 1"
    )
    launch_counts = history.groupBy("scenario").agg(
        F.count("*").alias("n_past_launches")
    )
    return (
        best_configs.join(launch_counts, "scenario", "left")
        .fillna(0, ["n_past_launches"])
        .select(
            "scenario",
            *_CONFIG_COLUMNS,
            "predicted_sec",
            "risk",
            is_safe.alias("is_safe"),
            "n_past_launches",
        )
    )
