"""Shuffle traffic and run time scaling reports for past launches."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matweave.functions.numeric import is_finite
from matweave.functions.text import UNSIGNED_DECIMAL_PATTERN, is_full_match
from matweave.history.records import baseline_metric
from matweave.plans.skew import lookup_join

# Each unit is 1024 times the previous one.
_UNITS = ["B", "KB", "MB", "GB", "TB"]
_SIZE_PATTERN = rf" *+({UNSIGNED_DECIMAL_PATTERN}) *+((?i:{'|'.join(_UNITS)})) *+"
_SHUFFLE_NOTE_PATTERN = f"{_SIZE_PATTERN}/{_SIZE_PATTERN}"
# Minimum range of x values required to fit a slope.
_MIN_SPAN = 1e-9


def duration_micros() -> Column:
    """Return the duration in microseconds by subtraction, as ``timestampdiff`` uses the session time zone."""
    return F.expr("bigint(CAST(ended_at - started_at AS decimal(18, 6)) * 1000000)")


def filter_successful_launches(launches: DataFrame) -> DataFrame:
    """Keep launches with exit code 0 and a positive duration, and add ``duration_sec``."""
    successful = launches.filter("exit_code = 0 AND ended_at > started_at")
    return successful.withColumn("duration_sec", duration_micros() / 1e6)


def join_catalog(launches: DataFrame, catalog: DataFrame) -> DataFrame:
    """Join launches to the catalog on ``scenario``, dropping unmatched launches."""
    return lookup_join(launches, catalog, ["scenario"], ["launch_id"])


def with_shuffle_bytes(launches: DataFrame) -> DataFrame:
    """Parse ``shuffle_text`` (e.g. ``1.5GB / 900 kb``) into ``read_bytes`` and ``write_bytes``.

    Launches with missing or malformed text are dropped.
    """
    shuffle_text = F.col("shuffle_text")

    def parse_bytes(group: int) -> Column:
        amount, unit = (
            F.regexp_extract(shuffle_text, _SHUFFLE_NOTE_PATTERN, idx)
            for idx in (group, group + 1)
        )
        exponent = F.array_position(F.lit(_UNITS), F.upper(unit)) - 1
        return amount.try_cast("double") * F.pow(1024, exponent)

    valid_launches = launches.filter(is_full_match(shuffle_text, _SHUFFLE_NOTE_PATTERN))
    return valid_launches.withColumns(
        {"read_bytes": parse_bytes(1), "write_bytes": parse_bytes(3)}
    )


def summarize_shuffle_traffic(launches: DataFrame) -> DataFrame:
    """Return mean shuffle bytes per scenario and method, with the write ratio relative to the baseline."""
    means = (
        with_shuffle_bytes(launches.filter("exit_code = 0 AND scenario IS NOT NULL"))
        .groupBy("scenario", "method_name")
        .agg(
            F.count("*").alias("n_launches"),
            F.avg("read_bytes").alias("mean_read_bytes"),
            F.avg("write_bytes").alias("mean_write_bytes"),
        )
    )
    baseline = baseline_metric("mean_write_bytes", "method_name")
    return means.withColumn("write_ratio", F.try_divide("mean_write_bytes", baseline))


def regress_time_on_shuffle(launches: DataFrame) -> DataFrame:
    """Regress log run time on log shuffle bytes read, returning ``correlation`` and ``slope`` per method."""
    points = with_shuffle_bytes(filter_successful_launches(launches)).filter(
        "read_bytes > 0"
    )
    both_vary = F.expr("min(x) < max(x) AND min(y) < max(y)")
    return (
        points.selectExpr("method_name", "ln(read_bytes) AS x", "ln(duration_sec) AS y")
        .groupBy("method_name")
        .agg(
            F.count("*").alias("n_launches"),
            F.when(
                both_vary, F.expr("covar_pop(y, x) / stddev_pop(x) / stddev_pop(y)")
            ).alias("correlation"),
            F.when(both_vary, F.regr_slope("y", "x")).alias("slope"),
        )
    )


def fit_scaling_laws(launches: DataFrame, catalog: DataFrame) -> DataFrame:
    """Fit a log-log regression of run time on nominal operation count for each series and method."""
    valid_scenarios = catalog.filter(
        "series IS NOT NULL AND n_rows > 0 AND n_cols > 0 AND density > 0"
    )
    workloads = valid_scenarios.filter(is_finite(F.col("density"))).selectExpr(
        "scenario", "series", "ln(n_rows) + 2 * ln(n_cols) + 2 * ln(density) AS x"
    )
    x_varies = F.max("x") - F.min("x") >= _MIN_SPAN
    return (
        join_catalog(filter_successful_launches(launches), workloads)
        .withColumn("y", F.log("duration_sec"))
        .groupBy("series", "method_name")
        .agg(
            F.count("*").alias("n_launches"),
            F.count_distinct("scenario").alias("n_scenarios"),
            F.when(x_varies, F.regr_slope("y", "x")).alias("exponent"),
            F.when(x_varies, F.regr_intercept("y", "x")).alias("intercept"),
        )
    )
