"""Reports and models from the results files, launches and logs of past runs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matweave.history import launches, logs, models, records
from matweave.queries import sql
from matweave.session import scratch_path, stage
from matweave.sources.tables import read_table

# Models are trained on launches before this timestamp and score the rest.
_TRAINING_CUTOFF = "TIMESTAMP_NTZ '2025-10-01 00:00:00'"

_DURATION_SECONDS = "date_diff('microsecond', started_at, ended_at) / 1e6"
_SIZE_PATTERN = f" *{sql.UNSIGNED_PATTERN} *[kKmMgGtT]?[bB] *"


def _parse_bytes_sql(part: int) -> str:
    size_expr = f"upper(replace(split_part(shuffle_text, '/', {part}), ' ', ''))"
    return f"rtrim({size_expr}, 'KMGTB')::DOUBLE * pow(1024, strpos('KMGT', {size_expr}[-2]))"


_LAUNCHES_WITH_SHUFFLE_BYTES = f"""(
    SELECT *, {_parse_bytes_sql(1)} AS read_bytes, {_parse_bytes_sql(2)} AS write_bytes FROM launches
    WHERE exit_code = 0 AND regexp_full_match(shuffle_text, '{_SIZE_PATTERN}/{_SIZE_PATTERN}'))"""


def _read_run_records(spark: SparkSession, sf_dir: str) -> DataFrame:
    return records.parse_records(read_table(spark, sf_dir, "run_lines"))


def run_records_append(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the record table after two overlapping loads: lines before the last day, then all lines."""
    lines = read_table(spark, sf_dir, "run_lines")
    table_path = scratch_path(spark, "records")
    written_date = F.to_date("written_at")
    records.append_records(
        lines.filter(written_date < lines.agg(F.max(written_date)).scalar()), table_path
    )
    return records.append_records(lines, table_path)


RUN_RECORDS_APPEND_SQL = f"""
    SELECT * EXCLUDE (written_at), time_sec < 0 AS failed FROM {sql.RUN_RECORDS}"""


def run_time_pivot(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pivot each scenario's best run times by method and identify the fastest method."""
    return records.pivot_best_times(_read_run_records(spark, sf_dir))


RUN_TIME_PIVOT_SQL = f"""
    SELECT scenario,
           min(t) FILTER (method = 'naive') AS naive_sec,
           min(t) FILTER (method = 'broadcast_csr') AS broadcast_sec,
           min(t) FILTER (method = 'block_sparse') AS block_sec,
           min(t) FILTER (method = 'block_best_v6') AS lenient_block_sec,
           min(t) FILTER (method = 'declarative') AS declarative_sec,
           first(method ORDER BY t, method) FILTER (t IS NOT NULL AND method IN (
               'naive', 'broadcast_csr', 'block_sparse', 'block_best_v6', 'declarative')) AS fastest
    FROM (SELECT *, if(time_sec > 0, time_sec, NULL) AS t FROM {sql.RUN_RECORDS}) GROUP BY ALL"""


def run_speedups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report each method's median time per scenario and its speedup over the naive method."""
    return records.compute_speedups(_read_run_records(spark, sf_dir))


RUN_SPEEDUPS_SQL = f"""
    WITH times AS (
        SELECT scenario, method, count(*) AS n_runs, min(time_sec) AS best_sec,
               median(time_sec) AS median_sec
        FROM {sql.RUN_RECORDS} WHERE time_sec > 0 GROUP BY ALL)
    SELECT t.*, n.best_sec / t.best_sec AS speedup
    FROM times t LEFT JOIN times n ON t.scenario = n.scenario AND n.method = 'naive'"""


def nnz_agreement(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Check whether the methods reported the same number of result cells for each scenario."""
    return records.compare_nnz_counts(_read_run_records(spark, sf_dir))


NNZ_AGREEMENT_SQL = f"""
    WITH counted AS (
        SELECT *, count(*) OVER (PARTITION BY scenario, nnz) AS votes FROM {sql.RUN_RECORDS}
        WHERE time_sec > 0 AND nnz IS NOT NULL
          AND method IN ('naive', 'broadcast_csr', 'block_sparse', 'block_best_v6'))
    SELECT scenario, count(*) AS n_records, count(DISTINCT method) AS n_methods,
           min(nnz) AS min_nnz, max(nnz) AS max_nnz,
           first(nnz ORDER BY votes DESC, nnz) AS usual_nnz, count(*) - max(votes) AS n_deviating
    FROM counted GROUP BY ALL"""


def shuffle_volumes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Parse manually recorded shuffle sizes into bytes and compare each method with the naive baseline."""
    return launches.summarize_shuffle_traffic(read_table(spark, sf_dir, "launches"))


SHUFFLE_VOLUMES_SQL = f"""
    WITH means AS (
        SELECT scenario, method_name, count(*) AS n_launches, avg(read_bytes) AS mean_read_bytes,
               avg(write_bytes) AS mean_write_bytes
        FROM {_LAUNCHES_WITH_SHUFFLE_BYTES} WHERE scenario IS NOT NULL GROUP BY ALL)
    SELECT m.*, m.mean_write_bytes / nullif(n.mean_write_bytes, 0) AS write_ratio
    FROM means m LEFT JOIN means n ON m.scenario = n.scenario AND n.method_name = 'naive'"""


def time_shuffle_correlation(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the log-log correlation between run time and shuffle volume for each method."""
    return launches.regress_time_on_shuffle(read_table(spark, sf_dir, "launches"))


TIME_SHUFFLE_CORRELATION_SQL = f"""
    SELECT method_name, count(*) AS n_launches,
           if(min(x) < max(x) AND min(y) < max(y), corr(y, x), NULL) AS correlation,
           if(min(x) < max(x) AND min(y) < max(y), regr_slope(y, x), NULL) AS slope
    FROM (SELECT method_name, ln(read_bytes) AS x, ln({_DURATION_SECONDS}) AS y FROM {_LAUNCHES_WITH_SHUFFLE_BYTES}
          WHERE ended_at > started_at AND read_bytes > 0)
    GROUP BY ALL"""


def scaling_exponents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fit a power law of run time against a product's expected term count, per series and method."""
    catalog = read_table(spark, sf_dir, "scenarios")
    return launches.fit_scaling_laws(read_table(spark, sf_dir, "launches"), catalog)


SCALING_EXPONENTS_SQL = f"""
    SELECT series, method_name, count(*) AS n_launches, count(DISTINCT scenario) AS n_scenarios,
           if(max(x) - min(x) >= 1e-9, regr_slope(y, x), NULL) AS exponent,
           if(max(x) - min(x) >= 1e-9, regr_intercept(y, x), NULL) AS intercept
    FROM (SELECT *, ln(n_rows * pow(n_cols * density, 2)) AS x, ln({_DURATION_SECONDS}) AS y
          FROM launches JOIN scenarios USING (scenario)
          WHERE exit_code = 0 AND ended_at > started_at AND series IS NOT NULL
            AND n_rows > 0 AND n_cols > 0 AND density > 0 AND isfinite(density))
    GROUP BY ALL"""


def log_times_to_records(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Convert the text logs of declarative launches to results files and return their run times."""
    output_dir = scratch_path(spark, "logs")
    logs.write_log_bundle(
        read_table(spark, sf_dir, "log_lines"), f"{output_dir}/bundle"
    )
    log_lines = logs.read_log_bundle(spark, f"{output_dir}/bundle")
    run_times = stage(
        logs.extract_run_times(read_table(spark, sf_dir, "launches"), log_lines)
    )
    logs.write_time_records(run_times, f"{output_dir}/results")
    return run_times


LOG_TIMES_TO_RECORDS_SQL = f"""
    WITH words AS (
        SELECT launch_id, line_no,
               replace(regexp_split_to_array(trim(line_text, {sql.WHITESPACE}), '[[:space:]]+')[4],
                       'sec', '') AS word
        FROM log_lines WHERE contains(line_text, 'Total execution time')),
    logged AS (
        SELECT launch_id, arg_max(word, line_no)::DOUBLE AS seconds FROM words
        WHERE regexp_full_match(word, '{sql.UNSIGNED_PATTERN}') GROUP BY ALL)
    SELECT launch_id, scenario,
           coalesce(seconds, if(ended_at >= started_at,
               date_diff('microsecond', started_at, ended_at) // 100 / 1e4, NULL)) AS time_sec,
           CASE WHEN seconds IS NOT NULL THEN 'log'
                WHEN time_sec IS NOT NULL THEN 'clock' END AS time_source
    FROM launches LEFT JOIN logged USING (launch_id) WHERE method_name = 'declarative'"""


def failure_causes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Classify each failed launch from its log as out of memory, timeout or other."""
    log_lines = read_table(spark, sf_dir, "log_lines")
    return logs.diagnose_failures(read_table(spark, sf_dir, "launches"), log_lines)


FAILURE_CAUSES_SQL = """
    WITH evidence AS (
        SELECT launch_id, true AS has_log,
               min(line_no) FILTER (line_text ILIKE '%memoryerror%') AS memory_line,
               min(line_no) FILTER (line_text ILIKE '%timeout%' OR line_text ILIKE '%timed out%')
                   AS timeout_line
        FROM log_lines GROUP BY ALL)
    SELECT launch_id, scenario, method_name,
           CASE WHEN memory_line IS NOT NULL THEN 'memory'
                WHEN timeout_line IS NOT NULL THEN 'timeout'
                WHEN has_log THEN 'other' ELSE 'no_log' END AS cause,
           coalesce(memory_line, timeout_line) AS evidence_line
    FROM launches LEFT JOIN evidence USING (launch_id) WHERE exit_code <> 0"""


def _split_launches_by_time(
    spark: SparkSession, sf_dir: str
) -> tuple[DataFrame, DataFrame]:
    catalog = read_table(spark, sf_dir, "scenarios")
    enriched_df = launches.join_catalog(read_table(spark, sf_dir, "launches"), catalog)
    is_before_cutoff = F.expr(f"started_at < {_TRAINING_CUTOFF}")
    return enriched_df.filter(is_before_cutoff), enriched_df.filter(~is_before_cutoff)


def runtime_model(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train on launches before the cutoff and predict the run times of later successful launches."""
    train_df, test_df = _split_launches_by_time(spark, sf_dir)
    predictions = models.fit_run_time(train_df)(
        launches.filter_successful_launches(test_df)
    )
    return predictions.selectExpr(
        "launch_id", "duration_sec AS actual_sec", "predicted_sec"
    )


def failure_model(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train on launches before the cutoff and score the failure risk of later launches."""
    train_df, test_df = _split_launches_by_time(spark, sf_dir)
    predictions = models.fit_failure_risk(train_df)(models.with_outcome(test_df))
    return predictions.select("launch_id", "failed", "risk")


def method_recommender(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Recommend the method and cluster configuration expected to run each scenario fastest without failing."""
    catalog = read_table(spark, sf_dir, "scenarios")
    return models.recommend_configs(read_table(spark, sf_dir, "launches"), catalog)
