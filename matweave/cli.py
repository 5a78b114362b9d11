"""The command line: one subcommand for each job."""

import argparse
import csv
import sys
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from matweave.functions.blocks import DEFAULT_BLOCK_SIZE
from matweave.history.event_logs import read_event_logs, summarize_run_metrics
from matweave.history.logs import extract_run_times, read_log_files, write_time_records
from matweave.history.records import append_records
from matweave.jobs.banded import BandedProduct
from matweave.jobs.declared_sum import sum_product
from matweave.jobs.experiment import run_experiment
from matweave.jobs.ingest import CellStore
from matweave.jobs.inputs import generate_inputs
from matweave.jobs.products import publish_products
from matweave.jobs.runs import METHOD_NAMES, run_scenario, warm_up
from matweave.jobs.scenarios import Scenario
from matweave.jobs.sweep import (
    LARGE_SIZE,
    SWEEP_METHODS,
    plan_by_size,
    sweep,
    sweep_sums,
)
from matweave.operators.product import METHODS, multiply
from matweave.queries.catalog import all_queries
from matweave.session import build_session, stage
from matweave.sources.folders import find_matrices
from matweave.sources.generate import (
    DEFAULT_SEED,
    catalog_to_specs,
    random_matrix,
    build_standard_catalog,
)
from matweave.sources.numbering import read_numbered_lines
from matweave.sources.text import IF_EXISTS_MODES, Dialect, read_text, write_text


class _Parser(argparse.ArgumentParser):
    def error(self, message: str):
        """Launch scripts expect exit code 1 for wrong arguments, where argparse gives 2."""
        self.print_usage(sys.stderr)
        self.exit(1, f"{self.prog}: {message}\n")


def _write_report(rows: DataFrame, args) -> None:
    """Write all rows: as a Parquet table to ``--output``, or else as CSV to the console, part by part."""
    if args.output:
        rows.write.parquet(args.output)
    else:
        console = csv.writer(sys.stdout, lineterminator="\n")
        console.writerow(rows.columns)
        console.writerows(rows.toLocalIterator())


def _run(spark: SparkSession, args) -> None:
    """Multiply two text matrices, count the result's cells and append a run record."""
    if args.warm_up:
        warm_up(spark, [args.method])
    inputs = (args.scenario, args.a, args.b)
    size = (args.rows, args.cols)
    print(
        run_scenario(
            spark, *inputs, args.results_file, args.method, args.block_size, size
        ).line()
    )


def _sum(spark: SparkSession, args) -> None:
    """Print the sum of all cells of the product of two CSV matrices of a declared size."""
    print(sum_product(spark, Scenario("sum", args.a, args.b, args.rows, args.cols)))


def _multiply(spark: SparkSession, args) -> None:
    """Write the product of two text matrices as text."""
    dialect = Dialect.LENIENT if args.lenient else Dialect.STRICT
    left, right = (stage(read_text(spark, path, dialect)) for path in (args.a, args.b))
    product = multiply(left, right, args.method, block_size=args.block_size)
    write_text(product, args.output, args.existing)


def _store(spark: SparkSession, args) -> None:
    """Write the product of two Parquet cell tables in bands; run it again to resume."""
    table = BandedProduct(spark, args.table)
    table.write(
        spark.read.parquet(args.a),
        spark.read.parquet(args.b),
        args.waves,
        args.stop_after,
    )


def _generate(spark: SparkSession, args) -> None:
    """Write one random matrix as text."""
    cells = random_matrix(spark, args.rows, args.cols, args.density, args.seed)
    write_text(cells, args.output, args.existing)


def _load_catalog(spark: SparkSession, args) -> DataFrame:
    return (
        spark.read.parquet(args.catalog)
        if args.catalog
        else build_standard_catalog(spark)
    )


def _load_specs(spark: SparkSession, args) -> DataFrame:
    return (
        spark.read.parquet(args.specs)
        if args.specs
        else catalog_to_specs(_load_catalog(spark, args))
    )


def _inputs(spark: SparkSession, args) -> None:
    """Make the pairs of a catalog, or of a table of requests, and publish them as input folders."""
    _write_report(
        generate_inputs(_load_specs(spark, args), args.store, args.inputs, args.seed),
        args,
    )


def _experiment(spark: SparkSession, args) -> None:
    """Make the pairs of a catalog, or of a table of requests, multiply each and record its run."""
    _write_report(
        run_experiment(_load_specs(spark, args), args.folder, args.seed), args
    )


def _sweep(spark: SparkSession, args) -> None:
    """Run every scenario of a catalog with the methods that it can bear; run it again to resume."""
    if args.plan:
        plan = spark.read.parquet(args.plan)
    else:
        plan = plan_by_size(_load_catalog(spark, args), args.methods, args.large_size)
    if args.warm_up:
        warm_up(spark, args.methods)
    _write_report(sweep(plan, args.inputs, args.folder, args.block_size), args)


def _sums(spark: SparkSession, args) -> None:
    """Run the declarative sum for every scenario of a catalog; run it again to resume."""
    _write_report(
        sweep_sums(_load_catalog(spark, args), args.inputs, args.folder), args
    )


def _publish(spark: SparkSession, args) -> None:
    """Publish the product of every scenario as text; run it again to resume."""
    publish_products(spark, args.inputs, args.outputs, args.edition)


def _ingest(spark: SparkSession, args) -> None:
    """Load matrix folders into a cell table and a quarantine."""
    _write_report(
        CellStore(spark, args.store).ingest(find_matrices(spark, args.inputs)), args
    )


def _records(spark: SparkSession, args) -> None:
    """Append the new records of a folder of results files to a Parquet table."""
    append_records(read_numbered_lines(spark, args.results), args.table)


def _times(spark: SparkSession, args) -> None:
    """Turn a Parquet table of launches and their <launch_id>.log files into results files."""
    times = extract_run_times(
        spark.read.parquet(args.launches), read_log_files(spark, args.logs)
    )
    write_time_records(times, args.output)


def _traffic(spark: SparkSession, args) -> None:
    """Show the shuffle traffic and task time of every run in a folder of Spark event logs."""
    _write_report(
        summarize_run_metrics(read_event_logs(spark, args.event_logs)).orderBy(
            "scenario", "method"
        ),
        args,
    )


def _query(spark: SparkSession, args) -> None:
    """Run a ready-made query on a dataset folder, and show or store its result."""
    _write_report(all_queries()[args.name](spark, args.dataset), args)


def _build_parser() -> _Parser:
    parser = _Parser(prog="matweave", description="Matrix products on Spark.")
    commands = parser.add_subparsers(required=True)

    def command(action, *positionals: str) -> _Parser:
        name = action.__name__.lstrip("_")
        summary = action.__doc__
        subparser = commands.add_parser(name, help=summary, description=summary)
        subparser.set_defaults(action=action)
        for positional in positionals:
            subparser.add_argument(positional)
        return subparser

    def report(action, *positionals: str) -> _Parser:
        subparser = command(action, *positionals)
        subparser.add_argument(
            "--output", help="a Parquet table to write instead of printing the report"
        )
        return subparser

    run = command(_run, "scenario", "a", "b", "results_file")
    run.add_argument("method", help=", ".join(METHOD_NAMES))

    total = command(_sum, "a", "b")
    for subparser in (run, total):
        subparser.add_argument(
            "--rows", type=int, help="the declared rows of A, for the declarative sum"
        )
        subparser.add_argument(
            "--cols", type=int, help="its declared columns, and the size of B"
        )

    product = command(_multiply, "a", "b", "output")
    product.add_argument("--method", choices=METHODS, default="auto")
    product.add_argument("--block-size", type=int)
    product.add_argument("--lenient", action="store_true")

    store = command(_store, "a", "b", "table")
    store.add_argument("--waves", type=int, default=8)
    store.add_argument("--stop-after", type=int)

    generate = command(_generate)
    for name, kind in (
        ("rows", int),
        ("cols", int),
        ("density", float),
        ("output", str),
    ):
        generate.add_argument(name, type=kind)

    inputs = report(_inputs, "store", "inputs")
    experiment = report(_experiment, "folder")
    for subparser in (inputs, experiment):
        subparser.add_argument(
            "--specs", help="a Parquet table of requests, used instead of a catalog"
        )

    every = report(_sweep, "inputs", "folder")
    sums = report(_sums, "inputs", "folder")
    every.add_argument(
        "--methods", nargs="+", choices=METHOD_NAMES, default=SWEEP_METHODS
    )
    every.add_argument(
        "--large-size",
        type=int,
        default=LARGE_SIZE,
        help="from here, no naive or broadcast",
    )
    every.add_argument(
        "--plan",
        help="a Parquet table of scenario and method_arg, used instead of a catalog",
    )

    command(_publish, "inputs", "outputs", "edition")
    report(_ingest, "inputs", "store")
    command(_records, "results", "table")
    report(_traffic, "event_logs")
    command(_times, "launches", "logs", "output")

    query = report(_query)
    query.add_argument(
        "name", choices=all_queries(), metavar="name", help="one of %(choices)s"
    )
    query.add_argument("dataset")

    for subparser in (inputs, experiment, every, sums):
        subparser.add_argument(
            "--catalog", help="a Parquet table; the standard experiments by default"
        )
    for subparser in (run, every):
        subparser.add_argument("--block-size", type=int, default=DEFAULT_BLOCK_SIZE)
        subparser.add_argument(
            "--warm-up", action="store_true", help="keep start-up out of the first time"
        )
    for subparser in (generate, inputs, experiment):
        subparser.add_argument("--seed", type=int, default=DEFAULT_SEED)
    for subparser in (generate, product):
        subparser.add_argument("--existing", choices=IF_EXISTS_MODES, default="fail")
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    args = _build_parser().parse_args(argv)
    args.action(SparkSession.getActiveSession() or build_session("matweave"), args)
    return 0
