"""Publish the product of every scenario as text that another run can read."""

from itertools import batched

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matweave.jobs.scenarios import SCENARIO_KEY, find_scenarios, read_scenario_cells
from matweave.operators.cells import split_sides
from matweave.operators.product import multiply
from matweave.plans.workload import bound_product_cells
from matweave.session import ScratchTables
from matweave.sources.files import HadoopFileSystem
from matweave.sources.folders import MatrixSource, folder_name, read_lines, write_lines
from matweave.sources.publish import repartition_by_folder
from matweave.sources.text import format_cell_line, parse_cells

PRODUCT_SIDE = "C"


def publish_products(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    edition: str,
    batch_size: int = 64,
) -> DataFrame:
    """Write A * B for each scenario in ``input_dir`` to ``output_dir/C_<name>``; return the published cells.

    ``edition`` identifies the output version. Directories from other editions are overwritten and
    those from this edition are skipped as complete, so rerunning the same edition resumes the job.
    Scenarios are multiplied and published in batches of ``batch_size``.
    """
    fs = HadoopFileSystem(spark)
    marker = f"_EDITION_{edition}"
    scenarios = find_scenarios(spark, input_dir)
    output_paths = {
        name: f"{output_dir}/{folder_name(name, PRODUCT_SIDE)}"
        for name, *_ in scenarios
    }
    pending = [
        scenario
        for scenario in scenarios
        if not fs.exists(f"{output_paths[scenario.name]}/{marker}")
    ]
    for batch in batched(pending, batch_size):
        names = [scenario.name for scenario in batch]
        with ScratchTables(spark) as scratch:
            operands = split_sides(scratch.stage(read_scenario_cells(spark, batch)))
            product = multiply(*operands, by=SCENARIO_KEY)
            lines = repartition_by_folder(
                product, bound_product_cells(*operands, SCENARIO_KEY)
            ).select(
                F.get(F.lit(names), "scenario").alias("scenario"),
                F.lit(PRODUCT_SIDE).alias("side"),
                format_cell_line(),
            )
            write_lines(
                lines, output_dir, [(name, PRODUCT_SIDE) for name in names], marker
            )
    published = [
        MatrixSource(name, PRODUCT_SIDE, path) for name, path in output_paths.items()
    ]
    return parse_cells(read_lines(spark, published)).drop("side")
