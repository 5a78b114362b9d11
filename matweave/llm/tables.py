"""Schemas and reader for a dataset's corpus tables."""

from pyspark.sql import DataFrame, SparkSession

from matweave.sources.files import HadoopFileSystem
from matweave.sources.tables import table_path

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "pages": "page_id bigint, url string, html string",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
}

# A single file of this size in bytes benefits from several cores, but usually has one row group
# and is therefore read by one task.
_REPARTITION_SIZE_RANGE = range(4 << 20, 128 << 20)


def read_corpus_table(spark: SparkSession, dataset: str, name: str) -> DataFrame:
    """Read a corpus table, which has at least the columns in ``SCHEMAS``.

    A table stored as a single medium-sized file is repartitioned across all cores.
    """
    path = table_path(dataset, name)
    df = spark.read.parquet(path)
    if (
        len(df.inputFiles()) == 1
        and HadoopFileSystem(spark).size(path) in _REPARTITION_SIZE_RANGE
    ):
        return df.repartition(spark.sparkContext.defaultParallelism, df.columns[0])
    return df
