"""Training data pipeline: quality filtering, near and substring deduplication, mixing and tokenization.

Every stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All
but the last preserve the input columns. The first stage drops null and empty texts. Each stage handles
nulls, ties, duplicate rows and empty tables as documented by its underlying operator.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matweave.llm.quality import drop_low_quality
from matweave.llm.queries import build_standard_mix, tokenize_documents
from matweave.llm.simhash import drop_near_duplicates
from matweave.llm.substrings import remove_repeated_passages
from matweave.llm.tables import read_corpus_table
from matweave.session import CheckpointManager


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the documents that pass the quality rules."""
    return drop_low_quality(docs)


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document in each group of near duplicates."""
    return drop_near_duplicates(docs, shingle_words=4, radius=4)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages that occur earlier in the corpus and recompute ``n_chars``."""
    return remove_repeated_passages(docs).withColumn(
        "n_chars", F.length("text").cast("bigint")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents according to the source mix. Upsampled copies keep their ``doc_id``."""
    return build_standard_mix(docs).documents()


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's packed token ids, with digests of the ids and the decoded text."""
    return tokenize_documents(docs)


STAGES = [
    ("quality_rules", filter_quality),
    ("simhash_near_dedup", keep_one_per_group),
    ("substring_dedup", cut_repeated_passages),
    ("source_mix", mix_sources),
    ("bpe_round_trip", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the dataset's documents, checkpointing each as Parquet in the shared directory."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    checkpoints = CheckpointManager(spark)
    for _, stage_fn in STAGES:
        docs = checkpoints.save(stage_fn(spark, docs, sf_dir))
    return docs
