"""Exact corpus token statistics, computed from a histogram of tokenized document lengths.

The corpus is tokenized once and counted by length with map-side aggregation. The histogram is
small, since n distinct lengths require about n^2 / 2 tokens, and all other statistics are derived
from its suffix sums.
"""

from collections.abc import Sequence
from decimal import Decimal
from pathlib import Path

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matweave.llm.bpe import token_count
from matweave.plans.running import with_running_totals
from matweave.session import stage

_LENGTHS_PER_BUCKET = 1024
_METRIC_COLUMNS = [
    "n_tokens",
    "n_documents",
    "documents_at_least",
    "tokens_at_least",
    "total_documents",
    "total_tokens",
    "quantile",
    "truncated_documents",
    "truncated_total",
]


def length_histogram(
    docs: DataFrame, vocabulary: str | Path, by: Sequence[str] = ()
) -> DataFrame:
    """Return one row per distinct document length ``n_tokens``, optionally grouped by the ``by`` columns.

    - ``n_documents`` counts documents of that length. ``documents_at_least`` counts documents of
      that length or longer, and ``tokens_at_least`` is their total token count.
    - ``total_documents`` and ``total_tokens`` are group totals, and ``quantile`` is the fraction of
      the group's documents of that length or shorter.
    - With that length as the context limit, ``truncated_documents`` is the number of documents
      truncated and ``truncated_total`` is the total number of tokens remaining.

    Null and empty texts have length 0, duplicate rows are counted separately, null keys form their
    own group, and empty input returns no rows. Other columns are ignored.
    """
    if conflicting_columns := set(by) & set(_METRIC_COLUMNS):
        raise ValueError(f"rename {sorted(conflicting_columns)} before grouping by it")
    lengths = docs.select(*by, token_count("text", vocabulary).alias("n_tokens"))
    counts = stage(
        lengths.groupBy(*by, "n_tokens").agg(
            F.count("*").alias("n_documents"), F.sum("n_tokens").alias("_tokens")
        )
    ).withColumn("_group", F.struct(*by, F.isnull("n_tokens")))
    suffix_sums = with_running_totals(
        counts,
        ["_group"],
        band=-F.floor(F.col("n_tokens") / _LENGTHS_PER_BUCKET),
        order=[F.desc("n_tokens")],
        totals={"documents_at_least": "n_documents", "tokens_at_least": "_tokens"},
    )
    totals = counts.groupBy("_group").agg(
        F.sum("n_documents").alias("total_documents"),
        F.sum("_tokens").alias("total_tokens"),
    )
    derived_columns = {
        "quantile": F.expr(
            "(total_documents - documents_at_least + n_documents) / total_documents"
        ),
        "truncated_documents": F.expr("documents_at_least - n_documents"),
        "truncated_total": F.expr(
            "total_tokens - tokens_at_least + n_tokens * documents_at_least"
        ),
    }
    return (
        suffix_sums.join(totals, "_group")
        .withColumns(derived_columns)
        .select(*by, *_METRIC_COLUMNS)
    )


def _get_group_columns(histogram: DataFrame) -> list[str]:
    return [name for name in histogram.columns if name not in _METRIC_COLUMNS]


def length_quantiles(histogram: DataFrame, probabilities: Sequence[float]) -> DataFrame:
    """For each ``share``, return the smallest ``n_tokens`` that covers at least that fraction of documents."""
    exploded = histogram.withColumn(
        "share", F.explode(F.lit([Decimal(str(p)) for p in probabilities]))
    )
    candidates = exploded.filter(
        "total_documents - truncated_documents >= share * total_documents"
    )
    grouped = candidates.groupBy(
        *_get_group_columns(histogram), F.col("share").cast("double").alias("share")
    )
    return grouped.agg(F.min("n_tokens").alias("n_tokens"))


def truncation_report(histogram: DataFrame, context_limits: Sequence[int]) -> DataFrame:
    """Compute ``truncated_documents`` and ``truncated_total`` per limit, even if no document has that length."""
    exploded = histogram.withColumn(
        "context_limit", F.explode(F.lit(list(context_limits)).cast("array<bigint>"))
    )
    exceeds_limit = F.col("n_tokens") > F.col("context_limit")
    n_truncated, truncated_doc_tokens = (
        F.zeroifnull(F.max(F.when(exceeds_limit, F.col(name))))
        for name in ("documents_at_least", "tokens_at_least")
    )
    return exploded.groupBy(
        *_get_group_columns(histogram), "context_limit", "total_tokens"
    ).agg(
        n_truncated.alias("truncated_documents"),
        (
            F.col("total_tokens")
            - truncated_doc_tokens
            + F.col("context_limit") * n_truncated
        ).alias("truncated_total"),
    )
