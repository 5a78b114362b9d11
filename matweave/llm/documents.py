"""Shared conventions and helpers for document operators.

A document is a row with ``doc_id`` and ``text``. Null text is treated as empty, and a word is a run
of characters other than ASCII whitespace. Operators compute results on narrow tables with one row per
document, then join them back to the full rows with ``join_lookup``, so text is shuffled at most once.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matweave.functions.draws import uniform
from matweave.plans.skew import lookup_join

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
ROW_KEY = ["id_key", "text_key"]

_MAX_ID = 2**63 - 1


def text_or_empty() -> Column:
    return F.coalesce("text", F.lit(""))


def valid_utf8_text() -> Column:
    """Return the text with invalid UTF-8 replaced by U+FFFD, since Arrow's string functions reject invalid bytes."""
    return F.make_valid_utf8(text_or_empty()).alias("text")


def split_words(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)


def held_out(n_folds: int) -> Column:
    """Flag one in ``n_folds`` documents as held out, by the CRC-32 of the id. Null ids are always held out."""
    return F.coalesce(
        F.crc32(F.col("doc_id").cast("string")) % n_folds == 0, F.lit(True)
    )


def seeded_sample(df: DataFrame, size: int, seed: int) -> DataFrame:
    """Sample at most ``size`` rows by a hash of all columns. Only about twice that many rows are sorted."""
    sample_key = uniform(F.lit(seed), *df.columns)
    return (
        df.filter(sample_key * df.count() <= 2 * size + 50)
        .orderBy(sample_key)
        .limit(size)
    )


def row_key() -> dict[str, Column]:
    """Return the ``ROW_KEY`` columns, a non-null key that differs unless both id and text are equal.

    Sorting by this key orders documents by id, with null ids last.
    """
    keys = F.coalesce(F.col("doc_id").cast("bigint"), F.lit(_MAX_ID)), F.xxhash64(
        "text"
    )
    return dict(zip(ROW_KEY, keys, strict=True))


def named(columns: Mapping[str, Column]) -> list[Column]:
    return [column.alias(name) for name, column in columns.items()]


def join_lookup(
    docs: DataFrame,
    lookup_df: DataFrame,
    join_keys: Mapping[str, Column],
    how: str,
    n_records: int | None = None,
) -> DataFrame:
    """Join documents to a lookup table with one record per key, broadcasting it only if its row count is small.

    The original document columns are nested in the ``row`` struct to avoid name collisions.
    """
    nested_df = docs.select(F.struct("*").alias("row"), *named(join_keys))
    return lookup_join(
        nested_df,
        lookup_df,
        list(join_keys),
        ["row.doc_id", "row.text"],
        how,
        n_records,
    )
