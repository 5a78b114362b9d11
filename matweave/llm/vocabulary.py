"""Exact corpus token counts, and text encoding with a bounded symbol alphabet.

A text's tokens are its ASCII-lowercased words followed by one end token. Each token is identified
by a 64-bit hash. Counts are stored in a table that grows with the corpus. A bounded number of
frequent tokens are shipped to every task, which removes all hot keys from the join used to look up
the remaining tokens.

The most frequent tokens get dedicated symbols. Every other token maps to the symbol for its
*shape*, a hash of its first two characters and its last character.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matweave.llm.batches import (
    to_utf8_bytes,
    to_list_array,
    hash_values,
    lengths_to_parent_indices,
    find_sorted_indices,
    sliced_udf,
    iter_slices,
)
from matweave.llm.documents import valid_utf8_text
from matweave.plans.skew import lookup_join
from matweave.session import stage

PSEUDO_COUNT = 0.1
# Maximum number of tokens shipped to every task, and maximum number with a dedicated symbol.
MAX_CARRIED, MAX_OWN_SYMBOLS = 400_000, 12_000
N_SHAPES = 4096

_MIN_OWN_COUNT = 8
_COUNTED_AT_ONCE = 4 << 20
_BANDS_PER_DOUBLING = 8
_ENCODED = (
    "symbols array<smallint>, n_known bigint, log_weight double, rare array<bigint>"
)


def _tokenize(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Return all tokens and the count per text. The end token is the empty string after a trailing space."""
    space = pa.scalar(" ", texts.type)
    padded = pc.binary_join_element_wise(
        pc.ascii_lower(texts.fill_null("")), space, space
    )
    token_lists = pc.ascii_split_whitespace(pc.ascii_ltrim_whitespace(padded))
    return (
        pc.dictionary_encode(token_lists.flatten()),
        pc.list_value_length(token_lists).to_numpy(),
    )


def _hash_word_shapes(words: pa.Array) -> np.ndarray:
    shapes = pc.dictionary_encode(pc.utf8_replace_slice(words, 2, -1, " "))
    return (hash_values(to_utf8_bytes(shapes.dictionary)) % N_SHAPES).astype(np.int16)[
        shapes.indices.to_numpy()
    ]


def _count_partition_tokens(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for texts in iter_slices(batch["text"], _COUNTED_AT_ONCE):
            tokens, _ = _tokenize(texts)
            words = tokens.dictionary
            counts = np.bincount(tokens.indices.to_numpy())
            yield pa.record_batch(
                {
                    "token": hash_values(to_utf8_bytes(words)),
                    "shape": _hash_word_shapes(words),
                    "n": counts,
                }
            )


@dataclass(frozen=True)
class _FrequentTokenTable:
    """Sorted frequent tokens with their counts and dedicated symbols.

    ``counts`` and ``symbols`` end with a sentinel entry used for all other tokens.
    """

    tokens: np.ndarray
    counts: np.ndarray
    symbols: np.ndarray

    def encode(self, texts: pa.Array) -> pa.Array:
        tokens, lengths = _tokenize(texts)
        words = tokens.dictionary
        word_ids = tokens.indices.to_numpy()
        rows = lengths_to_parent_indices(lengths)
        hashes = hash_values(to_utf8_bytes(words))
        positions = find_sorted_indices(self.tokens, hashes)
        symbols = np.where(
            self.symbols[positions] < 0,
            _hash_word_shapes(words),
            self.symbols[positions],
        )
        log_weights = np.where(
            positions < 0, 0, np.log10(self.counts[positions] + PSEUDO_COUNT)
        )
        rare_indices = np.flatnonzero((positions < 0)[word_ids])
        n_rare = np.bincount(rows[rare_indices], minlength=len(texts))
        fields = {
            "symbols": to_list_array(symbols[word_ids], lengths),
            "n_known": lengths - n_rare,
            "log_weight": np.bincount(rows, log_weights[word_ids]),
            "rare": to_list_array(hashes[word_ids[rare_indices]], n_rare),
        }
        return pa.StructArray.from_arrays(list(fields.values()), list(fields))


class Vocabulary:
    """Token counts for a ``text`` column, with ``n_tokens`` total and ``n_distinct`` distinct tokens.

    A token's weight is its count plus ``PSEUDO_COUNT``. ``masses`` holds the total token weight per
    symbol, where each shape includes one extra token to represent out-of-vocabulary words.
    """

    def __init__(self, docs: DataFrame):
        partial_counts = docs.select(valid_utf8_text()).mapInArrow(
            _count_partition_tokens, "token bigint, shape smallint, n bigint"
        )
        counts = stage(
            partial_counts.groupBy("token", "shape").agg(F.sum("n").alias("n"))
        )
        counts = counts.withColumn("band", F.floor(F.log2("n") * _BANDS_PER_DOUBLING))
        bands = (
            counts.groupBy("band")
            .agg(F.count("*"), F.sum("n"))
            .orderBy(F.desc("band"))
            .collect()
        )
        self.n_distinct, self.n_tokens = (
            sum(band[i] for band in bands) for i in (1, 2)
        )

        def find_cutoff_band(limit: int) -> int:
            cumulative_counts = np.cumsum([band[1] for band in bands])
            return next(
                (
                    band[0]
                    for band, n in zip(bands, cumulative_counts, strict=True)
                    if n > limit
                ),
                -1,
            )

        is_frequent = F.col("band") > find_cutoff_band(MAX_CARRIED)
        has_symbol = (
            is_frequent
            & (F.col("band") > find_cutoff_band(MAX_OWN_SYMBOLS))
            & (F.col("n") >= _MIN_OWN_COUNT)
        )
        frequent_tokens = (
            counts.filter(is_frequent)
            .select("token", "n", has_symbol)
            .toArrow()
            .sort_by("token")
        )
        tokens, n, symbol_mask = (
            column.to_numpy() for column in frequent_tokens.columns
        )
        symbols = np.where(symbol_mask, N_SHAPES + np.cumsum(symbol_mask) - 1, -1)
        self._carried = _FrequentTokenTable(
            tokens, np.append(n, 0), np.append(symbols, -1).astype(np.int16)
        )
        self._rare = counts.filter(~is_frequent).select("token", "n")

        self.masses = np.append(np.zeros(N_SHAPES), n[symbol_mask]) + PSEUDO_COUNT
        shape_counts = (
            counts.filter(~has_symbol).groupBy("shape").agg(F.sum("n"), F.count("*"))
        )
        for shape, n_tokens, n_distinct in shape_counts.collect():
            self.masses[shape] += n_tokens + PSEUDO_COUNT * n_distinct

    def encode(self, docs: DataFrame) -> DataFrame:
        """Replace ``text`` with its encoded ``symbols``, add a unique ``row_no`` and stage the result."""
        encoded = docs.withColumn(
            "text", sliced_udf(self._carried.encode, _ENCODED)(valid_utf8_text())
        )
        return stage(
            encoded.select(
                "*", "text.*", F.monotonically_increasing_id().alias("row_no")
            ).drop("text")
        )

    def weights(self, encoded: DataFrame) -> DataFrame:
        """Return the in-vocabulary token count ``n_known`` and the sum of all token log weights per ``row_no``."""
        rare_tokens = encoded.select("row_no", F.explode("rare").alias("token"))
        rare_counts = lookup_join(
            rare_tokens,
            self._rare,
            ["token"],
            ["row_no"],
            "left",
            self.n_distinct - len(self._carried.tokens),
        )
        partials = encoded.select("row_no", "n_known", "log_weight").union(
            rare_counts.select(
                "row_no",
                F.isnotnull("n").cast("bigint"),
                F.log10(F.zeroifnull("n") + PSEUDO_COUNT),
            )
        )
        return partials.groupBy("row_no").agg(
            F.sum("n_known").alias("n_known"), F.sum("log_weight").alias("log_weight")
        )
