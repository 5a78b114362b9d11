"""Remove repeated passages using content-defined chunking.

A rolling gear hash is computed over each text and sampled at the end of every word. A chunk
boundary is placed after the word with the minimum hash in every ``window`` consecutive words.
Boundaries depend only on local content, so copies of a passage are split the same way regardless
of their position or of text inserted before them.

A chunk extends from one boundary to the first boundary at least ``min_words`` later. Every boundary
starts a chunk, so the chunks of two copies never need to resynchronize. Chunks are deduplicated by
a 64-bit digest: the first occurrence, ordered by ``doc_id`` and then position, is kept, and the
words of all other occurrences are removed.

- Every removed word is part of a repeat of at least ``min_words`` words, ignoring whitespace.
- Every repeat of ``min_words + 2 * window + 7`` words (51 by default) is detected. About ``window``
  words in total remain at its edges. A duplicate of an entire document is removed completely.

Only digests are shuffled, and their first occurrences are found with partial aggregation, so even
a passage shared by a third of the corpus causes no skew.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from matweave.llm.batches import (
    to_utf8_bytes,
    to_list_array,
    hash_values,
    lengths_to_offsets,
    sliced_udf,
)
from matweave.llm.documents import ROW_KEY, join_lookup, named, row_key
from matweave.session import stage

# One random number per byte value. Each step shifts the hash by one bit, so it covers 16 bytes.
_GEAR_TABLE = hash_values(bytes([byte]) for byte in range(256)).astype(np.uint16)
_IS_SPACE = np.array([bytes([byte]).isspace() for byte in range(256)])
_SPAN_TYPE = pa.struct([("start", pa.int64()), ("end", pa.int64())])
_DEDUP_RESULT_TYPE = pa.struct([("text", pa.string()), ("spans", pa.list_(_SPAN_TYPE))])


def gear_hashes(data: np.ndarray) -> np.ndarray:
    """Compute ``hash = (hash << 1) + gear[byte]`` at each byte, doubling the bytes covered per pass."""
    hashes = _GEAR_TABLE.take(data)
    for shift in (1, 2, 4, 8):
        hashes[shift:] += hashes[:-shift] << shift
    return hashes


@dataclass(frozen=True)
class Chunker:
    """Splits texts into chunks of at least ``min_words`` words, starting at most ``window`` words apart."""

    min_words: int = 24
    window: int = 10

    def __post_init__(self):
        if min(self.min_words, self.window) < 1:
            raise ValueError("min_words and window must be positive")

    def _cuts(self, hashes: np.ndarray) -> np.ndarray:
        """Return chunk boundaries as word offsets, including the start and end of the text."""
        is_boundary = np.zeros(len(hashes) + 1, bool)
        is_boundary[[0, -1]] = True
        if len(hashes) >= self.window:
            min_positions = sliding_window_view(hashes, self.window).argmin(axis=1)
            is_boundary[min_positions + np.arange(1, len(min_positions) + 1)] = True
        return np.flatnonzero(is_boundary)

    def chunks(self, text: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each chunk's start word offset, exclusive end word offset and digest."""
        words = text.split()
        if len(words) < self.min_words:
            return (np.empty(0, np.int64),) * 3
        normalized = b" ".join(words) + b" "
        data = np.frombuffer(normalized, np.uint8)
        space_positions = np.flatnonzero(data == ord(" "))
        boundaries = self._cuts(gear_hashes(data)[space_positions - 1])
        starts = boundaries[boundaries + self.min_words <= len(words)]
        ends = boundaries[np.searchsorted(boundaries, starts + self.min_words)]
        if ends[-1] < len(words):
            starts = np.append(starts, starts[-1])
            ends = np.append(ends, len(words))
        offsets = np.append(0, space_positions + 1)
        return (
            starts,
            ends,
            hash_values(
                map(
                    normalized.__getitem__,
                    map(slice, offsets[starts].tolist(), offsets[ends].tolist()),
                )
            ),
        )

    def digests(self, texts: pa.Array) -> pa.Array:
        digests_per_text = [self.chunks(text)[2] for text in to_utf8_bytes(texts)]
        return to_list_array(
            np.concatenate(digests_per_text),
            [len(digests) for digests in digests_per_text],
        )

    def without(self, text: bytes, runs: list[dict]) -> dict:
        """Remove ordered runs of chunks, returning the remaining text and the removed code point spans."""
        starts, ends, _ = self.chunks(text)
        is_space = _IS_SPACE.take(np.frombuffer(b" " + text, np.uint8))
        word_offsets = np.append(
            np.flatnonzero(is_space[:-1] & ~is_space[1:]), len(text)
        )
        is_removed = np.zeros(len(word_offsets) + 1, bool)
        for run in runs:
            is_removed[starts[run["first"]] + 1 : ends[run["last"]] + 1] = True
        bounds = word_offsets[
            np.flatnonzero(is_removed[1:] != is_removed[:-1])
        ].tolist()
        if bounds[-1] == len(text):
            bounds[-2] = len(text[: bounds[-2]].rstrip())
        parts = [
            text[a:b].decode(errors="replace")
            for a, b in zip([0, *bounds], [*bounds, None], strict=True)
        ]
        spans = lengths_to_offsets([len(part) for part in parts])[1:-1].reshape(-1, 2)
        return {"text": "".join(parts[::2]), "spans": list(map(tuple, spans.tolist()))}


def _find_duplicate_runs(docs: DataFrame, chunker: Chunker) -> DataFrame:
    """Return, per row key, the ``first`` and ``last`` index of each run of chunks seen earlier in the corpus.

    Runs are derived from the gaps between a document's first-occurrence chunks, which avoids a join
    on digests. A sentinel unique to each document closes its trailing gap.
    """
    chunked = docs.select(
        *named(row_key()),
        sliced_udf(chunker.digests, "array<bigint>")("text").alias("all")
    )
    with_sentinel = F.array_append("all", F.xxhash64(*ROW_KEY))
    chunks = chunked.select(
        *ROW_KEY, F.posexplode(with_sentinel).alias("chunk", "digest")
    )
    first_seen = (
        chunks.groupBy("digest")
        .agg(F.min(F.struct(*ROW_KEY, "chunk")).alias("place"))
        .select("place.*")
    )
    prev_chunk = F.lag("chunk", default=-1).over(
        Window.partitionBy(*ROW_KEY).orderBy("chunk")
    )
    gaps = first_seen.select(
        *ROW_KEY, (prev_chunk + 1).alias("first"), (F.col("chunk") - 1).alias("last")
    )
    return gaps.filter("first <= last")


def _with_deduplicated_text(docs: DataFrame, chunker: Chunker) -> DataFrame:
    """Return each ``row`` with its deduplication result in ``left``.

    The result is null for rows with nothing to remove, whose text is not sent to the removal UDF.
    """

    @F.arrow_udf("text string, spans array<struct<start: bigint, end: bigint>>")
    def remove_runs(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for texts, runs in batches:
            rows = zip(texts.cast(pa.large_binary()), runs.to_pylist(), strict=True)
            yield pa.array(
                [
                    doc_runs and chunker.without(text.as_py(), doc_runs)
                    for text, doc_runs in rows
                ],
                _DEDUP_RESULT_TYPE,
            )

    runs = stage(_find_duplicate_runs(docs, chunker))
    runs_per_doc = runs.groupBy(*ROW_KEY).agg(
        F.collect_list(F.struct("first", "last")).alias("runs")
    )
    joined = join_lookup(docs, runs_per_doc, row_key(), "left", n_records=runs.count())
    affected_text = F.when(F.isnotnull("runs"), F.col("row.text"))
    return joined.select(
        "row", remove_runs.asNondeterministic()(affected_text, "runs").alias("left")
    )


def find_repeated_passages(docs: DataFrame, chunker: Chunker = Chunker()) -> DataFrame:
    """Return each row's ``doc_id``, deduplicated ``text``, ``removed_spans`` and ``removed_chars``.

    Spans are 0-based, end-exclusive code point ranges in the original text and include the
    whitespace on one side. Null, empty and short texts are unchanged. Rows with the same id and text
    are treated as one document and get the same result. Null ids sort last, and ties on id are
    broken by a hash of the text. Other columns are ignored.
    """
    spans = F.coalesce("left.spans", F.array())
    return _with_deduplicated_text(docs.select("doc_id", "text"), chunker).select(
        "row.doc_id",
        F.coalesce("left.text", "row.text").alias("text"),
        spans.alias("removed_spans"),
        F.aggregate(
            spans,
            F.lit(0).cast("bigint"),
            lambda acc, span: acc + span.end - span.start,
        ).alias("removed_chars"),
    )


def remove_repeated_passages(
    docs: DataFrame, chunker: Chunker = Chunker()
) -> DataFrame:
    """Deduplicate ``text`` as ``find_repeated_passages`` does, preserving all other columns.

    Documents that become empty are dropped. Documents that were already null or empty are kept.
    """
    rows = _with_deduplicated_text(docs, chunker).filter(
        "left IS NULL OR left.text != ''"
    )
    return rows.select(
        F.col("row").withField("text", F.coalesce("left.text", "row.text")).alias("row")
    ).select("row.*")
