"""Toxicity scoring with a factorization machine over hashed term features.

A text's terms are its words, lowercased and stripped of surrounding punctuation, plus their stems,
so that unseen inflections and compounds still contribute. A term's feature value increases with
its relative frequency in the text. The model weights pairwise interactions as well as individual
terms: a word can be harmless alone but toxic alongside a mention of a group. Scores depend only on
the text.

No term is discarded. The most predictive and most frequent terms each get a dedicated feature slot,
and all others are hashed into a large table of shared slots.

The model is trained on a bounded sample of the labelled documents. Spark partitions the sample into
mini-batches, which are spilled to a temporary file and loaded one at a time. Scoring requires no
shuffle.
"""

import math
import string
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby, pairwise
from tempfile import TemporaryFile

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matweave.llm.batches import (
    to_utf8_bytes,
    hash_values,
    lengths_to_offsets,
    lengths_to_parent_indices,
    find_sorted_indices,
    sliced_udf,
    iter_slices,
)
from matweave.llm.documents import seeded_sample, valid_utf8_text
from matweave.llm.factorization import (
    MIN_BATCHES,
    Examples,
    FactorizationMachine,
    AdamTrainer,
    StoredBatches,
)
from matweave.session import ScratchTables

_HASH_BITS = 40
_SHARED_SLOTS = 1 << 20
_STEM_LENGTHS = (4, 5, 7)
_PUNCTUATION = string.punctuation + "¡¿«»“”„‘’…–—"
# Frequencies are per 100 words. This is added to each text's length so one word cannot dominate a short text.
_EXTRA_WORDS = 50
_EXAMPLES_PER_STEP = 512
_TEXT_BATCH_BYTES = 1 << 20
_ENTRY_DTYPE = np.dtype([("slot", "<i4"), ("value", "<f4")])


@dataclass(frozen=True)
class TrainingConfig:
    """Training settings. The driver collects eight bytes per term for at most ``max_examples`` texts."""

    max_examples: int = 30_000
    # Terms that get a dedicated slot: those most correlated with the label, and the most frequent.
    n_telling_terms: int = 512
    n_frequent_terms: int = 256
    fitting: AdamTrainer = AdamTrainer()


def extract_term_features(
    texts: pa.Array, known_terms: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row index, hash and feature value of each text's terms.

    If the sorted ``known_terms`` are given, slots are returned instead of hashes. A known term's
    slot is its index in that array, and the shared slots follow.
    """
    word_lists = pc.utf8_split_whitespace(texts.fill_null(""))
    encoded = pc.dictionary_encode(word_lists.flatten())
    words = pc.utf8_trim(pc.utf8_lower(encoded.dictionary), _PUNCTUATION)
    lengths = pc.utf8_length(words).to_numpy()
    hashes = [hash_values(to_utf8_bytes(words))]
    hashes += [
        hash_values(to_utf8_bytes(pc.utf8_slice_codeunits(words, 0, n))) + n
        for n in _STEM_LENGTHS
    ]
    word_terms = np.stack(hashes, axis=1) % (1 << _HASH_BITS)
    if known_terms is not None:
        known_slots = find_sorted_indices(known_terms, word_terms)
        word_terms = np.where(
            known_slots >= 0, known_slots, len(known_terms) + word_terms % _SHARED_SLOTS
        )
    word_terms[lengths[:, None] < (1, *_STEM_LENGTHS)] = -1

    n_words = pc.list_value_length(word_lists).to_numpy()
    term_ids = word_terms[encoded.indices.to_numpy()]
    pairs, counts = np.unique(
        (lengths_to_parent_indices(n_words)[:, None] << _HASH_BITS | term_ids)[
            term_ids >= 0
        ],
        return_counts=True,
    )
    rows, terms = np.divmod(pairs, 1 << _HASH_BITS)
    return (
        rows,
        terms,
        np.log1p(100 * counts / (n_words[rows] + _EXTRA_WORDS)).astype(np.float32),
    )


@dataclass(frozen=True)
class ToxicityModel:
    terms: np.ndarray
    machine: FactorizationMachine

    def scores(self, texts: pa.Array) -> pa.Array:
        return pa.array(
            self.machine.probabilities(
                *extract_term_features(texts, self.terms), len(texts)
            ),
            pa.float64(),
        )

    def apply(self, docs: DataFrame) -> DataFrame:
        """Add or replace ``score`` (0 to 1) and ``predicted`` (1 if the score is at least 0.5).

        Null and empty texts are scored as having no terms. Identical texts get identical
        scores. All rows and other columns are preserved.
        """
        scored = docs.withColumn(
            "score", sliced_udf(self.scores, "double")(valid_utf8_text())
        )
        return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def _sample_training_examples(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig
) -> DataFrame:
    """Return the distinct texts in a seeded sample of labelled documents, each with its mean ``label``."""
    valid_labels = labels.filter(F.col("toxic").isin(0, 1)).join(
        docs.select("doc_id"), "doc_id", "left_semi"
    )
    sampled_labels = seeded_sample(
        valid_labels.select("doc_id", "toxic"), config.max_examples, config.fitting.seed
    )
    labelled_docs = docs.select("doc_id", valid_utf8_text()).join(
        F.broadcast(sampled_labels), "doc_id"
    )
    return labelled_docs.groupBy("text").agg(
        F.avg("toxic").cast("float").alias("label")
    )


def _compute_term_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        labels = batch["label"].to_numpy()
        for texts in iter_slices(batch["text"], _TEXT_BATCH_BYTES):
            rows, hashes, values = extract_term_features(texts)
            terms, term_indices = np.unique(hashes, return_inverse=True)
            sums = (
                np.bincount(term_indices, x)
                for x in (None, values, values**2, values * labels[rows])
            )
            if len(terms):
                yield pa.record_batch([terms, *sums], ["term", "n", "x", "xx", "xy"])
            labels = labels[len(texts) :]


def _select_terms(
    examples: DataFrame, config: TrainingConfig, scratch: ScratchTables
) -> np.ndarray:
    n_examples, mean_label = examples.agg(
        F.count("*"), F.zeroifnull(F.avg("label"))
    ).first()
    partial_sums = examples.mapInArrow(
        _compute_term_sums, "term bigint, n bigint, x double, xx double, xy double"
    )
    covariance = F.sum("xy") - F.sum("x") * mean_label
    centered_norm = F.sqrt(F.sum("xx") - F.sum("x") ** 2 / max(n_examples, 1) + 1)
    term_stats = partial_sums.groupBy("term").agg(
        F.sum("n").alias("n"),
        F.round(F.abs(covariance) / centered_norm, 6).alias("evidence"),
    )
    candidates = scratch.stage(term_stats.filter("n > 1"))
    predictive_terms = candidates.orderBy(F.desc("evidence"), "term").limit(
        config.n_telling_terms
    )
    frequent_terms = candidates.orderBy(F.desc("n"), "term").limit(
        config.n_frequent_terms
    )
    return np.unique(
        predictive_terms.union(frequent_terms)
        .select("term")
        .toArrow()["term"]
        .to_numpy()
    )


def _encode_sparse_rows(terms: np.ndarray, texts: pa.Array) -> pa.Array:
    rows, slots, values = extract_term_features(texts, terms)
    entries = np.empty(len(rows), _ENTRY_DTYPE)
    entries["slot"], entries["value"] = slots, values
    bounds = pairwise(lengths_to_offsets(np.bincount(rows, minlength=len(texts))))
    return pa.array(
        [entries[start:stop].tobytes() for start, stop in bounds], pa.binary()
    )


def _get_batch_start_keys(keys: np.ndarray) -> list[int]:
    """Split sorted keys into evenly sized batches and return the first key of each."""
    n_batches = min(
        len(keys), max(MIN_BATCHES, math.ceil(len(keys) / _EXAMPLES_PER_STEP))
    )
    sizes = [(len(keys) + batch_id) // n_batches for batch_id in range(n_batches)]
    return keys[lengths_to_offsets(sizes)[:-1]].tolist()


def _iter_training_batches(
    examples: DataFrame, terms: np.ndarray
) -> Iterator[Examples]:
    """Yield evenly sized batches of examples in an order that is independent of partitioning."""
    sort_key = F.xxhash64("text").alias("order")
    if not (
        start_keys := _get_batch_start_keys(
            np.sort(examples.select(sort_key).toArrow()["order"].to_numpy())
        )
    ):
        return
    encode_udf = sliced_udf(partial(_encode_sparse_rows, terms), "binary")
    batch_id = (
        F.size(F.filter(F.lit(start_keys), lambda start: start <= F.col("order"))) - 1
    )
    encoded = examples.select(
        sort_key, "label", encode_udf("text").alias("entries")
    ).withColumn("batch", batch_id)
    # Use one partition per batch, so each batch is complete as soon as its partition is fetched.
    partitioned = encoded.repartitionById(
        len(start_keys), "batch"
    ).sortWithinPartitions("order", "label")
    for _, rows in groupby(
        partitioned.toLocalIterator(prefetchPartitions=True), lambda row: row.batch
    ):
        labels, buffers = zip(*((row.label, row.entries) for row in rows), strict=True)
        entries = np.frombuffer(b"".join(buffers), _ENTRY_DTYPE)
        lengths = np.array([len(buffer) // _ENTRY_DTYPE.itemsize for buffer in buffers])
        yield Examples.of(
            lengths,
            entries["slot"],
            entries["value"].copy(),
            np.array(labels, np.float32),
        )


def train_toxicity(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> ToxicityModel:
    """Train a model on the documents labelled 0 or 1 in ``labels`` (``doc_id``, ``toxic``).

    Other label values and labels with no matching document are ignored. Duplicate texts are merged
    into one example with their mean label. If there are no examples, every text scores 0.5.
    """
    with TemporaryFile() as spill_file:
        with ScratchTables(docs.sparkSession) as scratch:
            examples = scratch.stage(_sample_training_examples(docs, labels, config))
            terms = _select_terms(examples, config, scratch)
            batches = StoredBatches.of(
                _iter_training_batches(examples, terms), spill_file
            )
        return ToxicityModel(
            terms, config.fitting.fit(batches, len(terms) + _SHARED_SLOTS)
        )
