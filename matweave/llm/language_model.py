"""Score documents with a hidden Markov model (HMM) trained on the corpus.

Hidden states emit ``Vocabulary`` symbols, and each symbol emits its tokens in proportion to their
smoothed counts. The result is an HMM over all tokens whose parameter matrices have a fixed size,
while the token statistics grow with the corpus.

Texts are encoded once and written to shared storage. In each Baum-Welch iteration, every partition
accumulates its expected counts, Spark sums them by matrix row, and the updated parameters are sent
to the executors with the next iteration's tasks.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matweave.llm.batches import (
    flat,
    lengths_to_parent_indices,
    sliced_udf,
    iter_slices,
)
from matweave.llm.hmm import HiddenMarkovModel
from matweave.llm.vocabulary import PSEUDO_COUNT, Vocabulary

# Training chunks long texts because forward-backward stores one row per token. Scoring uses whole texts.
_CHUNK_TOKENS = 256
_TRAINED_AT_ONCE = 200_000
_SCORED_AT_ONCE = 1_000_000


@dataclass(frozen=True)
class TrainingConfig:
    """Settings for full-batch Baum-Welch training, which runs until convergence.

    After ``min_steps``, training stops once an iteration improves the log10 likelihood by no more
    than ``tolerance`` per token. With high ``persistence``, states quickly converge to languages and
    topics. With low values, they converge more slowly to word classes.
    """

    n_states: int = 8
    persistence: float = 0.999
    min_steps: int = 4
    tolerance: float = 0.02
    seed: int = 42

    def __post_init__(self):
        if not (self.tolerance > 0 and 0 <= self.persistence < 1):
            raise ValueError(
                "the tolerance must be positive and the persistence below 1"
            )


def _compute_chunk_lengths(lengths: np.ndarray) -> np.ndarray:
    n_chunks = -(-lengths // _CHUNK_TOKENS)
    chunk_lengths = np.full(n_chunks.sum(), _CHUNK_TOKENS)
    chunk_lengths[np.cumsum(n_chunks) - 1] = (lengths - 1) % _CHUNK_TOKENS + 1
    return chunk_lengths


def _compute_partition_counts(
    model: HiddenMarkovModel, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    counts, log_likelihood = np.zeros((1, 1)), 0.0
    for batch in batches:
        for symbols, lengths in map(
            flat, iter_slices(batch["symbols"], _TRAINED_AT_ONCE)
        ):
            slice_counts, slice_log_likelihood = model.expected_counts(
                symbols, _compute_chunk_lengths(lengths)
            )
            counts, log_likelihood = (
                counts + slice_counts,
                log_likelihood + slice_log_likelihood,
            )
    if len(entries := np.flatnonzero(counts.any(axis=1))):
        state_cols = {
            f"state_{i}": column
            for i, column in enumerate(counts[entries].T.astype(np.float32))
        }
        # Emit the partition's log likelihood on its last row only, so it is summed once.
        yield pa.record_batch(
            {
                "entry": entries,
                **state_cols,
                "likelihood": log_likelihood * (entries == entries[-1]),
            }
        )


def baum_welch_step(
    model: HiddenMarkovModel, sequences: DataFrame
) -> tuple[HiddenMarkovModel, float]:
    """Return the model re-estimated on ``symbols`` and their log10 likelihood under the input model."""
    n_symbols, n_states = model.emissions.shape
    state_cols = [f"state_{i}" for i in range(n_states)]
    schema = ", ".join(
        ["entry bigint", *(f"{name} float" for name in state_cols), "likelihood double"]
    )
    partition_counts = sequences.select("symbols").mapInArrow(
        partial(_compute_partition_counts, model), schema
    )
    # Safe to collect: at most one row per row of the model's parameter matrices.
    totals = partition_counts.groupBy("entry").sum(*state_cols, "likelihood").toArrow()
    entries, *state_sums, log_likelihoods = (
        column.to_numpy() for column in totals.columns
    )
    counts = np.zeros((n_symbols + n_states + 1, n_states))
    counts[entries] = np.stack(state_sums, axis=1)
    return HiddenMarkovModel.from_counts(counts), log_likelihoods.sum()


def _train_hmm(
    sequences: DataFrame, vocabulary: Vocabulary, config: TrainingConfig
) -> HiddenMarkovModel:
    model = HiddenMarkovModel.random(
        vocabulary.masses, config.n_states, config.persistence, config.seed
    )
    n_steps = 0
    prev_log_likelihood = -np.inf
    improvement = np.inf
    while (
        n_steps < config.min_steps
        or improvement > config.tolerance * vocabulary.n_tokens
    ):
        model, log_likelihood = baum_welch_step(model, sequences)
        n_steps, prev_log_likelihood, improvement = (
            n_steps + 1,
            log_likelihood,
            log_likelihood - prev_log_likelihood,
        )
    return model


def _log10_per_weight(
    model: HiddenMarkovModel, masses: np.ndarray, sequences: pa.Array
) -> pa.Array:
    """Return each text's log10 probability minus the log10 weights of its tokens."""
    symbols, lengths = flat(sequences)
    log_masses = np.bincount(
        lengths_to_parent_indices(lengths), np.log10(masses)[symbols]
    )
    return pa.array(model.log10_likelihoods(symbols, lengths) - log_masses)


class LanguageModel:
    """An HMM trained on document ``text``, excluding rows where ``held_out`` is true or null.

    Duplicate rows are each counted. If the training set is empty, every token is out of vocabulary.
    """

    def __init__(
        self,
        docs: DataFrame,
        held_out: Column,
        config: TrainingConfig = TrainingConfig(),
    ):
        flagged_docs = docs.select(
            "doc_id", F.coalesce(held_out, F.lit(True)).alias("held_out"), "text"
        )
        self.vocabulary = Vocabulary(flagged_docs.filter("NOT held_out"))
        self._encoded = self.vocabulary.encode(flagged_docs)
        self.states = _train_hmm(
            self._encoded.filter("NOT held_out"), self.vocabulary, config
        )

    def scores(self, eval_docs: DataFrame | None = None) -> DataFrame:
        """Score each of the model's own documents, or ``eval_docs`` (treated as held out) if given.

        ``score`` is the exact log10 probability of the whole text including its end token, and
        ``base_score`` is the smoothed unigram baseline. ``n_known`` is how many of the document's
        ``n_tokens`` occur in the training set, whose size is ``train_tokens``. A null or empty text
        consists of just the end token. Other columns are ignored.
        """
        vocabulary = self.vocabulary
        encoded = self._encoded
        if eval_docs is not None:
            encoded = vocabulary.encode(
                eval_docs.select("doc_id", F.lit(True).alias("held_out"), "text")
            )
        forward_udf = sliced_udf(
            partial(_log10_per_weight, self.states, vocabulary.masses),
            "double",
            _SCORED_AT_ONCE,
        )
        n_tokens = F.size("symbols").cast("bigint").alias("n_tokens")
        hmm_scores = encoded.select(
            "row_no",
            "doc_id",
            "held_out",
            n_tokens,
            forward_udf("symbols").alias("paths"),
        )
        total_weight = vocabulary.n_tokens + PSEUDO_COUNT * (vocabulary.n_distinct + 1)
        return hmm_scores.join(vocabulary.weights(encoded), "row_no").select(
            "doc_id",
            "held_out",
            "n_tokens",
            "n_known",
            F.lit(vocabulary.n_tokens).cast("bigint").alias("train_tokens"),
            (
                F.col("log_weight") - F.col("n_tokens") * F.log10(F.lit(total_weight))
            ).alias("base_score"),
            F.expr("log_weight + paths AS score"),
        )
