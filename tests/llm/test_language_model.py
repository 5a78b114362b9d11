"""Compare HMM recursions with brute-force path enumeration, and scores with unigram counts."""

import math
from collections import Counter
from itertools import pairwise, product

import numpy as np
import pytest
from pyspark.sql import functions as F

from matweave.llm import queries, vocabulary
from matweave.llm.hmm import HiddenMarkovModel
from matweave.llm.language_model import LanguageModel, TrainingConfig, baum_welch_step
from matweave.session import create_local_df
from tests.llm.corpus import (
    ascii_lower,
    documents,
    sort_rows,
    make_edge_case_documents,
    generate_prose,
    words,
)
from tests.support import dataset, collect_rows

SEQUENCES = [[2], [0, 1, 1, 3, 2], [3, 0], [1, 1, 2]]
PACKED_SEQUENCES = np.concatenate(SEQUENCES), np.array(
    [len(sequence) for sequence in SEQUENCES]
)
MODEL = HiddenMarkovModel.from_counts(
    np.random.default_rng(1).gamma(1, 5, (4 + 3 + 1, 3))
)


def compute_path_probabilities(sequence) -> dict[tuple, float]:
    def compute_joint_probability(path: tuple) -> float:
        path_prior = (
            MODEL.initial[path[0]] * MODEL.transitions[path[:-1], path[1:]].prod()
        )
        return path_prior * MODEL.emissions[sequence, path].prod()

    return {
        path: compute_joint_probability(path)
        for path in product(range(3), repeat=len(sequence))
    }


def test_forward_recursion_sums_all_paths_and_does_not_underflow():
    expected = [
        math.log10(sum(compute_path_probabilities(sequence).values()))
        for sequence in SEQUENCES
    ]
    np.testing.assert_allclose(MODEL.log10_likelihoods(*PACKED_SEQUENCES), expected)
    assert (
        -20_000
        < MODEL.log10_likelihoods(np.arange(5000) % 4, np.array([5000]))[0]
        < -1000
    )


def test_expected_counts_match_path_enumeration():
    expected = np.zeros((8, 3))
    for sequence in SEQUENCES:
        path_probs = compute_path_probabilities(sequence)
        for path, prob in path_probs.items():
            for entry in (
                *zip(sequence, path, strict=True),
                *((4 + a, b) for a, b in pairwise(path)),
                (7, path[0]),
            ):
                expected[entry] += prob / sum(path_probs.values())
    np.testing.assert_allclose(
        MODEL.expected_counts(*PACKED_SEQUENCES)[0], expected, rtol=1e-5
    )


def test_distributed_baum_welch_step_matches_local_step(spark):
    sequences = create_local_df(
        spark, zip(SEQUENCES), "symbols array<smallint>"
    ).repartition(6)
    actual, log_likelihood = baum_welch_step(MODEL, sequences)
    expected = HiddenMarkovModel.from_counts(
        MODEL.expected_counts(*PACKED_SEQUENCES)[0]
    )
    assert log_likelihood == pytest.approx(
        MODEL.log10_likelihoods(*PACKED_SEQUENCES).sum()
    )
    np.testing.assert_allclose(actual.emissions, expected.emissions, rtol=1e-5)
    np.testing.assert_allclose(actual.transitions, expected.transitions, rtol=1e-5)


@pytest.mark.parametrize("n_carried", [400_000, 5], ids=["all carried", "most joined"])
def test_counts_and_base_scores_for_edge_case_rows(spark, monkeypatch, n_carried):
    monkeypatch.setattr(vocabulary, "MAX_CARRIED", n_carried)
    docs = make_edge_case_documents(spark)
    tokenized_docs = [
        (doc_id, doc_id in (None, 5, 50), [*words(ascii_lower(text)), None])
        for doc_id, text, *_ in collect_rows(docs)
    ]
    counts = Counter(
        token
        for _, held_out, tokens in tokenized_docs
        if not held_out
        for token in tokens
    )
    smoothed_total = counts.total() + 0.1 * (len(counts) + 1)
    expected = [
        (
            doc_id,
            held_out,
            len(tokens),
            sum(t in counts for t in tokens),
            counts.total(),
        )
        + (
            round(
                sum(math.log10((counts[t] + 0.1) / smoothed_total) for t in tokens), 4
            ),
        )
        for doc_id, held_out, tokens in tokenized_docs
    ]
    rows = collect_rows(LanguageModel(docs, F.col("doc_id").isin(5, 50)).scores())
    assert sort_rows((*row[:5], round(row[5], 4)) for row in rows) == sort_rows(
        expected
    )
    assert all(-math.inf < row[6] < 0 for row in rows)


def test_model_learns_word_order_and_probabilities_sum_to_at_most_one(spark):
    docs = documents(spark, ["a b " * n for n in (1, 2, 3)] * 2000).coalesce(2)
    model = LanguageModel(
        docs, F.lit(False), TrainingConfig(persistence=0, min_steps=10)
    )
    texts = [
        " ".join(tokens) for n in range(7) for tokens in product("ab", repeat=n)
    ] + [generate_prose(1, 4)]
    scores = {
        texts[row.doc_id]: row.score
        for row in model.scores(documents(spark, texts)).collect()
    }
    assert 0.5 < sum(10**score for score in scores.values()) <= 1
    assert (
        scores["a b a b"] > scores["b b a a"] + 1
        and scores["a b a b"] > scores[texts[-1]] + 8
    )


def test_model_outperforms_unigram_baseline_on_held_out_documents(spark):
    rows = (
        queries.language_model_scores(spark, dataset("sf0.01"))
        .filter("held_out")
        .collect()
    )
    gain_per_token = sum(row.score - row.base_score for row in rows) / sum(
        row.n_tokens for row in rows
    )
    assert len(rows) > 50 and gain_per_token > 0.3
