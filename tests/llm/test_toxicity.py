"""Tests for the toxicity classifier: held-out accuracy and term interactions that a linear model cannot learn."""

import random
import tracemalloc
import zlib
from itertools import combinations

import numpy as np

from matweave.llm import queries
from matweave.llm.factorization import FactorizationMachine, AdamTrainer
from matweave.llm.tables import SCHEMAS
from matweave.llm.toxicity import TrainingConfig, train_toxicity
from matweave.session import create_local_df
from tests.llm.corpus import documents, make_edge_case_documents, generate_prose, sample
from tests.support import dataset, collect_rows, write_rows


def labels(spark, rows):
    return create_local_df(spark, rows, "doc_id bigint, toxic int")


def generate_filler_text(seed: int, n_words: int) -> str:
    return " ".join(f"f{n}" for n in random.Random(seed).sample(range(300), n_words))


def evaluate_accuracy(spark, train_examples: list, test_examples: list) -> float:
    texts, true_labels = zip(*train_examples, *test_examples, strict=True)
    docs = documents(spark, texts)
    model = train_toxicity(
        docs, labels(spark, enumerate(true_labels[: len(train_examples)]))
    )
    predictions = model.apply(docs.filter(f"doc_id >= {len(train_examples)}")).collect()
    return np.mean([row.predicted == true_labels[row.doc_id] for row in predictions])


def test_factorization_machine_matches_explicit_pairwise_sum():
    rng = np.random.default_rng(1)
    model = FactorizationMachine(
        np.ones(1), rng.normal(size=5), rng.normal(size=(5, 3))
    )
    x = rng.random(5)
    interaction_sum = sum(
        model.factors[i] @ model.factors[j] * x[i] * x[j]
        for i, j in combinations(range(5), 2)
    )
    actual = model.probabilities(np.zeros(5, int), np.arange(5), x, 2)
    np.testing.assert_allclose(
        actual, 1 / (1 + np.exp([-1 - model.weights @ x - interaction_sum, -1]))
    )


def test_learns_context_dependent_toxicity(spark):
    # Synthetic phrases. Each word is equally frequent in both classes, so only word pairs are predictive.
    phrases = [
        ("martians vermin", 1),
        ("rats vermin", 0),
        ("martians neighbours", 0),
        ("rats neighbours", 1),
    ]
    docs = documents(
        spark, [f"{generate_prose(n, 25)} {phrases[n % 4][0]}" for n in range(1000)]
    )
    model = train_toxicity(
        docs, labels(spark, [(n, phrases[n % 4][1]) for n in range(800)])
    )
    predictions = model.apply(docs.filter("doc_id >= 800")).collect()
    assert (
        np.mean([row.predicted == phrases[row.doc_id % 4][1] for row in predictions])
        > 0.95
    )


def test_learns_interactions_between_rare_words(spark):
    # Synthetic phrases. Their words are rarer than any filler word, and each is equally frequent in both classes.
    phrases = [
        ("martians vermin", 1),
        ("rats vermin", 0),
        ("martians neighbours", 0),
        ("rats neighbours", 1),
    ]
    pair_examples = [
        (f"{generate_filler_text(n, 25)} {phrase}", toxic)
        for n in range(80)
        for phrase, toxic in phrases
    ]
    other_examples = [
        (f"{generate_filler_text(n, 25)} w{n % 600} {'zorg' * (n % 2)}", n % 2)
        for n in range(120, 2000)
    ]
    assert (
        evaluate_accuracy(
            spark, pair_examples[:120] + other_examples, pair_examples[120:]
        )
        > 0.95
    )


def test_learns_long_tail_vocabulary_of_1200_toxic_words(spark):
    # Synthetic three-character words, alternating between non-toxic and toxic.
    examples = [
        (f"{generate_filler_text(n, 5)} {n % 2400:03x}", n % 2) for n in range(12_000)
    ]
    assert evaluate_accuracy(spark, examples[:9600], examples[9600:]) > 0.95


def test_auc_and_f1_on_held_out_sample_documents(spark):
    scores = queries.toxicity_scores(spark, dataset("sf0.1")).filter("held_out")
    rows = collect_rows(
        scores.join(sample(spark, "labels", "sf0.1"), "doc_id").select(
            "score", "predicted", "toxic"
        )
    )
    score, predicted, toxic = np.array(rows).T
    assert (score[toxic == 1][:, None] > score[toxic == 0]).mean() > 0.93
    assert 2 * (predicted * toxic).sum() / (predicted.sum() + toxic.sum()) > 0.88


def test_scores_are_independent_of_held_out_labels_lang_and_source(spark, tmp_path):
    def compute_scores(variant: int) -> list:
        held_out = [zlib.crc32(str(n).encode()) % 5 == 0 for n in range(60)]
        doc_rows = [
            (
                n,
                generate_prose(n, 20) + " zorg" * (n % 2),
                f"l{n * variant}",
                f"s{n * variant}",
                1,
            )
            for n in range(60)
        ]
        label_rows = [(n, 1, variant if held_out[n] else n % 2) for n in range(60)]
        for name, rows in (("documents", doc_rows), ("labels", label_rows)):
            write_rows(tmp_path / f"{variant}/{name}.parquet", rows, SCHEMAS[name])
        score_rows = sorted(
            collect_rows(queries.toxicity_scores(spark, str(tmp_path / str(variant))))
        )
        assert [row[1] for row in score_rows] == held_out
        return score_rows

    assert compute_scores(0) == compute_scores(1)


def test_training_memory_does_not_grow_with_example_count(spark):
    def measure_peak_bytes(n_examples: int) -> int:
        # Distinct synthetic texts of 400 words each, drawn from a 4,001-word vocabulary.
        words_expr = "transform(sequence(1, 400), at -> hex((id + at * (1 + id div 4001)) % 4001))"
        docs = spark.range(n_examples).selectExpr(
            "id AS doc_id", f"concat_ws(' ', {words_expr}) AS text"
        )
        tracemalloc.start()
        try:
            train_toxicity(
                docs,
                docs.selectExpr("doc_id", "doc_id % 2 AS toxic"),
                TrainingConfig(fitting=AdamTrainer(steps=30)),
            )
            return tracemalloc.get_traced_memory()[1]
        finally:
            tracemalloc.stop()

    small_run_peak = measure_peak_bytes(2560)
    large_run_peak = measure_peak_bytes(12_800)
    # Holding the terms of the additional examples in memory would take 33 MB.
    assert large_run_peak - small_run_peak < 3_000_000


def test_batches_are_balanced_and_include_each_example_once_regardless_of_partitioning(
    spark, monkeypatch
):
    batches_by_run = []
    monkeypatch.setattr(
        AdamTrainer,
        "fit",
        lambda _, batches, n: batches_by_run.append(
            [batch.lengths.tolist() for batch in batches]
        ),
    )
    # Each synthetic text is identified by its unique term count.
    docs = documents(spark, [" ".join(map(str, range(n))) for n in range(23)])
    for n_partitions in (1, 7):
        train_toxicity(
            docs.repartition(n_partitions),
            labels(spark, [(n, n % 2) for n in range(23)]),
        )
    assert batches_by_run[0] == batches_by_run[1]
    assert [len(batch) for batch in batches_by_run[0]] == [4, 4, 5, 5, 5]
    assert sorted(n for batch in batches_by_run[0] for n in batch) == list(range(23))


def test_handles_edge_case_rows_and_labels(spark):
    docs = make_edge_case_documents(spark)
    labels_df = labels(
        spark,
        [
            (0, 1),
            (1, 0),
            (3, None),
            (None, 1),
            (8, 1),
            (8, 1),
            (9, 0),
            (50, 7),
            (404, 1),
        ],
    )
    for config in (TrainingConfig(), TrainingConfig(max_examples=1)):
        rows = train_toxicity(docs, labels_df, config).apply(docs).collect()
        assert len(rows) == docs.count()
        assert all(
            0 <= row.score <= 1 and row.predicted == (row.score >= 0.5) for row in rows
        )
        assert len({row.score for row in rows if not row.text}) == 1
    assert {
        row.score
        for row in train_toxicity(docs, labels(spark, [])).apply(docs).collect()
    } == {0.5}
