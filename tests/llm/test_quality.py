"""Compare base counts with a pure-Python reference, and test filtering of clean and low-quality text."""

import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from matweave.llm.quality import (
    drop_low_quality,
    jensen_shannon_distance,
    build_quality_report,
)
from tests.llm.corpus import documents, sort_rows, generate_prose, sample, words
from tests.support import collect_rows

# Deliberately degraded texts that still pass the base rules.
LOW_QUALITY_TEXTS = [
    generate_prose(1, 200).upper(),
    generate_prose(2, 200).replace(" ", "### "),
    " ".join(str(n * 7919) for n in range(200)),
    " ".join(word for word in words(generate_prose(3, 300)) if len(word) > 4),
]


def expected_base_counts(text: str | None) -> tuple:
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    trigrams = list(zip(tokens, tokens[1:], tokens[2:], strict=False))
    trigram_counts = Counter(trigrams)
    n_repeated_tokens = len(
        {
            start + offset
            for start, trigram in enumerate(trigrams)
            if trigram_counts[trigram] > 1
            for offset in range(3)
        }
    )
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    base_failed = len(tokens) < 50 or 2 * n_repeated_tokens > len(tokens)
    return (
        len(tokens),
        sum(map(len, tokens)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated_tokens,
        base_failed,
    )


def assert_base_counts(report, docs) -> None:
    expected = [
        (doc_id, *expected_base_counts(text))
        for doc_id, text in collect_rows(docs.select("doc_id", "text"))
    ]
    assert sort_rows(row[:7] for row in report) == sort_rows(expected)


def test_jensen_shannon_distance_matches_known_values(spark):
    pairs = [
        ([1.0, 0.0], [1.0, 0.0]),
        ([1.0, 0.0], [0.0, 1.0]),
        ([1.0, 0.0], [0.5, 0.5]),
    ]
    actual = (
        spark.range(1)
        .select(*(jensen_shannon_distance(*map(F.lit, pair)) for pair in pairs))
        .first()
    )
    assert tuple(actual) == pytest.approx((0, 1, math.sqrt(1.5 - 0.75 * math.log2(3))))


def test_filter_agrees_with_sample_quality_labels(spark):
    report = build_quality_report(sample(spark)).collect()
    assert_base_counts(report, sample(spark))
    quality_labels = dict(
        collect_rows(sample(spark, "labels").select("doc_id", "quality"))
    )
    confusion_matrix = Counter(
        (quality_labels.get(row.doc_id), row.kept)
        for row in report
        if not row.base_failed
    )
    assert not any(row.kept for row in report if row.base_failed)
    assert confusion_matrix[1, False] <= 0.01 * confusion_matrix[1, True]
    assert confusion_matrix[0, True] <= 0.1 * confusion_matrix[0, False]


def test_reference_is_not_skewed_when_half_the_corpus_is_low_quality(spark):
    clean_texts = [generate_prose(seed, 60 + seed) for seed in range(100, 140)]
    filtered_docs = drop_low_quality(
        documents(spark, clean_texts + LOW_QUALITY_TEXTS + [LOW_QUALITY_TEXTS[1]] * 40)
    )
    assert sorted(doc_id for doc_id, *_ in collect_rows(filtered_docs)) == list(
        range(40)
    )


def test_keeps_heavily_duplicated_clean_text(spark):
    texts = [generate_prose(seed, 300) for seed in range(30)] + [
        generate_prose(30, 70)
    ] * 60
    assert all(
        row.kept for row in build_quality_report(documents(spark, texts)).collect()
    )


def test_common_word_selection_ignores_texts_failing_base_rules(spark):
    # Synthetic menu texts, all distinct and all below the minimum length.
    menu = " ".join(words(LOW_QUALITY_TEXTS[3][::-1])[:30])
    texts = (
        [generate_prose(seed, 200) for seed in range(100, 120)]
        + [LOW_QUALITY_TEXTS[3]]
        + [f"{menu} {n}" for n in range(30)]
    )
    assert sorted(
        row.doc_id for row in drop_low_quality(documents(spark, texts)).collect()
    ) == list(range(20))


def test_rejects_text_with_only_common_words(spark):
    # Synthetic filler: prose with its content words removed.
    filler = " ".join(word for word in words(generate_prose(5, 300)) if len(word) <= 4)
    report = build_quality_report(
        documents(
            spark, [generate_prose(seed, 200) for seed in range(100, 120)] + [filler]
        )
    ).collect()
    assert [(row.doc_id, row.base_failed) for row in report if not row.kept] == [
        (20, False)
    ]


def test_null_lang_text_is_not_checked_against_common_words_of_another_language(spark):
    texts = [generate_prose(seed, 400) for seed in range(20)] + [
        generate_prose(20, 400)[::-1].replace("a", "ä")
    ]
    docs = documents(spark, [*texts, LOW_QUALITY_TEXTS[0]]).withColumn(
        "lang", F.lit(None).cast("string")
    )
    assert [
        row.doc_id for row in build_quality_report(docs).collect() if not row.kept
    ] == [21]


def test_base_counts_handle_trigram_hash_collisions_and_threshold_boundaries(spark):
    # With this many distinct trigrams, about nine pairs collide on the 33 hash bits that are sorted first.
    texts = [" ".join(map(str, range(400_000))), "a a a a", "a b c a b c"]
    texts += [
        " ".join(map(str, [*range(n), *range(n_repeated)]))
        for n, n_repeated in ((49, 0), (50, 0), (45, 15), (44, 15))
    ]
    docs = documents(spark, texts)
    assert_base_counts(build_quality_report(docs).collect(), docs)
