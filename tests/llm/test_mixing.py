"""Tests for corpus mixing: hand-computed water-filling targets and document sampling."""

from collections import defaultdict

import pytest

from matweave.llm.mixing import CorpusMix, SizedCorpus, assign_cyclic_weights
from matweave.llm.queries import build_standard_mix
from matweave.session import create_local_df
from tests.llm.corpus import documents, sample, words
from tests.support import get_executed_plan, collect_rows


def weights(spark, **weight_by_source):
    return create_local_df(
        spark, weight_by_source.items(), "source string, weight double"
    )


def test_weights_cycle_in_code_point_order_with_nulls_last(spark):
    names = ["", "B", "a", "src10", "src2", "～", "😀", None]
    sources = create_local_df(
        spark, [[name] for name in reversed(names)], "source string"
    )
    assert dict(collect_rows(assign_cyclic_weights(sources, (5, 2, 1)))) == dict(
        zip(names, [5, 2, 1] * 3, strict=False)
    )


def test_redistributes_excess_budget_until_no_source_exceeds_cap(spark):
    docs = documents(spark, ["w " * n for n in (2, 15, 83, 0)], ["a", "b", "c", "d"])
    mix = CorpusMix(SizedCorpus(docs), weights(spark, a=5.0, b=2.0, c=1.0, d=5.0))
    actual = sorted(collect_rows(mix.report().select("source", "target", "taken")))
    assert actual == [("a", 6.0, 6), ("b", 45.0, 45), ("c", 49.0, 83), ("d", 0.0, 0)]


def test_budget_exceeding_all_caps_is_allocated_only_to_weighted_sources(spark):
    corpus = SizedCorpus(documents(spark, ["w w", "w w w"], ["a", "unweighted"]))
    mix = CorpusMix(corpus, weights(spark, a=1.0, absent=9.0), share=10, max_epochs=2)
    assert sorted(collect_rows(mix.report().select("target", "repeats"))) == [
        (0.0, 0),
        (4.0, 2),
    ]


def test_source_totals_are_within_half_a_document_of_target_regardless_of_partitioning(
    spark,
):
    report = build_standard_mix(sample(spark)).report()
    rows = report.collect()
    rows_by_source = defaultdict(list)
    for row in rows:
        rows_by_source[row.source].append(row)
    assert sum(
        source_rows[0].target for source_rows in rows_by_source.values()
    ) == pytest.approx(sum(row.size for row in rows))
    for source_rows in rows_by_source.values():
        assert (
            abs(sum(row.taken for row in source_rows) - source_rows[0].target)
            <= max(row.size for row in source_rows) / 2
        )
        assert max(row.repeats for row in source_rows) <= min(
            3, 1 + min(row.repeats for row in source_rows)
        )
    assert sorted(rows) == sorted(
        build_standard_mix(sample(spark).repartition(5)).report().collect()
    )
    assert "Python" not in get_executed_plan(report)
