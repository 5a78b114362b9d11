"""Tests for each pipeline stage on synthetic documents, and for all queries on empty tables."""

from collections import Counter

import pytest

import corpus_pipeline
from matweave.llm import queries
from matweave.llm.tables import SCHEMAS
from matweave.session import stage
from tests.llm.corpus import documents, make_edge_case_documents, generate_prose
from tests.support import collect_rows, write_rows

QUERIES = [
    queries.bpe_round_trip,
    queries.source_mix,
    queries.token_length_histogram,
    queries.language_model_scores,
    queries.embedding_near_dedup,
    queries.toxicity_scores,
    queries.quality_rules,
    queries.substring_dedup,
    queries.simhash_near_dedup,
    queries.html_main_text,
    corpus_pipeline.run,
]


def test_each_stage_transforms_previous_stage_output(spark):
    texts = [generate_prose(n, 200) for n in range(20)] + [generate_prose(20, 3000)]
    # Add synthetic low-quality text, an exact duplicate, a near duplicate, and a document that quotes another.
    texts += [
        generate_prose(21, 200).upper(),
        texts[0],
        texts[20] + " more",
        f"{generate_prose(24, 100)} {texts[1]}",
    ]
    docs = documents(spark, texts, ["rare"] + ["web"] * 24)
    results = [docs]
    for _, run_stage in corpus_pipeline.STAGES:
        results.append(stage(run_stage(spark, results[-1], "")))
    assert all(result.dtypes == docs.dtypes for result in results[:-1])

    filtered, doc_deduped, passage_deduped, mixed, encoded = (
        sorted(collect_rows(result)) for result in results[1:]
    )
    assert [row[0] for row in filtered] == [*range(21), 22, 23, 24]
    assert [row[0] for row in doc_deduped] == [*range(21), 24]
    assert (
        passage_deduped[:-1] == doc_deduped[:-1]
        and passage_deduped[-1][4] == len(passage_deduped[-1][1]) < len(texts[24]) / 2
    )
    assert Counter(row[0] for row in mixed)[0] == 3 and set(mixed) <= set(
        passage_deduped
    )
    assert [row[0] for row in encoded] == [row[0] for row in mixed]


def test_pipeline_handles_edge_case_rows(spark, tmp_path):
    make_edge_case_documents(spark).write.parquet(str(tmp_path / "documents.parquet"))
    rows = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {9, 50} <= {row.doc_id for row in rows} <= {9, 50, None}


@pytest.mark.parametrize(
    "query",
    [queries.language_model_scores, queries.toxicity_scores, queries.bpe_round_trip],
)
def test_queries_tolerate_invalid_utf8(spark, tmp_path, query):
    # Deliberately corrupted text.
    corrupt_docs = spark.range(9).selectExpr(
        "id AS doc_id", "concat('word', id, string(x'20C320FFFE41')) AS text"
    )
    corrupt_docs.write.parquet(str(tmp_path / "documents.parquet"))
    write_rows(
        tmp_path / "labels.parquet",
        [(n, 1, n % 2) for n in range(9)],
        SCHEMAS["labels"],
    )
    assert len(query(spark, str(tmp_path)).collect()) == 9


@pytest.mark.parametrize("query", QUERIES)
def test_queries_return_no_rows_for_empty_tables(spark, tmp_path, query):
    for name, schema in SCHEMAS.items():
        write_rows(tmp_path / f"{name}.parquet", [], schema)
    assert query(spark, str(tmp_path)).collect() == []
