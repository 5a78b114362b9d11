"""Test token counts, and check BPE encoding against the tokenizers library and naive pairwise merging."""

import hashlib
import json
import math
import struct
from itertools import pairwise

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from matweave.llm import bpe, queries
from matweave.llm.backtracking import BacktrackingEncoder
from matweave.llm.token_counts import (
    length_histogram,
    length_quantiles,
    truncation_report,
)
from tests.llm.corpus import documents, sort_rows, make_edge_case_documents, sample
from tests.support import dataset, get_executed_plan, collect_rows

FRAGMENTS = [
    *(
        "<|endoftext|>",
        "<|ENDOFTEXT|>",
        "<|startoftext|>",
        "</w>",
        "'s",
        "'LL",
        "'",
        "The",
        "aB",
        "J̌",
    ),
    *(
        " ",
        "  ",
        "\n",
        "\t",
        "\x0b",
        "\x1c",
        "\x85",
        "\xa0",
        "́",
        "Σ",
        "İ",
        "ß",
        "1",
        "²",
        ".",
        ",",
        "!?",
        "😀",
    ),
]


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def codecs(request):
    path = bpe.vocabulary_path(request.param)
    return Tokenizer.from_file(str(path)), bpe.Encoder(path), bpe.Decoder(path)


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(str(bpe.vocabulary_path()))


def encode_token_ids(tokenizer, text) -> list[int]:
    return tokenizer.encode(text or "", add_special_tokens=False).ids


@settings(max_examples=300, deadline=None)
@given(
    st.lists(st.tuples(st.integers(0, 99), st.integers(0, 99)), max_size=14),
    st.text("ab", max_size=40),
)
def test_backtracking_matches_naive_bpe_for_any_vocabulary(merge_candidates, word):
    merges = []
    for left, right in merge_candidates:
        if (
            pair := (left % (len(merges) + 2), right % (len(merges) + 2))
        ) not in merges:
            merges.append(pair)
    tokens = ["ab".index(char) for char in word]
    while matches := [
        (merges.index(pair), pos)
        for pos, pair in enumerate(pairwise(tokens))
        if pair in merges
    ]:
        rank, pos = min(matches)
        tokens[pos : pos + 2] = [rank + 2]
    assert BacktrackingEncoder("ab", merges).encode(word) == tokens


@settings(max_examples=500, deadline=None)
@given(st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=5)).map("".join))
def test_encode_and_decode_match_reference_tokenizer(codecs, text):
    tokenizer, encoder, decoder = codecs
    encoded = encoder.listed(pa.array([text]))
    assert encoded.to_pylist() == [encode_token_ids(tokenizer, text)]
    assert decoder.texts(encoded).to_pylist() == [
        tokenizer.decode(encode_token_ids(tokenizer, text), skip_special_tokens=False)
    ]


def test_decoder_skips_null_and_out_of_vocabulary_ids(codecs):
    _, _, decoder = codecs
    ids = pa.array([None, [], [None, -1, 10**6, 0]], pa.list_(pa.int32()))
    assert decoder.texts(ids).to_pylist() == ["", "", "!"]


def test_round_trip_digests_match_reference_tokenizer(spark, library):
    def build_expected_row(doc_id, text):
        ids = encode_token_ids(library, text)
        payloads = (
            struct.pack(f"<{len(ids)}I", *ids),
            library.decode(ids, skip_special_tokens=False).encode(),
        )
        return (
            doc_id,
            len(ids),
            *(hashlib.sha256(payload).hexdigest() for payload in payloads),
        )

    result = queries.bpe_round_trip(spark, dataset("sf0.001"))
    doc_rows = collect_rows(sample(spark, scale="sf0.001").select("doc_id", "text"))
    assert get_executed_plan(result).count(
        "ArrowEvalPython"
    ) == 1 and "Exchange" not in get_executed_plan(result)
    assert sorted(collect_rows(result)) == sorted(
        build_expected_row(*row) for row in doc_rows
    )


def test_round_trip_preserves_columns_of_edge_case_rows(spark, library):
    docs = make_edge_case_documents(spark)
    vocab_path = bpe.vocabulary_path()
    rows = collect_rows(bpe.decode(bpe.encode(docs, vocab_path), vocab_path))
    assert sort_rows(row[:-2] for row in rows) == sort_rows(collect_rows(docs))
    for _, text, *_, ids, decoded in rows:
        assert (ids, decoded) == (
            encode_token_ids(library, text),
            library.decode(ids, skip_special_tokens=False),
        )


def test_encoder_rejects_unsupported_tokenizer_config(tmp_path):
    config = json.loads(bpe.vocabulary_path().read_text())
    config["model"]["ignore_merges"] = True
    (tmp_path / "other.json").write_text(json.dumps(config))
    with pytest.raises(ValueError):
        bpe.Encoder(tmp_path / "other.json")


def test_histogram_totals_quantiles_and_truncation_match_reference(spark, library):
    docs = make_edge_case_documents(spark)
    lengths = sorted(
        len(encode_token_ids(library, text))
        for (text,) in collect_rows(docs.select("text"))
    )
    histogram = length_histogram(docs, bpe.vocabulary_path())

    def get_truncation_stats(limit: int) -> tuple[int, int]:
        return sum(n > limit for n in lengths), sum(min(n, limit) for n in lengths)

    def build_expected_row(length: int) -> tuple:
        tail = [n for n in lengths if n >= length]
        cumulative_fraction = sum(n <= length for n in lengths) / len(lengths)
        counts = lengths.count(length), len(tail), sum(tail), len(lengths), sum(lengths)
        return length, *counts, cumulative_fraction, *get_truncation_stats(length)

    assert sorted(collect_rows(histogram)) == [
        build_expected_row(length) for length in sorted(set(lengths))
    ]
    limits = [0, 1, 100, 2048, 10**9]
    assert sorted(collect_rows(truncation_report(histogram, limits))) == [
        (n, sum(lengths), *get_truncation_stats(n)) for n in limits
    ]
    quantiles = dict(collect_rows(length_quantiles(histogram, [0, 0.5, 0.75, 1])))
    assert quantiles == {
        q: lengths[max(math.ceil(q * len(lengths)), 1) - 1] for q in quantiles
    }


def test_histogram_by_source_includes_null_source(spark):
    docs = documents(spark, ["a", "a b", "a", None], ["x", "x", None, None])
    histogram = length_histogram(docs, bpe.vocabulary_path(), by=["source"])
    actual = collect_rows(
        histogram.select("source", "n_tokens", "total_tokens", "truncated_total")
    )
    assert set(actual) == {
        ("x", 1, 3, 2),
        ("x", 2, 3, 3),
        (None, 0, 1, 0),
        (None, 1, 1, 1),
    }
