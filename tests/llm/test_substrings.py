"""Test that substring deduplication keeps the first occurrence of each passage and leaves other text unchanged."""

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from matweave.llm.substrings import (
    Chunker,
    gear_hashes,
    remove_repeated_passages,
    find_repeated_passages,
)
from tests.llm.corpus import documents, generate_prose, sample, words
from tests.support import collect_rows

WORD = st.text("abcé", min_size=1, max_size=3)


def without(text: str, spans) -> str:
    for start, end in reversed(spans):
        text = text[:start] + text[end:]
    return text


def test_vectorized_gear_hashes_match_bytewise_rolling_hash():
    data = np.frombuffer(generate_prose(1, 40).encode(), np.uint8)
    rolling_hash, expected = 0, []
    for i in range(len(data)):
        rolling_hash = (2 * rolling_hash + int(gear_hashes(data[i : i + 1])[0])) % 2**16
        expected.append(rolling_hash)
    assert gear_hashes(data).tolist() == expected


@settings(max_examples=200, deadline=None)
@given(
    st.lists(WORD, min_size=51, max_size=51),
    st.lists(st.lists(WORD), min_size=4, max_size=4),
)
def test_51_word_passage_yields_shared_chunk_in_any_context(passage, contexts):
    first, second = (
        " ".join(prefix + passage + suffix).encode()
        for prefix, suffix in (contexts[:2], contexts[2:])
    )
    assert set(Chunker().chunks(first)[2]) & set(Chunker().chunks(second)[2])


def test_keeps_first_occurrence_of_repeated_passage(spark):
    passage = generate_prose(1, 80)
    texts = [
        f"{generate_prose(n, n)} é😀{n} {passage} {generate_prose(100 + n, 40)}"
        for n in range(2, 40)
    ]
    texts += [texts[0].replace(" ", "\n"), generate_prose(99, 300)]
    first_row, *later_rows, reflowed_row, unique_row = sorted(
        find_repeated_passages(documents(spark, texts)).collect()
    )
    assert (first_row.text, reflowed_row.text, unique_row.text) == (
        texts[0],
        "",
        texts[-1],
    )
    for row in later_rows:
        assert row.text == without(texts[row.doc_id], row.removed_spans)
        assert (
            row.removed_chars
            == len(texts[row.doc_id]) - len(row.text)
            > 0.6 * len(passage)
        )
        assert "é😀" in row.text and " ".join(words(passage)[30:50]) not in row.text
    assert reflowed_row.doc_id not in [
        row[0]
        for row in collect_rows(remove_repeated_passages(documents(spark, texts)))
    ]


def test_removes_only_repeated_text_and_detects_every_long_repeat_in_sample(spark):
    texts = dict(collect_rows(sample(spark).select("doc_id", "text")))
    hashes_by_size = {24: set(), 51: set()}
    for row in sorted(find_repeated_passages(sample(spark)).collect()):
        text, tokens = texts[row.doc_id], words(texts[row.doc_id])
        removed_positions = {
            i
            for start, end in row.removed_spans
            for i in range(len(words(text[:start])), len(words(text[:end])))
        }
        repeated_spans = {size: [] for size in hashes_by_size}
        for size, seen_hashes in hashes_by_size.items():
            for i in range(len(tokens) - size + 1):
                if (ngram_hash := hash(tuple(tokens[i : i + size]))) in seen_hashes:
                    repeated_spans[size].append(range(i, i + size))
                seen_hashes.add(ngram_hash)
        assert removed_positions <= set().union(*repeated_spans[24])
        assert all(removed_positions.intersection(span) for span in repeated_spans[51])
