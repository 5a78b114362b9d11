"""Small test corpora. All text defined here is synthetic."""

import random
import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matweave.llm.tables import SCHEMAS, read_corpus_table
from matweave.session import create_local_df
from tests.support import dataset

_STOP_WORDS = (
    "the of and to a in is that it for was on with as be by this are at from".split()
)
_SYLLABLES = "ba ke li mo nu ra se ti vo wu cha dre".split()
# Output and intermediate column names that could collide with columns in a caller's table.
_CONFLICTING_COLUMNS = (
    "row count node size score kept weight target words runs left draw id_key text_key source_key language "
    "component_id n_tokens held_out row_no symbols label vector _left_piece"
).split() + ["odd name", "a.b"]


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def generate_prose(seed: int, n_words: int) -> str:
    """Generate text with a realistic stop word ratio; the other words are random and mostly unique."""
    rng = random.Random(seed)
    stop_words = rng.choices(
        _STOP_WORDS, [1 / rank for rank in range(1, 21)], k=n_words
    )
    return " ".join(
        word if rng.random() < 0.35 else "".join(rng.choices(_SYLLABLES, k=4))
        for word in stop_words
    )


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "Two Words three\x1cfour\x85five",
    "ÉCOLE école İstanbul ΟΔΟΣ 中文 😀 \x00",
    "line\nline\n\n \nline \r\nline",
    "x" * 30_000,
    "again " * 5000,
    generate_prose(0, 30_000),
]


def documents(spark, texts, sources=None, ids=None) -> DataFrame:
    ids, sources = ids or range(len(texts)), sources or ["web"] * len(texts)
    rows = [
        (doc_id, text, "en", source, text and len(text))
        for doc_id, text, source in zip(ids, texts, sources, strict=True)
    ]
    return create_local_df(
        spark, [(*row[:4], row[4] or None) for row in rows], SCHEMAS["documents"]
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "*",
        *(
            F.lit(name).alias(name)
            for name in _CONFLICTING_COLUMNS
            if name not in df.columns
        ),
    )


def make_edge_case_documents(spark) -> DataFrame:
    """Build documents with edge-case text, nulls in every column, duplicate rows and IDs, and column name conflicts."""
    rows = [
        (doc_id, text, "en", "web", None) for doc_id, text in enumerate(EDGE_CASE_TEXTS)
    ]
    rows += [(50, generate_prose(50, 80), None, None, 1)] * 2 + [
        (50, generate_prose(51, 80), "en", "", 1)
    ]
    rows += [
        (None, generate_prose(52, 80), "en", "web", 1),
        (None, None, None, None, None),
    ]
    return with_conflicting_columns(create_local_df(spark, rows, SCHEMAS["documents"]))


def sample(spark, table: str = "documents", scale: str = "sf0.01") -> DataFrame:
    return read_corpus_table(spark, dataset(scale), table)


def sort_rows(rows) -> list:
    return sorted(map(tuple, rows), key=repr)


def find_connected_components(nodes, edges) -> dict:
    """Map each node to the smallest node in its connected component, using union-find."""
    parent = {node: node for node in nodes}

    def find(node):
        while parent[node] != node:
            node = parent[node]
        return node

    for edge in edges:
        min_root, max_root = sorted(map(find, edge))
        parent[max_root] = min_root
    return {node: find(node) for node in parent}
