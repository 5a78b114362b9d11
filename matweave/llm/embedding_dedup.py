"""Near-duplicate detection for embeddings, using spherical-cap filters and exact cosine verification.

Identical vectors are first deduplicated into one node. Each node is list-decoded to its filters,
and its vector is shuffled only to filters shared with another node. Large filters are split into
tiles of bounded size, which are distributed across tasks. Each pair is counted only in its lowest
shared filter, so tiles emit link counts and a spanning forest instead of individual pairs.

Near-duplicates fall into the same filters. Members of a verified clique are compared only with the
filters' other members, never with each other, so the cost of a dense cluster is linear in its size.
"""

from collections.abc import Iterator
from dataclasses import astuple, dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matweave.functions.draws import choice
from matweave.functions.numeric import is_finite
from matweave.llm.batches import (
    to_list_array,
    flat,
    lengths_to_offsets,
    lengths_to_parent_indices,
    sliced_udf,
    iter_slices,
)
from matweave.llm.cap_filters import MAX_DIRECTIONS, build_product_code, normalize_rows
from matweave.llm.cliques import summarize_clique_edges, filter_clique_members
from matweave.llm.components import find_component_roots, with_components
from matweave.plans.skew import lookup_join
from matweave.session import ScratchTables, stage

# Target number of members per band. Each filter is split into bands, and a tile compares two bands.
BAND_SIZE = 512
# Below this filter size, pairwise comparison is cheaper than clique detection.
MIN_CROWD = 16

_MEMBERS_AT_ONCE = 4000
_VECTOR_KEY = ["digest", "check"]


@dataclass(frozen=True)
class SearchConfig:
    """Settings for the similarity search.

    Pairs with similarity of at least ``min_cosine`` are linked. ``recall`` is the probability of
    finding a pair exactly at that threshold; more similar pairs are more likely to be found.
    """

    min_cosine: float = 0.95
    recall: float = 0.997
    seed: int = 42

    def __post_init__(self):
        if not (0 < self.min_cosine < 1 and 0 < self.recall < 1):
            raise ValueError("min_cosine and recall must lie between 0 and 1")


class _FilterDecoder:
    """Maps vectors to filter ids. Every task derives the same product code per dimension from the seed."""

    def __init__(
        self, config: SearchConfig, n_vectors: int, common_dimension: int | None
    ):
        self._search = config
        self._n_vectors = n_vectors
        self._codes = {}
        if common_dimension:
            self._code(common_dimension)

    def _code(self, dimension: int):
        if dimension not in self._codes:
            self._codes[dimension] = build_product_code(
                dimension, self._n_vectors, *astuple(self._search)
            )
        return self._codes[dimension]

    def filters(self, vectors: pa.Array) -> pa.Array:
        values, lengths = flat(vectors)
        assignments = []
        for dimension in np.unique(lengths).tolist():
            mask = lengths == dimension
            matrix = normalize_rows(
                values[np.repeat(mask, lengths)].reshape(-1, dimension)
            )
            rows, filter_ids = self._code(dimension).decode(matrix)
            # Offset filter ids by dimension so vectors of different lengths are never compared.
            assignments.append(
                np.stack(
                    [
                        np.flatnonzero(mask)[rows],
                        filter_ids + dimension * MAX_DIRECTIONS,
                    ]
                )
            )
        rows, filter_ids = np.hstack(assignments)
        return to_list_array(
            filter_ids[np.argsort(rows, kind="stable")],
            np.bincount(rows, minlength=len(vectors)),
        )


def _find_tile_edges(
    vectors: np.ndarray,
    n_left: int,
    lower_filters: tuple[np.ndarray, np.ndarray],
    min_cosine: float,
):
    """Return the pairs in a tile that meet ``min_cosine`` and share none of their ``lower_filters``.

    The first ``n_left`` members are compared with the rest, or with each other if there are no others.
    """
    right_start = n_left % len(vectors)
    unit_vectors = normalize_rows(vectors)
    is_edge = unit_vectors[:n_left] @ unit_vectors[right_start:].T >= min_cosine
    if not right_start:
        is_edge = np.triu(is_edge, 1)
    if is_edge.any():
        filter_ids, lengths = lower_filters
        unique_ids, columns = np.unique(filter_ids, return_inverse=True)
        membership = np.zeros((len(vectors), len(unique_ids)), np.float32)
        membership[lengths_to_parent_indices(lengths), columns] = 1
        is_edge &= membership[:n_left] @ membership[right_start:].T == 0
    left, right = np.nonzero(is_edge)
    return left, right + right_start


def _verify_tiles(tiles: pa.Array, min_cosine: float) -> np.ndarray:
    """Return the node ids, link counts and tile-local component roots of each tile's linked members."""
    members = tiles.flatten()
    tile_offsets = lengths_to_offsets(tiles.value_lengths().to_numpy())
    nodes, copies, is_right = (
        members.field(name).to_numpy(False) for name in ("node", "copies", "is_right")
    )
    (values, dimensions), (lower_ids, n_lower) = flat(members.field("vector")), flat(
        members.field("lower")
    )
    value_offsets = lengths_to_offsets(dimensions)
    lower_offsets = lengths_to_offsets(n_lower)
    results = [np.empty((3, 0), np.int64)]
    for start, stop in zip(
        tile_offsets[:-1].tolist(), tile_offsets[1:].tolist(), strict=True
    ):
        tile, size = slice(start, stop), stop - start
        vectors = values[value_offsets[start] : value_offsets[stop]].reshape(size, -1)
        lower_filters = (
            lower_ids[lower_offsets[start] : lower_offsets[stop]],
            n_lower[tile],
        )
        left, right = _find_tile_edges(
            vectors, size - np.count_nonzero(is_right[tile]), lower_filters, min_cosine
        )
        if len(left):
            n_links = np.bincount(left, copies[tile][right], size) + np.bincount(
                right, copies[tile][left], size
            )
            roots = nodes[tile][find_component_roots(size, left, right)]
            results.append(
                np.stack([nodes[tile], n_links.astype(np.int64), roots])[:, n_links > 0]
            )
    return np.hstack(results)


def _explode_filters(nodes: DataFrame, id_col: str = "node") -> DataFrame:
    return nodes.select(id_col, F.explode("filters").alias("cap"))


def _assign_cliques(
    nodes: DataFrame, shared_caps: DataFrame, min_cosine: float, scratch: ScratchTables
) -> DataFrame:
    """Return the nodes that belong to a ``clique``. A node can only join the clique of its largest filter."""
    eligible = lookup_join(
        _explode_filters(nodes),
        shared_caps.filter(F.col("count") >= MIN_CROWD),
        ["cap"],
        ["node"],
    )
    candidates = eligible.groupBy("node").agg(
        F.max(F.struct("count", "cap")).cap.alias("clique")
    )
    return scratch.stage(
        filter_clique_members(nodes.join(candidates, "node"), min_cosine, scratch).drop(
            "vector"
        )
    )


def _plan_band_layouts(shared_caps: DataFrame, cliques: DataFrame) -> DataFrame:
    """Compute band counts for filters with pairs left to compare. The largest clique, ``inner``, gets its own bands."""
    clique_sizes = _explode_filters(cliques, "clique").groupBy("cap", "clique").count()
    largest_cliques = clique_sizes.groupBy("cap").agg(
        F.max(F.struct("count", "clique")).alias("largest")
    )
    n_inner = F.zeroifnull("largest.count")
    layouts = shared_caps.join(largest_cliques, "cap", "left").select(
        "cap",
        F.col("largest.clique").alias("inner"),
        F.ceil(n_inner / BAND_SIZE).alias("inner_bands"),
        F.ceil((F.col("count") - n_inner) / BAND_SIZE).alias("outer_bands"),
    )
    return layouts.filter("outer_bands > 0")


def _tiles(nodes: DataFrame, cliques: DataFrame, layouts: DataFrame) -> DataFrame:
    """Collect the ``members`` of each pair of bands in a filter, skipping pairs of two inner bands."""
    caps = F.collect_list(F.struct(*layouts.columns)).alias("caps")
    node_layouts = (
        lookup_join(_explode_filters(nodes), layouts, ["cap"], ["node"])
        .groupBy("node")
        .agg(caps)
    )
    is_inner = F.col("clique") == F.col("inner")
    n_inner = F.col("inner_bands")
    n_outer = F.col("outer_bands")
    # Treat a clique as a filter that sorts before all others, so tiles do not double-count its pairs.
    lower_filters = F.filter(
        F.array_append("caps.cap", -F.col("clique")),
        lambda filter_id: filter_id < F.col("cap"),
    )
    n_partners = F.when(is_inner, n_outer).otherwise(n_outer + n_inner)
    banded = (
        nodes.join(node_layouts, "node")
        .join(cliques.select("node", "clique"), "node", "left")
        .select("*", F.inline("caps"))
        .withColumn("lower", lower_filters)
        .withColumn(
            "band",
            F.when(is_inner, n_outer + choice(n_inner, "node")).otherwise(
                choice(n_outer, "node")
            ),
        )
        .withColumn("partner", F.explode(F.sequence(F.lit(0), n_partners - 1)))
    )
    tile_key = (
        F.col("cap"),
        F.least("band", "partner").alias("low"),
        F.greatest("band", "partner").alias("high"),
    )
    member = F.struct(
        F.expr("band > partner AS is_right"), "node", "copies", "vector", "lower"
    )
    partitioned = banded.select(*tile_key, member.alias("member")).repartition(
        "cap", "low", "high"
    )
    tiles = partitioned.groupBy("cap", "low", "high").agg(
        F.sort_array(F.collect_list("member")).alias("members")
    )
    has_pairs = (
        "low = high OR (NOT members[0].is_right AND element_at(members, -1).is_right)"
    )
    return tiles.filter(has_pairs).select("members")


def _verify_candidates(
    nodes: DataFrame, min_cosine: float, scratch: ScratchTables
) -> DataFrame:
    """Given nodes with ``filters``, return ``node``, ``n_links`` and ``root`` rows from every clique and tile."""

    def verify_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for tiles in iter_slices(batch["members"], _MEMBERS_AT_ONCE):
                yield pa.record_batch(
                    list(_verify_tiles(tiles, min_cosine)), ["node", "n_links", "root"]
                )

    shared_caps = scratch.stage(
        _explode_filters(nodes).groupBy("cap").count().filter("count > 1")
    )
    cliques = _assign_cliques(nodes, shared_caps, min_cosine, scratch)
    tiles = _tiles(
        nodes, cliques, scratch.stage(_plan_band_layouts(shared_caps, cliques))
    )
    return tiles.mapInArrow(
        verify_batches, "node bigint, n_links bigint, root bigint"
    ).union(summarize_clique_edges(cliques, scratch))


def _is_valid_vector(vector: Column) -> Column:
    all_finite = F.forall(vector, lambda x: F.coalesce(is_finite(x), F.lit(False)))
    return F.coalesce(all_finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def find_near_duplicate_vectors(
    embeddings: DataFrame, config: SearchConfig = SearchConfig()
) -> DataFrame:
    """Compute ``n_links``, ``component_id`` and ``kept`` for each row of ``vec_id`` and ``embedding``.

    ``n_links`` counts the other rows found to meet the cosine threshold. Similarity is computed in
    double precision, and pairs below the threshold are never linked. ``component_id`` is the smallest
    id in the connected component, and the row with that id is marked ``kept``.

    Null, empty and zero vectors, and vectors containing null or non-finite values, have no links.
    Vectors of different lengths are never linked. Identical valid vectors are always linked, including
    duplicate rows. A row with a null id can be linked but is not kept. Other columns are ignored.
    """
    vectors = embeddings.select("vec_id", F.col("embedding").alias("vector"))
    is_valid = _is_valid_vector(F.col("vector"))
    hashed = vectors.filter(is_valid).withColumns(
        {key: F.xxhash64(F.lit(key), "vector") for key in _VECTOR_KEY}
    )
    with ScratchTables(embeddings.sparkSession) as scratch:
        deduplicated = hashed.groupBy(*_VECTOR_KEY).agg(
            F.first("vector").alias("vector"), F.count("*").alias("copies")
        )
        n_vectors, dimension = vectors.agg(
            F.count("*"), F.mode(F.array_size("vector"), True)
        ).first()
        decode_udf = sliced_udf(
            _FilterDecoder(config, n_vectors, dimension).filters,
            "array<bigint>",
            1 << 18,
        )
        indexed = deduplicated.withColumn("node", F.monotonically_increasing_id())
        nodes = scratch.stage(indexed.withColumn("filters", decode_udf("vector")))
        links = scratch.stage(
            _verify_candidates(nodes.drop(*_VECTOR_KEY), config.min_cosine, scratch)
        )

        neighbor_counts = links.groupBy("node").agg(F.sum("n_links").alias("n_links"))
        n_links = F.expr("copies - 1 + nvl(n_links, 0) AS n_links")
        link_counts = nodes.join(neighbor_counts, "node", "left").select(
            *_VECTOR_KEY, "node", n_links
        )
        members = stage(
            lookup_join(
                hashed.drop("vector"),
                link_counts,
                _VECTOR_KEY,
                ["vec_id"],
                n_records=n_vectors,
            )
        )
        components = with_components(members, links.select("node", "root"), "vec_id")
    invalid_rows = vectors.filter(~is_valid).selectExpr(
        "vec_id", "0L AS n_links", "vec_id AS component_id"
    )
    result = components.select(invalid_rows.columns).union(invalid_rows)
    return result.withColumn("kept", F.expr("nvl(vec_id = component_id, false)"))
