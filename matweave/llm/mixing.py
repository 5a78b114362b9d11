"""Mix corpus sources to target weights, with a cap on how often any document is repeated.

Targets are computed by capped water-filling. Each source contributes all its documents once per
full epoch, plus a prefix of its documents in seeded random order for the partial epoch. The plan
has one row per source, so it can be applied without measuring the texts again. Only DataFrame
functions are used.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matweave.functions.draws import uniform
from matweave.functions.numeric import sum_or_zero
from matweave.llm.documents import join_lookup, text_or_empty, split_words
from matweave.plans.running import with_running_totals
from matweave.plans.skew import lookup_join
from matweave.session import stage


def _source_join_key() -> Column:
    """Return a null-safe join key, so documents with a null source form their own group."""
    return F.struct("source")


def _sampling_key(seed: int) -> Column:
    """Return a seeded sort key between 0 and 1 from ``doc_id``, or from the text hash if the ID is null."""
    return uniform(F.lit(seed), F.coalesce("doc_id", F.xxhash64("text")))


def _repeat_count(sampling_key: Column) -> Column:
    return F.col("whole_epochs") + (sampling_key <= F.col("last_draw")).cast("bigint")


def assign_cyclic_weights(sources: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Assign ``weights`` round-robin to distinct sources, sorted by code point with nulls last."""
    order = F.asc_nulls_last("source")
    partitioned = sources.select("source").repartitionByRange(order)
    bucketed = stage(
        partitioned.select(
            "source", F.spark_partition_id().alias("band"), F.lit(1).alias("one")
        )
    )
    ranked = with_running_totals(bucketed, [], F.col("band"), [order], {"rank": "one"})
    weight_index = F.pmod(F.col("rank") - 1, len(weights)).cast("int")
    return ranked.select(
        "source",
        F.lit([float(weight) for weight in weights])[weight_index].alias("weight"),
    )


def water_fill(sources: DataFrame, budget: float, max_epochs: float) -> DataFrame:
    """Add ``target``: each source's share of ``budget`` by ``weight``, capped at ``max_epochs`` times its size.

    Each iteration caps the sources that exceed their limit at the current level and raises the level
    for the rest, until no more are capped. If the budget exceeds the sum of the caps, every source
    with a positive weight gets its cap.
    """
    cap = F.col("source_size") * float(max_epochs)
    weight = F.col("weight")
    level, prev_n_capped = 0.0, -1
    while True:
        is_capped = weight * level > cap
        n_capped, capped_words, uncapped_weight = sources.agg(
            F.count_if(is_capped),
            sum_or_zero(F.when(is_capped, cap)),
            sum_or_zero(F.when(~is_capped, weight)),
        ).first()
        if n_capped == prev_n_capped or not uncapped_weight:
            return sources.withColumn("target", F.least(cap, weight * level))
        level = max(level, (budget - capped_words) / uncapped_weight)
        prev_n_capped = n_capped


class SizedCorpus:
    """A corpus with word counts per document and ``source``. ``sources`` holds each ``source_size``.

    A null text has size 0, and a null source is treated as its own source. Rows with the same ID
    each contribute their own size and are sampled the same number of times.
    """

    def __init__(self, docs: DataFrame, seed: int = 42):
        self.docs, self.seed = docs, seed
        n_words = F.size(split_words(text_or_empty())).cast("bigint")
        doc_sizes = stage(
            docs.select(
                "doc_id",
                "source",
                n_words.alias("size"),
                _sampling_key(seed).alias("draw"),
            )
        )
        self.sources = stage(
            doc_sizes.groupBy("source").agg(
                F.sum("size").alias("source_size"), F.count("*").alias("n_documents")
            )
        )
        self._sizes = doc_sizes.withColumn("source_key", _source_join_key()).drop(
            "source"
        )

    def sizes_with(self, source_lookup: DataFrame) -> DataFrame:
        """Join each document's ``doc_id``, ``size`` and ``draw`` to its row in ``source_lookup``."""
        return lookup_join(
            self._sizes,
            source_lookup.withColumn("source_key", _source_join_key()),
            ["source_key"],
            ["draw"],
        )


class CorpusMix:
    """A document sampling plan that mixes sources according to ``weights`` (``source``, ``weight``).

    ``share`` is the output size as a multiple of the corpus size. Sources without a positive weight
    are excluded, and multiple weights for one source are summed. Each source's sampled word count is
    within half a document of its target, and the same seed gives the same mix on any cluster.
    """

    def __init__(
        self,
        corpus: SizedCorpus,
        weights: DataFrame,
        share: float = 1.0,
        max_epochs: float = 3,
    ):
        if share < 0 or max_epochs < 0:
            raise ValueError("share and max_epochs must not be negative")
        self._corpus = corpus
        sizes_and_weights = corpus.sources.unionByName(
            weights.select("source", "weight"), allowMissingColumns=True
        )
        weighted_sources = stage(
            sizes_and_weights.groupBy("source")
            .agg(
                F.max("source_size").alias("source_size"),
                F.max("n_documents").alias("n_documents"),
                F.greatest(F.sum("weight"), F.lit(0.0)).cast("double").alias("weight"),
            )
            .filter("n_documents > 0")
        )
        budget = share * weighted_sources.agg(sum_or_zero("source_size")).first()[0]
        whole_epochs = F.zeroifnull(F.floor(F.try_divide("target", "source_size")))
        targets = water_fill(weighted_sources, budget, max_epochs).withColumn(
            "whole_epochs", whole_epochs
        )
        with_cutoffs = targets.withColumn("source_key", _source_join_key()).join(
            self._cuts(targets), "source_key", "left"
        )
        self.plan = stage(with_cutoffs.drop("source_key").fillna({"last_draw": 0.0}))

    def _cuts(self, targets: DataFrame) -> DataFrame:
        """Return each source's cutoff: the largest ``draw`` whose document midpoint is in the partial epoch."""
        bucket = F.floor(F.col("draw") * F.sqrt("n_documents"))
        running_totals = with_running_totals(
            self._corpus.sizes_with(targets),
            ["source_key"],
            bucket,
            ["draw", "size"],
            {"through": "size"},
        )
        sampled = running_totals.filter(
            "through - size / 2 < target - whole_epochs * source_size"
        )
        return sampled.groupBy("source_key").agg(F.max("draw").alias("last_draw"))

    def report(self) -> DataFrame:
        """Return each document's ``size``, its source's size and ``target``, and its sampled words (``taken``)."""
        doc_repeats = self._corpus.sizes_with(self.plan).withColumn(
            "repeats", _repeat_count(F.col("draw"))
        )
        sampled_words = F.expr("size * repeats AS taken")
        return doc_repeats.select(
            "doc_id",
            "size",
            "source_size",
            "target",
            sampled_words,
            "repeats",
            "source",
        )

    def documents(self) -> DataFrame:
        """Return the mixed corpus: each input row, with all its columns, once per time it is sampled."""
        plan = self.plan.select(
            _source_join_key().alias("source_key"), "whole_epochs", "last_draw"
        )
        docs_with_plan = join_lookup(
            self._corpus.docs, plan, {"source_key": _source_join_key()}, "inner"
        )
        repeats = _repeat_count(_sampling_key(self._corpus.seed)).cast("int")
        copies = F.explode(F.array_repeat(F.lit(0), repeats))
        return (
            docs_with_plan.select("*", "row.doc_id", "row.text")
            .select("row", copies)
            .select("row.*")
        )
