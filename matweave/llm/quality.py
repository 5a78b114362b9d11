"""Filter documents by basic text statistics and by distance from per-language reference distributions.

Each document has two histograms: one over character classes, and one over the most common words of
its language, with a few consecutive ranks per bin and an extra bin for all other words. Each is
compared with the language's reference by Jensen-Shannon distance. The character histogram detects
symbol runs, all-caps text and numeric dumps. The word histogram detects keyword lists and menus.

References are estimated from the corpus itself and are robust to low-quality text: duplicates count
once, the character reference is a median, and the common words and their mean frequencies come from
documents that pass all other rules. Only DataFrame functions are used. Texts are shuffled only if
there are too many keys of duplicate and failed documents to broadcast.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from matweave.llm.documents import (
    ROW_KEY,
    join_lookup,
    named,
    row_key,
    text_or_empty,
    split_words,
)
from matweave.plans.skew import lookup_join
from matweave.session import stage

# Characters are binned as whitespace, lowercase or caseless letters, the first matching rare class, or other.
_WHITESPACE_AND_LOWERCASE = r"a-z\x20\x09-\x0D\p{Ll}\p{Lo}\p{Lm}\p{M}"
_RARE_CLASSES = {
    "capital": r"\p{Lu}\p{Lt}",
    "symbol": r"#*$%&|<>",
    "punctuation": r"\p{P}",
    "digit": r"\p{N}",
}
CHARACTER_BINS = ["space", "letter", *_RARE_CLASSES, "other"]

_REPEAT_WINDOW = 3
_PLAIN_WORD_PATTERN = r"^[\p{L}\p{M}]{1,30}$"


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for the quality rules. Distances use base-2 logarithms, so they range from 0 to 1."""

    min_words: int = 50
    max_repeat_percent: int = 50
    max_character_distance: float = 0.25
    max_word_distance: float = 0.2
    n_word_bins: int = 6
    words_per_bin: int = 4
    # Minimum sample sizes: a check passes if its histogram has fewer items or its reference fewer distinct documents.
    min_characters_to_judge: int = 200
    min_words_to_judge: int = 50
    min_reference_documents: int = 5
    # Short texts are noisy, so thresholds widen by this multiple of the divergence expected from sampling noise.
    chance_allowance: float = 2.5


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if a lambda references it for each element."""
    return F.transform(F.array(value), body)[0]


def _array_sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)


def jensen_shannon_distance(left: Column, right: Column) -> Column:
    """Return the Jensen-Shannon distance between two probability arrays that each sum to 1."""

    def kl_term(p: Column, q: Column) -> Column:
        return F.when(p > 0, p * F.log2(2 * p / (p + q))).otherwise(0.0)

    divergence = (
        _array_sum(F.zip_with(left, right, lambda p, q: kl_term(p, q) + kl_term(q, p)))
        / 2
    )
    return F.sqrt(F.abs(divergence))


def _class_counts(text: Column, classes: list[str]) -> Column:
    """Count characters by class. Each class is removed in turn, so later patterns scan less text."""
    if not classes:
        return F.array(F.length(text))
    return _let(
        F.regexp_replace(text, f"[{classes[0]}]++", ""),
        lambda remaining: F.array_prepend(
            _class_counts(remaining, classes[1:]), F.length(text) - F.length(remaining)
        ),
    )


def _character_counts(text: Column, words: Column) -> Column:
    """Count the characters in each of the ``CHARACTER_BINS``."""
    n_spaces = F.length(text) - F.length(F.array_join(words, ""))
    return _let(
        F.array_prepend(
            _class_counts(text, [_WHITESPACE_AND_LOWERCASE, *_RARE_CLASSES.values()]),
            n_spaces,
        ),
        lambda counts: F.array(
            counts[0],
            counts[1] - counts[0],
            *(counts[i] for i in range(2, len(CHARACTER_BINS))),
        ),
    )


def _common_word_counts(
    text: Column, common_words: Column, rules: QualityRules
) -> Column:
    """Count the words in each bin of the ranked ``common_words``.

    A regex costs half as much as a lambda per word. The words contain only letters and need no escaping.
    """
    padded = F.concat(F.lit(" "), text, F.lit(" "))
    pattern = F.concat(
        F.lit(r"\s("), F.array_join(common_words, "|"), F.lit(r")(?=\s)")
    )

    def count_by_word(matches: Column) -> Column:
        return F.transform(
            common_words,
            lambda word: F.size(matches) - F.size(F.array_remove(matches, word)),
        )

    def sum_by_bin(counts: Column) -> Column:
        width = rules.words_per_bin
        bins = (
            _array_sum(F.slice(counts, 1 + i * width, width))
            for i in range(rules.n_word_bins)
        )
        return F.array(*bins).cast("array<int>")

    return F.when(
        common_words.isNotNull(),
        _let(_let(F.regexp_extract_all(padded, pattern, 1), count_by_word), sum_by_bin),
    )


def _count_repeated_lines(text: Column) -> Column:
    lines = F.sort_array(
        F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    )
    return _let(
        lines,
        lambda sorted_lines: F.size(
            F.filter(sorted_lines, lambda x, i: x == F.get(sorted_lines, i - 1))
        ),
    )


def _filter_duplicates_by_key(
    values: Column, key: Callable[[Column], Column]
) -> Column:
    """Return the elements whose ``key`` occurs more than once. Elements must sort by that key first."""

    def keep_duplicates(sorted_values: Column) -> Column:
        def is_duplicate(value: Column, i: Column) -> Column:
            return key(value).isin(
                key(F.get(sorted_values, i - 1)), key(F.get(sorted_values, i + 1))
            )

        return F.filter(sorted_values, is_duplicate)

    return _let(F.sort_array(values), keep_duplicates)


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by duplicate trigrams, in O(n log n) for any text.

    Integers sort much faster than strings, so each trigram is first packed into one integer, with its
    hash in the high bits and its start index in the low bits. Only trigrams with matching hashes are
    then compared as strings.
    """

    def get_ngram(start: Column) -> list[Column]:
        return [words[start + offset] for offset in range(_REPEAT_WINDOW)]

    def unpack_ngram(packed: Column) -> Column:
        start = packed.bitwiseAND(2**31 - 1).cast("int")
        return F.struct(
            F.concat_ws(" ", *get_ngram(start)).alias("window"), start.alias("start")
        )

    starts = F.sequence(F.lit(0), F.size(words) - _REPEAT_WINDOW)
    hashed = F.transform(
        starts,
        lambda start: F.shiftleft(F.xxhash64(*get_ngram(start)), 31).bitwiseOR(start),
    )
    candidates = F.transform(
        _filter_duplicates_by_key(hashed, lambda packed: F.shiftright(packed, 31)),
        unpack_ngram,
    )
    duplicates = _filter_duplicates_by_key(
        candidates, lambda candidate: candidate.window
    )
    positions = F.transform(
        duplicates.start,
        lambda start: F.array(*(start + i for i in range(_REPEAT_WINDOW))),
    )
    return F.when(
        F.size(words) > _REPEAT_WINDOW, F.size(F.array_distinct(F.flatten(positions)))
    ).otherwise(0)


def _join_by_language(
    df: DataFrame, lookup: DataFrame, values_per_language: int
) -> DataFrame:
    """Left join a per-language lookup table, broadcasting it only if its total value count is small."""
    lookup = stage(lookup)
    return lookup_join(
        df, lookup, ["language"], ROW_KEY, "left", lookup.count() * values_per_language
    )


def _weight_trusted_texts(
    texts: DataFrame, profiles: DataFrame, is_trusted: Column
) -> DataFrame:
    """Return the trusted texts with a ``weight`` that sums to 1 across a text's duplicates in one language."""
    keys = ["language", "text_key"]
    weights = profiles.groupBy(*keys).agg(
        (F.bool_and(is_trusted).cast("int") / F.count("*")).alias("weight")
    )
    weight_overrides = stage(weights.filter("weight < 1"))
    return (
        lookup_join(texts, weight_overrides, keys, ["id_key"], "left")
        .fillna(1.0, "weight")
        .filter("weight > 0")
    )


def _find_common_words(texts: DataFrame, n_words: int) -> DataFrame:
    """Return the top ``n_words`` alphabetic words per language, by descending document frequency."""
    doc_words = texts.select(
        "language",
        "weight",
        F.explode(F.array_distinct(split_words(F.col("text")))).alias("word"),
    )
    doc_freqs = doc_words.groupBy("language", "word").agg(
        F.rint(F.sum("weight")).alias("count")
    )
    # Referencing the count prevents predicate pushdown, so the regex runs on distinct words only.
    alphabetic_words = doc_freqs.filter(
        F.col("count") * F.col("word").rlike(_PLAIN_WORD_PATTERN).cast("int") > 1
    )
    # Spark applies the rank limit within each partition before shuffling by language.
    rank = F.row_number().over(
        Window.partitionBy("language").orderBy(F.desc("count"), "word")
    )
    top_words = alphabetic_words.withColumn("rank", rank).filter(
        F.col("rank") <= n_words
    )
    return top_words.groupBy("language").agg(
        F.expr("sort_array(collect_list(struct(rank, word))).word AS common")
    )


def _build_profiles(texts: DataFrame, rules: QualityRules) -> DataFrame:
    """Compute basic text statistics and the character histogram for each row."""
    text = F.col("text")

    def compute_stats(words: Column) -> Column:
        return F.struct(
            F.size(words).cast("bigint").alias("n_words"),
            F.length(text).cast("bigint").alias("n_characters"),
            _count_repeated_lines(text).cast("bigint").alias("n_dup_lines"),
            _count_repeated_words(words).cast("bigint").alias("n_repeat_words"),
            _character_counts(text, words).alias("character_counts"),
        )

    def get_bin_count(bin_name: str) -> Column:
        return F.col("character_counts")[CHARACTER_BINS.index(bin_name)].cast("bigint")

    stats = texts.select(
        "doc_id",
        *ROW_KEY,
        "language",
        F.inline(F.transform(F.array(split_words(text)), compute_stats)),
    )
    too_repetitive = 100 * F.col("n_repeat_words") > rules.max_repeat_percent * F.col(
        "n_words"
    )
    return stats.withColumns(
        {
            "word_chars": F.col("n_characters") - get_bin_count("space"),
            "n_symbols": get_bin_count("symbol"),
            "base_failed": (F.col("n_words") < rules.min_words) | too_repetitive,
        }
    )


def _with_word_counts(
    profiles: DataFrame, texts: DataFrame, is_trusted: Column, rules: QualityRules
) -> DataFrame:
    """Add the histogram over the most common words in trusted texts. The last bin counts all other words."""
    texts_with_lang = texts.filter("language.lang IS NOT NULL")
    n_common = rules.n_word_bins * rules.words_per_bin
    common_words = _find_common_words(
        _weight_trusted_texts(texts_with_lang, profiles, is_trusted), n_common
    )
    keys = [*ROW_KEY, "language"]
    counts = _common_word_counts(F.col("text"), F.col("common"), rules)
    histograms = stage(
        _join_by_language(texts_with_lang, common_words, n_common)
        .select(*keys, counts.alias("word_counts"))
        .distinct()
    )
    n_other_words = (F.col("n_words") - _array_sum("word_counts")).cast("int")
    joined = profiles.join(histograms.hint("merge"), keys, "left")
    return joined.withColumn(
        "word_counts", F.array_append("word_counts", n_other_words)
    )


@dataclass(frozen=True)
class _HistogramCheck:
    """An outlier check that reads ``<name>_counts`` and adds ``<name>_distance`` and ``<name>_failed``."""

    name: str
    n_bins: int
    typical: Callable[[Column], Column]
    max_distance: float
    min_items: int

    def apply(
        self, profiles: DataFrame, is_trusted: Column, rules: QualityRules
    ) -> DataFrame:
        n_items = F.col(f"n_{self.name}s")
        freqs = F.when(
            n_items > 0,
            F.transform(f"{self.name}_counts", lambda count: count / n_items),
        )
        samples = (
            profiles.filter(is_trusted)
            .select("language", "text_key", freqs.alias("shares"))
            .dropna()
            .distinct()
        )
        bins = F.array(*(self.typical(F.col("shares")[i]) for i in range(self.n_bins)))
        lang_stats = samples.groupBy("language").agg(
            bins.alias("bins"), F.count("*").alias("n_examples")
        )
        eligible = lang_stats.filter(
            (F.col("n_examples") >= rules.min_reference_documents)
            & (_array_sum("bins") > 0)
        )
        references = eligible.select(
            "language",
            F.transform("bins", lambda x: x / _array_sum("bins")).alias("reference"),
        )

        distance = F.col(f"{self.name}_distance")
        expected_divergence = F.try_divide(
            F.lit((self.n_bins - 1) / (8 * math.log(2))), n_items
        )
        is_outlier = distance > F.sqrt(
            self.max_distance**2 + rules.chance_allowance * expected_divergence
        )
        return (
            _join_by_language(profiles, references, self.n_bins)
            .withColumn(
                f"{self.name}_distance",
                jensen_shannon_distance(freqs, F.col("reference")),
            )
            .withColumn(
                f"{self.name}_failed",
                F.coalesce((n_items >= self.min_items) & is_outlier, F.lit(False)),
            )
            .drop("reference")
        )


def _apply_quality_rules(docs: DataFrame, rules: QualityRules) -> DataFrame:
    def quantized_median(freq: Column) -> Column:
        """Return the exact median in thousandths. Rounding bounds the aggregate to one counter per thousandth."""
        return F.median(F.rint(freq * 1000))

    character_check = _HistogramCheck(
        "character",
        len(CHARACTER_BINS),
        quantized_median,
        rules.max_character_distance,
        rules.min_characters_to_judge,
    )
    word_check = _HistogramCheck(
        "word",
        rules.n_word_bins + 1,
        F.avg,
        rules.max_word_distance,
        rules.min_words_to_judge,
    )
    language = F.struct("lang").alias("language")
    texts = docs.select(
        "doc_id", *named(row_key()), language, text_or_empty().alias("text")
    )
    results = character_check.apply(
        stage(_build_profiles(texts, rules)), F.expr("NOT base_failed"), rules
    )
    is_trusted = F.expr("NOT (base_failed OR character_failed)")
    results = word_check.apply(
        _with_word_counts(results, texts, is_trusted, rules), is_trusted, rules
    )
    return results.withColumn(
        "kept", F.expr("NOT (base_failed OR character_failed OR word_failed)")
    )


def build_quality_report(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return text statistics, both distances and a ``kept`` flag per row of ``doc_id``, ``text`` and ``lang``.

    - ``word_chars`` counts code points in words, and ``n_symbols`` counts characters in ``#*$%&|<>``.
    - ``n_dup_lines`` counts non-blank lines that duplicate an earlier line.
    - ``n_repeat_words`` counts words covered by trigrams that occur more than once.
    - ``base_failed`` flags texts with too few words (including null and empty) or too many repeated ones.

    Rows with a null ``lang`` may be in any language, so they skip the word check and their character
    histograms are compared only with each other. Without a reference, the distance is null and the
    check passes. Ties between common words are broken by code point. Duplicate rows are each reported,
    empty input gives empty output, and other columns are ignored.
    """
    count_cols = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    return _apply_quality_rules(docs, rules).select(
        "doc_id",
        *count_cols,
        "base_failed",
        "kept",
        "character_distance",
        "word_distance",
    )


def drop_low_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows that ``build_quality_report`` flags as ``kept``, with all their columns."""
    join_keys = row_key() | {"language": F.struct("lang")}
    rejected_keys = stage(
        _apply_quality_rules(docs, rules)
        .filter("NOT kept")
        .select(*join_keys)
        .distinct()
    )
    return join_lookup(docs, rejected_keys, join_keys, "left_anti").select("row.*")
