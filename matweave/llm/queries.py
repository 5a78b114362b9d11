"""Predefined corpus queries. Each takes ``(spark, sf_dir)`` and processes a full table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matweave.llm import bpe, mixing, quality, simhash, substrings, token_counts
from matweave.llm.documents import held_out
from matweave.llm.embedding_dedup import SearchConfig, find_near_duplicate_vectors
from matweave.llm.html_text import extract_main_text
from matweave.llm.language_model import LanguageModel
from matweave.llm.tables import read_corpus_table
from matweave.llm.toxicity import train_toxicity

# Weights assigned round-robin to sources sorted by name.
SOURCE_WEIGHTS = (5, 2, 1)


def _read_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_corpus_table(spark, sf_dir, "documents")


def tokenize_documents(docs: DataFrame) -> DataFrame:
    """Return each document's packed ``token_ids``, token count, and SHA-256 of the IDs and decoded text."""
    return bpe.round_trip(docs.select("doc_id", "text"), bpe.vocabulary_path()).select(
        "doc_id",
        F.expr("length(token_ids) div 4 AS n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
        "token_ids",
    )


def build_standard_mix(docs: DataFrame) -> mixing.CorpusMix:
    """Build a corpus-sized mix using ``SOURCE_WEIGHTS``, capped at three epochs per source."""
    corpus = mixing.SizedCorpus(docs)
    return mixing.CorpusMix(
        corpus,
        mixing.assign_cyclic_weights(corpus.sources, SOURCE_WEIGHTS),
        share=1.0,
        max_epochs=3,
    )


def bpe_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Encode and decode each document, returning its token count and the digests of both forms."""
    return tokenize_documents(_read_documents(spark, sf_dir)).drop("token_ids")


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report how many words each document contributes to the standard mix."""
    return build_standard_mix(_read_documents(spark, sf_dir)).report()


def token_length_histogram(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count documents by token length, with totals, quantiles and the effect of each length as a context limit."""
    return token_counts.length_histogram(
        _read_documents(spark, sf_dir), bpe.vocabulary_path()
    )


def language_model_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's log probability under a hidden Markov model trained on 90% of the documents."""
    return LanguageModel(_read_documents(spark, sf_dir), held_out(10)).scores()


def embedding_near_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each vector's near-duplicate links, group and keep flag at a cosine similarity threshold of 0.95."""
    return find_near_duplicate_vectors(
        read_corpus_table(spark, sf_dir, "embeddings"), SearchConfig(min_cosine=0.95)
    )


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained without the labels of the 20% held-out split."""
    docs = _read_documents(spark, sf_dir).select("doc_id", "text")
    model = train_toxicity(
        docs, read_corpus_table(spark, sf_dir, "labels").filter(~held_out(5))
    )
    return model.apply(docs).select(
        "doc_id", held_out(5).alias("held_out"), "score", "predicted"
    )


def quality_rules(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's text statistics, distances from its language's references, and ``kept`` flag."""
    return quality.build_quality_report(_read_documents(spark, sf_dir))


def substring_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove passages that occur earlier in the corpus, returning each document and its removed spans."""
    return substrings.find_repeated_passages(_read_documents(spark, sf_dir))


def simhash_near_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's SimHash of four-word shingles and its group at a maximum Hamming distance of 4."""
    return simhash.find_near_duplicate_groups(
        _read_documents(spark, sf_dir), shingle_words=4, radius=4
    )


def html_main_text(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract each page's main content as plain text."""
    pages = read_corpus_table(spark, sf_dir, "pages")
    return extract_main_text(pages).select("page_id", "url", "text", "n_chars")
