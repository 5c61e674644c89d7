"""The operators applied to whole tables: each query takes ``(spark, root)``, where ``root``
holds the tables as ``<root>/<name>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm import (
    adaptive_scan, byte_pairs, chat_format, fingerprints, language_model, lexical_search, ngram_join, packing,
    quality_classifier, quality_rules, token_counts, token_files, whitening,
)
from starloom.llm.vocabulary import vocabulary_file
from starloom.session import scratch_path
from starloom.tables import read_table


def byte_pair_digests(spark: SparkSession, root: str) -> DataFrame:
    """Every document encoded with the multilingual ranks and decoded again: number of tokens,
    and SHA-256 of the ids and of the decoded bytes."""
    return byte_pairs.token_digests(read_table(spark, root, "documents"),
                                    vocabulary_file("byte_bpe_multi_50k.tiktoken"))


def token_file_contents(spark: SparkSession, root: str) -> DataFrame:
    """Token files of all documents, written and read back: where each document starts, its
    length and the checksum of its ids."""
    files = token_files.write_token_files(
        read_table(spark, root, "documents"), scratch_path(spark, "tokens"),
        vocabulary_file("byte_bpe_50k.json"), end_id=2)
    return token_files.read_token_counts(spark, files)


def document_quality_ledger(spark: SparkSession, root: str) -> DataFrame:
    """Every document's measurements, failed rules and the verdicts of two policies."""
    ledger = quality_rules.rule_ledger(read_table(spark, root, "documents"))
    return ledger.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        (~quality_rules.passes(quality_rules.BASE_POLICY)).alias("base_failed"),
        quality_rules.passes(quality_rules.FULL_POLICY).alias("kept"), "failed_rules")


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """All documents packed into sequences of 2,048 tokens."""
    return packing.pack_documents(read_table(spark, root, "documents"),
                                  vocabulary_file("word_bpe_49k.json"), end_id=0, capacity=2048)


def unigram_token_counts(spark: SparkSession, root: str) -> DataFrame:
    """Words and tokens of every document under a unigram segmentation."""
    return token_counts.count_tokens(read_table(spark, root, "documents"),
                                     vocabulary_file("piece_bpe_32k.model"))


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """Every document's probability of good quality, learned from labels outside a third of the
    documents, which is held out."""
    docs = read_table(spark, root, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    weights = quality_classifier.train(docs, read_table(spark, root, "labels"), ~held_out)
    score = quality_classifier.scores(weights)(F.col("text"))
    return (docs.select("doc_id", held_out.alias("held_out"), score.alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.5).cast("int")))


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """Documents that share four fifths of their five-word shingles, directly or through
    others, by the smallest id of their group."""
    return ngram_join.similar_groups(read_table(spark, root, "documents"))


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The 20 nearest vectors found for every twentieth one, by inner product."""
    return adaptive_scan.nearest(read_table(spark, root, "embeddings"), F.col("vec_id") % 20 == 0, 20)


def rendered_conversations(spark: SparkSession, root: str) -> DataFrame:
    """All conversations with their turns repaired and rendered for chat training."""
    return chat_format.render_conversations(read_table(spark, root, "conversations"))


def document_likelihoods(spark: SparkSession, root: str) -> DataFrame:
    """Log10 probabilities of all documents by a language model that learns from six sevenths of
    them; the others are held out."""
    docs = read_table(spark, root, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 7 == 2
    scored = language_model.score_documents(docs, ~held_out)
    return scored.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known",
                         "train_tokens", "base_score", "score")


def item_matches(spark: SparkSession, root: str) -> DataFrame:
    """The ten documents that match each benchmark item's words best."""
    index = lexical_search.build_index(read_table(spark, root, "documents"), scratch_path(spark, "index"))
    return lexical_search.search(index, read_table(spark, root, "benchmark"), 10)


def similar_fingerprint_groups(spark: SparkSession, root: str) -> DataFrame:
    """Every document's fingerprint and the smallest id of its group of similar fingerprints."""
    found = fingerprints.similar_fingerprints(read_table(spark, root, "documents"))
    digits = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return found.withColumn("fingerprint", digits)


def whitened_vectors(spark: SparkSession, root: str) -> DataFrame:
    """All vectors on the 32 axes of most variance, scaled to variance 1."""
    usable = whitening.usable_vectors(read_table(spark, root, "embeddings"), steps=64)
    fitted = whitening.fit(usable, steps=64, most=32)
    if fitted is None:
        empty = spark.createDataFrame([], whitening.WHITENED_SCHEMA)
        return _with_error(empty, 0.0)
    return _with_error(whitening.whiten(usable, fitted), whitening.identity_error(usable, fitted))


def _with_error(whitened: DataFrame, error: float) -> DataFrame:
    return whitened.withColumn("deviation", F.col("deviation").cast("long")).withColumn(
        "identity_error", F.lit(error))
