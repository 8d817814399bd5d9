"""One job per operator over the tables in a folder: ``(spark, sf_dir) -> DataFrame``.

``sf_dir`` holds ``documents.parquet``, ``pages.parquet`` and ``labels.parquet``.
Tokeniser files come from the folder that the environment variable ``TOKENIZER_DIR``
names, which must exist at the same path on every executor.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from paddock.llm import (byte_bpe, html_text, packing, pii, quality_classifier, quality_rules,
                         repeated_passages, simhash, token_counts, warc)
from paddock.session import new_workspace

SEQUENCE_TOKENS = 4096
END_ID = 1               # closes every packed document
QUALITY_THRESHOLD = 0.3  # documents below are rejected


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/documents.parquet")


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Main text of every page."""
    pages = spark.read.parquet(f"{sf_dir}/pages.parquet")
    found = html_text.extract_text(pages.select(F.struct("page_id", "url").alias("page"), "html"), "page")
    return found.select("page.*", "text", "n_chars")


def document_token_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Tokens of every document, and whether it exceeds a sequence."""
    return token_counts.token_counts(
        _documents(spark, sf_dir), tokenizer_file("piece_bpe_32k.model"), SEQUENCE_TOKENS)


def document_rule_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Text statistics of every document and whether the quality rules keep it."""
    return quality_rules.judged(_documents(spark, sf_dir).select("doc_id", "text")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")


def page_archive_manifest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Archive every page and list the records as read back."""
    return warc.archive_pages(spark.read.parquet(f"{sf_dir}/pages.parquet"), new_workspace(spark, "archives"))


def held_out(key: str = "doc_id") -> Column:
    """A fifth of all documents, by checksum of the key: never used for training."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % 5 == 0


def quality_model(docs: DataFrame, sf_dir: str) -> quality_classifier.Classifier:
    """The classifier fitted on the labelled documents that are not held out."""
    labels = docs.sparkSession.read.parquet(f"{sf_dir}/labels.parquet")
    return quality_classifier.train(docs, labels.where(~held_out()))


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality score of every document."""
    docs = _documents(spark, sf_dir)
    scored = quality_classifier.scores(docs, quality_model(docs, sf_dir), QUALITY_THRESHOLD)
    return scored.select("doc_id", held_out().alias("held_out"), "score", "predicted")


def packed_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Where every piece of every document lies in the training sequences."""
    return packing.packed_documents(
        _documents(spark, sf_dir), tokenizer_file("word_bpe_49k.json"), SEQUENCE_TOKENS, END_ID)


def document_personal_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Personal data in every document."""
    return pii.personal_data_digests(_documents(spark, sf_dir))


def document_components(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicate_classes(_documents(spark, sf_dir))


def document_byte_ids(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Digests of every document's ids and of the bytes they decode to."""
    return byte_bpe.round_trip_digests(_documents(spark, sf_dir), tokenizer_file("byte_bpe_multi_50k.tiktoken"))


def documents_without_repeats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Words of every document that repeat a passage of an earlier one, and a digest of the rest."""
    found = repeated_passages.without_repeats(_documents(spark, sf_dir))
    return found.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
