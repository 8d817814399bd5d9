"""From raw documents to packed training sequences.

``STAGES`` lists the steps.  Each takes (spark, docs, sf_dir), works on every row that
the step before kept, and returns the columns of ``documents``; the last returns the
place of every piece in the training sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from paddock.llm import packing, pii, quality_classifier, quality_rules, simhash
from paddock.llm.queries import END_ID, QUALITY_THRESHOLD, SEQUENCE_TOKENS, quality_model, tokenizer_file
from paddock.llm.texts import stored


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    rows = docs.select(F.struct(*docs.columns).alias("row"), "text")
    scored = quality_classifier.scores(rows, quality_model(docs, sf_dir), QUALITY_THRESHOLD, key="row")
    return scored.where("predicted = 1").select("row.*")


def drop_by_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that a quality rule rejects."""
    return quality_rules.apply_rules(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return simhash.without_near_duplicates(docs, shingle_words=3, distance=3)


def redact_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data by its kind and bring ``n_chars`` up to date."""
    clean = pii.redact(docs)
    return clean.withColumn("n_chars", F.coalesce(F.length("text"), F.col("n_chars")).cast(docs.schema["n_chars"].dataType))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise the documents and pack them into training sequences."""
    return packing.packed_documents(docs, tokenizer_file("word_bpe_49k.json"), SEQUENCE_TOKENS, END_ID)


STAGES = [
    ("quality classifier", drop_low_quality),
    ("quality rules", drop_by_rules),
    ("near-duplicates", drop_near_duplicates),
    ("personal data", redact_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each stage's result is written and read again."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
