"""MinHash fingerprints of documents and near-duplicate pairs.

Every word shingle is hashed by many universal hash functions; the smallest value
of each goes into the signature.  The share of equal values estimates the Jaccard
similarity of two shingle sets.  Candidates come from joins on signature bands and
are verified on the shingles themselves.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, functions as F, types as T

from paddock.llm.texts import Memo, map_texts, stored

PERMUTATIONS = 128
SHINGLE_WORDS = 5
BAND_ROWS = 5  # 25 bands: pairs at 0.8 share one with a probability over 0.9999
BLOCK = 1_024  # shingles hashed at a time

_RANDOM = np.random.default_rng(20240607)
# h -> (a * h + b) mod 2^32 with odd a permutes the 32-bit numbers.
FACTORS = _RANDOM.integers(0, 1 << 32, PERMUTATIONS, np.uint32) | np.uint32(1)
OFFSETS = _RANDOM.integers(0, 1 << 32, PERMUTATIONS, np.uint32)
PLACES = _RANDOM.integers(0, 1 << 64, SHINGLE_WORDS, np.uint64) | np.uint64(1)

_WORDS = Memo(xxhash.xxh64_intdigest)


def shingles(text: str) -> np.ndarray:
    """A 64-bit hash for each run of five words; shorter texts are one shingle and a
    text without words has none."""
    words = text.split()
    hashes = np.fromiter(map(_WORDS.__getitem__, words), np.uint64, len(words))
    count = max(1, len(words) - SHINGLE_WORDS + 1) if words else 0
    out = np.zeros(count, np.uint64)
    for place, factor in enumerate(PLACES[:len(words)]):
        part = hashes[place:place + count] * factor
        out += part ^ (part >> np.uint64(29))
    return out


def signature(text: str) -> np.ndarray:
    """128 values of 16 bits; all zero for a text without words."""
    found = shingles(text)
    if not len(found):
        return np.zeros(PERMUTATIONS, "<u2")
    found = (found >> np.uint64(32)).astype(np.uint32)
    least = np.full(PERMUTATIONS, np.iinfo(np.uint32).max, np.uint32)
    for start in range(0, len(found), BLOCK):
        hashed = found[start:start + BLOCK, None] * FACTORS
        hashed += OFFSETS
        np.minimum(least, hashed.min(axis=0), out=least)
    # The smallest values of large sets all begin with zeros: mix before cutting.
    return ((least * FACTORS[0]) >> np.uint32(16)).astype("<u2")


def signatures(docs: DataFrame, key: str = "doc_id", text: str = "text", output: str = "signature") -> DataFrame:
    """``key`` and the signature as 256 bytes, per input row.  NULL counts as empty."""
    return map_texts(docs, key, text, [T.StructField(output, T.BinaryType())],
                     lambda texts: [[signature(t).tobytes() for t in texts]])


def with_likeness(rows: DataFrame, pairs: dict[str, tuple[str, str]]) -> DataFrame:
    """Add a column for each pair of signature columns: the share of equal values, an
    estimate of the Jaccard similarity.  A NULL signature gives NULL."""
    schema = T.StructType([*rows.schema, *(T.StructField(name, T.DoubleType()) for name in pairs)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for a, b in pairs.values():
                both = zip(batch.column(a).to_pylist(), batch.column(b).to_pylist())
                found.append(pa.array([None if x is None or y is None else float(np.mean(
                    np.frombuffer(x, "<u2") == np.frombuffer(y, "<u2"))) for x, y in both], pa.float64()))
            yield pa.RecordBatch.from_arrays([*batch.columns, *found], names=schema.names)

    return rows.mapInArrow(run, schema)


def near_duplicate_pairs(docs: DataFrame, threshold: float = 0.8, key: str = "doc_id",
                         text: str = "text") -> tuple[DataFrame, DataFrame]:
    """Classes of equal texts and the pairs of classes that are near copies.

    The first result has ``key`` and ``class_id``, the smallest key with the same
    text, for every input row.  The second has ``a``, ``b`` (class ids, a < b) and
    ``similarity``, the exact Jaccard similarity of their five-word shingles, at
    least ``threshold``.  Copies are never expanded into pairs.  Texts without words
    form one class and no pair; rows without a key belong to a class but never
    name one, so a text found only in such rows is left out of the pairs.
    """
    rows = docs.select(F.col(key), F.sha2(F.coalesce(text, F.lit("")), 256).alias("digest"))
    classes = stored(rows.groupBy("digest").agg(F.min(key).alias("class_id")), "classes")
    members = rows.join(classes, "digest").select(key, "class_id")

    def prepare(texts: list[str]) -> Iterable[list]:
        yield [signature(t).tobytes() for t in texts]
        yield [np.unique(shingles(t)).view(np.int64).tolist() for t in texts]

    named = docs.select(F.col(key).alias("class_id"), F.col(text).alias("_text"),
                        F.sha2(F.coalesce(text, F.lit("")), 256).alias("digest"))
    distinct = named.join(classes, ["class_id", "digest"], "left_semi").dropDuplicates(["class_id"])
    prepared = stored(map_texts(distinct, "class_id", "_text", [
        T.StructField("signature", T.BinaryType()), T.StructField("shingles", T.ArrayType(T.LongType()))], prepare)
        .where(F.size("shingles") > 0), "signatures")
    width = 2 * BAND_ROWS
    bands = prepared.select("class_id", F.posexplode(F.array(*(
        F.xxhash64(F.substring("signature", 1 + width * i, width)) for i in range(PERMUTATIONS // BAND_ROWS)))))
    left, right = (bands.select("pos", "col", F.col("class_id").alias(n)) for n in "ab")
    pairs = left.join(right, ["pos", "col"]).where("a < b").select("a", "b").distinct()
    for name in "ab":
        pairs = pairs.join(prepared.select(F.col("class_id").alias(name), F.col("shingles").alias(f"of_{name}")), name)
    both = F.size(F.array_intersect("of_a", "of_b"))
    similarity: Column = both / (F.size("of_a") + F.size("of_b") - both)
    return members, pairs.select("a", "b", similarity.alias("similarity")).where(F.col("similarity") >= threshold)
