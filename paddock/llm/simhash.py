"""Near-duplicates by SimHash fingerprints.

A fingerprint holds, for each bit, the majority over the hashes of all word
shingles.  Fingerprints that differ in few bits agree in some blocks of bits, so
candidates come from joins on blocks and are then verified.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame, functions as F, types as T

from paddock.llm.components import components
from paddock.llm.texts import map_texts, stored

HASH_SEED = 42


def fingerprint(text: str, shingle_words: int = 3) -> int:
    """The 64-bit fingerprint of a text, as a signed number; 0 without words."""
    words = text.encode().lower().split()
    if not words:
        return 0
    last = max(1, len(words) - shingle_words + 1)
    ones = np.zeros(64, np.int64)
    for start in range(0, last, 50_000):  # bounds the memory for very long texts
        shingles = zip(*(words[start + i:min(last, start + 50_000) + i] for i in range(shingle_words))) \
            if len(words) >= shingle_words else [words]
        hashes = np.array([xxhash.xxh64_intdigest(b" ".join(s), HASH_SEED) for s in shingles], "<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, np.int64)
    bits = np.packbits(2 * ones > last, bitorder="little")
    return int(bits.view("<i8")[0])


def fingerprints(docs: DataFrame, key: str = "doc_id", text: str = "text",
                 shingle_words: int = 3) -> DataFrame:
    """``key`` and ``print`` (64 bits as a signed number) per input row.  NULL, empty
    and blank texts have fingerprint 0."""
    return map_texts(docs, key, text, [T.StructField("print", T.LongType())],
                     lambda texts: [[fingerprint(t, shingle_words) for t in texts]])


def _differing(a: str, b: str) -> Column:
    return F.bit_count(F.col(a).bitwiseXOR(F.col(b)))


def close_pairs(prints: DataFrame, distance: int, blocks: int, crowd: int) -> DataFrame:
    """Links ``a``, ``b`` between distinct fingerprints (column ``print``) that join
    all that differ in at most ``distance`` bits, directly or over others.

    Two such fingerprints agree in ``blocks - distance`` whole blocks, whichever they
    are, so candidates share one combination of blocks.  A combination shared by more
    than ``crowd`` fingerprints is not compared pair by pair; see ``_crowd_links``.
    """
    edges = [64 * i // blocks for i in range(blocks + 1)]
    masks = [sum((1 << edges[i + 1]) - (1 << edges[i]) for i in chosen)
             for chosen in combinations(range(blocks), blocks - distance)]
    keys = F.array(*(F.struct(F.lit(i).alias("chosen"), F.col("print").bitwiseAND(F.lit(_signed(m))).alias("bits"))
                     for i, m in enumerate(masks)))
    shared = prints.select("print", F.explode(keys).alias("block")).select("print", "block.*")
    sizes = shared.groupBy("chosen", "bits").agg(F.count("*").alias("size")).where("size > 1")
    shared = stored(shared.join(sizes, ["chosen", "bits"]), "blocks")
    calm = shared.where(F.col("size") <= crowd)
    left = calm.select("chosen", "bits", F.col("print").alias("a"))
    right = calm.select("chosen", "bits", F.col("print").alias("b"))
    pairs = left.join(right, ["chosen", "bits"]).where(
        (F.col("a") < F.col("b")) & (_differing("a", "b") <= distance)).select("a", "b")
    crowded = shared.where(F.col("size") > crowd).select("print").distinct()
    return pairs.union(_crowd_links(crowded, distance)).distinct()


def _signed(bits: int) -> int:
    return bits - (1 << 64) if bits >> 63 else bits


def _flips(most: int) -> Column:
    """All masks with up to ``most`` of 64 bits set, one per row."""
    return F.explode(F.lit([_signed(sum(1 << b for b in bits))
                            for n in range(most + 1) for bits in combinations(range(64), n)]))


def _crowd_links(prints: DataFrame, distance: int) -> DataFrame:
    """The same links for tight clusters, in linear work.

    If two fingerprints differ in at most ``distance`` bits, some number between them
    is within half of it (rounded down) of one and within the rest of the other.  Around
    every such number all fingerprints link to the smallest one in its inner half.
    """
    inner = distance // 2
    near = prints.select(F.col("print").alias("b"), _flips(inner).alias("flip"))
    near = near.groupBy(F.col("b").bitwiseXOR(F.col("flip")).alias("middle")).agg(F.min("b").alias("b"))
    far = prints.select(F.col("print").alias("a"), _flips(distance - inner).alias("flip"))
    far = far.select("a", F.col("a").bitwiseXOR(F.col("flip")).alias("middle"))
    return far.join(near, "middle").where("a != b").select("a", "b")


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", shingle_words: int = 3,
                    distance: int = 3, blocks: int = 5, crowd: int = 2_000) -> DataFrame:
    """``key``, ``print`` and ``component_id`` per input row.

    Rows are linked if their fingerprints differ in at most ``distance`` bits, also
    over other rows; ``component_id`` is the smallest key among all that are linked.
    Texts without words have fingerprint 0 and link like any other.  NULL keys get
    a component too but never name one, unless it has no other key.  With more
    ``blocks`` fewer unrelated fingerprints meet: 5 suit up to about 10^8 documents,
    7 up to 10^10.
    """
    rows = stored(fingerprints(docs, key, text, shingle_words), "prints")
    nodes = rows.groupBy("print").agg(F.min(key).alias("first"))
    roots = components(close_pairs(nodes.select("print"), distance, blocks, crowd))
    linked = stored(roots.select(F.col("node").alias("print"), "root").join(nodes, "print"), "roots")
    names = linked.groupBy("root").agg(F.min("first").alias("component_id"))
    linked = linked.join(names, "root").select("print", "component_id")
    # Stored, so that the last join may split a fingerprint that very many rows share.
    nodes = stored(nodes.join(linked, "print", "left").select(
        "print", F.coalesce("component_id", "first").alias("component_id")), "names")
    return rows.join(nodes, "print").select(key, "print", "component_id")


def without_near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", **limits: int) -> DataFrame:
    """Keep one row of every group of near-duplicates, with its columns as they are.

    The row with the smallest key stays; rows without a key stay only if no other does.
    Of fully equal rows one stays.  ``limits`` go to ``near_duplicates``.
    """
    row = F.struct(F.col(key).isNull().alias("unnamed"), F.col(key).alias("key"),
                   F.xxhash64(*(docs[c] for c in docs.columns)).alias("hash"))
    rows = docs.withColumn("_row", row)
    grouped = near_duplicates(rows, "_row", text, **limits)
    first = stored(grouped.where(F.col("_row") == F.col("component_id")).groupBy("_row").count(), "first")
    match = lambda some: rows.join(first.where(some).select("_row"), "_row", "left_semi")
    return match("count = 1").union(match("count > 1").dropDuplicates(["_row"])).drop("_row")


def near_duplicate_classes(docs: DataFrame) -> DataFrame:
    """Fingerprint in hexadecimal and component of every document."""
    return near_duplicates(docs).select(
        "doc_id", F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"), "component_id")
