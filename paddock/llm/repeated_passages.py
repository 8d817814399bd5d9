"""Removing passages that an earlier document holds already.

Texts are parsed into nested symbols by recompression: each round first names runs of
equal symbols and then pairs of unlike ones.  A name is a hash of what it stands for,
so all tasks and documents use the same names without a shared dictionary.  Whether two
symbols join depends on these two alone.  The symbols in the interior of a passage are
therefore the same wherever it occurs, and only those at its ends depend on what
surrounds it.  Phrases of interior symbols that several documents share reveal where
long repeats may be; digests of whole passages then verify them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, functions as F, types as T
from pyspark.sql.pandas.types import to_arrow_schema

from paddock.llm.texts import Memo, map_texts, slices, stored

WINDOW = 50   # words of the shortest passage that counts as repeated
ROUNDS = 3    # of naming; a symbol then stands for two to three words on average
PHRASE = 8    # symbols in a phrase

_WORDS = Memo(xxhash.xxh64_intdigest)
_FACTORS = np.random.default_rng(20250301).integers(0, 1 << 64, PHRASE + 2, np.uint64) | np.uint64(1)


def _mix(a: np.ndarray, b: np.ndarray | int, factor: np.uint64) -> np.ndarray:
    """A hash of two numbers, in this order."""
    out = (a ^ (a >> np.uint64(32))) * factor + np.asarray(b, np.uint64)
    out ^= out >> np.uint64(29)
    return out * _FACTORS[-1]


def _next(index: np.ndarray, size: int) -> np.ndarray:
    """An index map with an entry for the place after the last one."""
    return np.append(index, size)


def interior_symbols(words: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Names of the symbols after all rounds, and what lies in the interior of a passage.

    A passage of the words a..b-1 has, wherever it occurs, at least the symbols
    ``first[a]``..``end[b - 1]`` - 1.
    """
    names, first, end = words, np.arange(len(words)), np.arange(1, len(words) + 1)
    for number in range(ROUNDS):
        # Runs: the outermost ones may go on outside the passage.
        starts = np.flatnonzero(np.append(True, names[1:] != names[:-1]))
        lengths = np.diff(np.append(starts, len(names)))
        run = np.repeat(np.arange(len(starts)), lengths)
        first = _next(run, len(starts))[first] + 1
        end = run[np.maximum(end - 1, 0)]
        names = names[starts]
        names = np.where(lengths > 1, _mix(names, lengths, _FACTORS[0]), names)
        first = np.minimum(first, len(names))
        # Pairs: one bit of a symbol's hash says whether it joins the next or the previous one.
        joins_next = _mix(names, number, _FACTORS[1]) >> np.uint64(63) == 0
        second = np.append(False, joins_next[:-1] & ~joins_next[1:])
        first = first + ~_next(joins_next, True).astype(bool)[first]
        last = end - 1
        last = last - joins_next[np.maximum(last, 0)]
        pair = np.cumsum(~second) - 1
        kept = names[~second]
        kept[pair[second]] = _mix(kept[pair[second]], names[second], _FACTORS[2])
        first = _next(pair, len(kept))[np.minimum(first, len(names))]
        end = np.where(last < 0, 0, pair[np.maximum(last, 0)] + 1)
        names = kept
    return names, first, end


def window_phrases(words: np.ndarray, window: int = WINDOW) -> np.ndarray:
    """For each window of words the least phrase in its interior; equal windows agree.

    A window without a whole phrase, as in a text that repeats a few words, gets the
    least of its words.
    """
    if len(words) < window:
        return np.zeros(0, np.uint64)
    names, first, end = interior_symbols(words)
    first, last = first[:len(words) - window + 1], end[window - 1:] - PHRASE
    out = np.zeros(len(first), np.uint64)
    whole, rest = np.flatnonzero(last >= first), np.flatnonzero(last < first)
    if len(whole):
        phrases = np.zeros(len(names) - PHRASE + 1, np.uint64)
        for place in range(PHRASE):
            phrases = _mix(phrases, names[place:place + len(phrases)], _FACTORS[4])
        out[whole] = _least(phrases, first[whole], last[whole])
    if len(rest):
        out[rest] = _least(_mix(words, 0, _FACTORS[3]), rest, rest + window - 1)
    return out


def _least(values: np.ndarray, first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """The least value of each range, both ends included, from blocks of doubling size."""
    power = np.frexp(last - first + 1)[1] - 1
    out, blocks = np.zeros(len(first), np.uint64), values
    for size in range(int(power.max(initial=-1)) + 1):
        rows = np.flatnonzero(power == size)
        out[rows] = np.minimum(blocks[first[rows]], blocks[last[rows] + 1 - (1 << size)])
        blocks = np.minimum(blocks[:-(1 << size)], blocks[1 << size:])
    return out


def window_digests(words: np.ndarray, window: int = WINDOW) -> list[np.ndarray]:
    """Two 64-bit digests for each window of words; there is one at least."""
    found = []
    for factor in _FACTORS[5:7]:
        powers = np.cumprod(np.full(len(words), factor))
        sums = np.append(np.uint64(0), np.cumsum(words * powers))
        back = np.cumprod(np.full(len(words) - window + 1, np.uint64(pow(int(factor), -1, 1 << 64))))
        found.append((sums[window:] - sums[:-window]) * back)
    return found


def _numbers(text: str) -> np.ndarray:
    words = text.encode().split()
    return np.fromiter(map(_WORDS.__getitem__, words), np.uint64, len(words))


def _anchors(docs: DataFrame, window: int) -> DataFrame:
    """The phrases that represent the windows of each text."""
    def compute(texts: list[str]) -> Iterator[list]:
        found = (window_phrases(_numbers(t), window) for t in texts)
        yield [np.unique(f).view(np.int64) for f in found]

    return map_texts(docs, "document", "text", [T.StructField("anchors", T.ArrayType(T.LongType()))], compute)


def _windows(candidates: DataFrame, window: int) -> DataFrame:
    """Digests of the windows whose phrase other documents have as well."""
    schema = T.StructType([T.StructField("high", T.LongType()), T.StructField("low", T.LongType()),
                           candidates.schema["key"], candidates.schema["version"], T.StructField("place", T.IntegerType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        arrow = to_arrow_schema(schema)
        for part in (p for batch in batches for p in slices(batch, "text", 200_000)):
            for row, (text, shared) in enumerate(zip(part.column("text").to_pylist(), part.column("shared"))):
                words = _numbers(text)
                shared = shared.values.to_numpy().view(np.uint64)
                places = np.flatnonzero(np.isin(window_phrases(words, window), shared))
                same = pa.array(np.full(len(places), row))
                yield pa.RecordBatch.from_arrays(
                    [*(pa.array(d[places].view(np.int64)) for d in window_digests(words, window)),
                     part.column("key").take(same), part.column("version").take(same),
                     pa.array(places.astype(np.int32))], schema=arrow)

    return candidates.mapInArrow(run, schema)


def _removed(size: int, places: list[int] | None, named: bool, window: int) -> np.ndarray:
    """Which words of a text go.  Without ``places`` an earlier document has the same text."""
    if places is None:
        return np.full(size, named and size >= window)
    edges = np.zeros(size + 1, np.int64)
    np.add.at(edges, places, 1)
    np.add.at(edges, np.array(places, np.int64) + window, -1)
    return np.cumsum(edges[:-1]) > 0


def without_repeats(docs: DataFrame, window: int = WINDOW, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key``, ``n_words``, ``n_removed`` and ``kept`` (the remaining words, joined by
    one space) per input row.

    A word goes if it lies in ``window`` consecutive words that also start somewhere in a
    row with a smaller key.  Windows are judged on the input, so a passage stays in the
    first document that has it.  Rows with equal keys don't affect each other.  Rows
    without a key have no place in the order: they keep all words and take none from
    others.  NULL texts count as empty; texts shorter than a window keep all words.
    """
    rows = docs.select(F.col(key).alias("key"), F.coalesce(text, F.lit("")).alias("text"))
    rows = rows.withColumn("version", F.xxhash64("text"))  # tells texts with one key apart
    named = rows.where("key IS NOT NULL").select(
        F.struct("key", "version", F.md5("text").alias("digest")).alias("document"), "text")
    found = stored(_anchors(named, window).select("document.*", "anchors"), "anchors")
    same = ["key", "version"]
    firsts = stored(found.groupBy("digest").agg(F.min("key").alias("key"), F.min("version").alias("version")), "firsts")
    anchors = found.join(firsts, [*same, "digest"], "left_semi").select(*same, F.explode("anchors").alias("anchor"))
    # Stored, here and below, so that the join may split a phrase or window that very many rows share.
    shared = stored(anchors.groupBy("anchor").agg(F.min("key").alias("a"), F.max("key").alias("b")).where("a < b"), "shared")
    flagged = anchors.join(shared, "anchor", "left_semi").groupBy(*same).agg(F.collect_set("anchor").alias("shared"))
    windows = stored(_windows(rows.join(flagged, same), window), "windows")
    groups = stored(windows.groupBy("high", "low").agg(F.min("key").alias("first"), F.max("key").alias("last"))
                    .where("first < last").drop("last"), "groups")
    repeats = windows.join(groups, ["high", "low"]).where("key > first").groupBy(*same).agg(
        F.collect_list("place").alias("places"))
    marks = firsts.drop("digest").join(repeats, same, "left").select(
        *same, F.coalesce("places", F.array().cast("array<int>")).alias("places"))
    marked = rows.join(marks, same, "left").select("key", "text", "places")
    schema = T.StructType([T.StructField(key, rows.schema["key"].dataType), T.StructField("n_words", T.LongType()),
                           T.StructField("n_removed", T.LongType()), T.StructField("kept", T.StringType())])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        arrow = to_arrow_schema(schema)
        for part in (p for batch in batches for p in slices(batch, "text")):
            words = [t.encode().split() for t in part.column("text").to_pylist()]
            gone = [_removed(len(w), p, k, window) for w, p, k in zip(
                words, part.column("places").to_pylist(), part.column("key").is_valid().to_pylist())]
            kept = [b" ".join(w if not g.any() else [w[i] for i in np.flatnonzero(~g)]) for w, g in zip(words, gone)]
            yield pa.RecordBatch.from_arrays(
                [part.column("key"), pa.array(map(len, words), pa.int64()), pa.array([int(g.sum()) for g in gone], pa.int64()),
                 pa.array([k.decode() for k in kept], arrow[3].type)], schema=arrow)

    return marked.mapInArrow(cut, schema)
