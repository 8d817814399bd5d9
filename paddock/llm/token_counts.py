"""Token counts of whole texts under a piece vocabulary with merge scores.

A text is split into units that no piece can span.  Units not seen before are
merged together as one ragged array: in every round each unit applies its
lowest-ranked pair, for all units at once, until no pair is left.  What counts
is the number of symbols that survive.
"""

from __future__ import annotations

import functools
import itertools
import re
from collections import defaultdict

import numpy as np
from pyspark.sql import DataFrame, functions as F, types as T

from paddock.llm.texts import map_texts

SPACE = "▁"  # how the vocabulary writes a space
NO_RANK = np.iinfo(np.int32).max
UNIT = re.compile(" *[^ \n]+|\n| +")


class PieceMerger:
    """Merge tables of a sentencepiece BPE model and the array merge loop."""

    def __init__(self, model_file: str):
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        self.normalize = model.normalize
        size = model.get_piece_size()
        pieces = {model.id_to_piece(i): i for i in range(size)
                  if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))}
        if any(SPACE in p.lstrip(SPACE) or "\n" in p for p in pieces):
            raise ValueError("pieces span words; texts cannot be split into units")
        scores = np.array([model.get_score(i) for i in range(size)])
        _, order, shared = np.unique(-scores, return_inverse=True, return_counts=True)
        self.rank = order.astype(np.int32)
        self.width = np.int64(size)
        self.symbol = np.zeros(0x110000, np.int32)  # 0: not in the vocabulary
        for piece, i in pieces.items():
            if len(piece) == 1:
                self.symbol[ord(piece)] = i
        pairs = {}
        for piece, i in pieces.items():
            for cut in range(1, len(piece)):
                left, right = pieces.get(piece[:cut]), pieces.get(piece[cut:])
                if left is not None and right is not None:
                    pairs[left * size + right] = i
        self.keys = np.array(sorted(pairs), np.int64)
        self.merged = np.array([pairs[k] for k in self.keys.tolist()], np.int32)
        # Applying all occurrences of a pair in one round equals applying them one by
        # one only if the new symbol opens no pair of a lower rank and shares its rank
        # with no other piece.  For the rest a round applies the leftmost alone.
        self.at_once = shared[order] == 1
        for part in (self.keys // size, self.keys % size):
            self.at_once[part[self.rank[self.merged] < self.rank[part]]] = False

    def pair(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The piece that each pair of symbols merges into, or 0."""
        key = left * self.width + right
        at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        return np.where(self.keys[at] == key, self.merged[at], 0)

    def count(self, units: list[str]) -> list[int]:
        """Tokens of each unit; characters outside the vocabulary count as their
        UTF-8 bytes."""
        lengths = np.fromiter(map(len, units), np.int64, len(units))
        points = np.frombuffer("".join(units).encode("utf-32-le"), np.uint32)
        symbols = self.symbol[points]
        owner = np.repeat(np.arange(len(units)), lengths)
        unknown = symbols == 0
        extra = 1 * (points >= 0x80) + (points >= 0x800) + (points >= 0x10000)
        counts = np.bincount(owner[unknown], extra[unknown], len(units)).astype(np.int64)

        into = np.zeros(len(symbols), np.int32)  # what a symbol and the next one merge into
        if len(symbols) > 1:
            inside = owner[:-1] == owner[1:]
            into[:-1][inside] = self.pair(symbols[:-1][inside].astype(np.int64), symbols[1:][inside])
        while len(symbols):
            rank = np.where(into > 0, self.rank[into], NO_RANK)
            first = np.flatnonzero(np.r_[True, owner[1:] != owner[:-1]])
            sizes = np.diff(np.r_[first, len(owner)])
            lowest = np.minimum.reduceat(rank, first)
            done = lowest == NO_RANK
            if done.any():  # nothing left to merge: count and drop these units
                counts[owner[first[done]]] += sizes[done]
                keep = np.repeat(~done, sizes)
                symbols, owner, into, rank = symbols[keep], owner[keep], into[keep], rank[keep]
                lowest, sizes = lowest[~done], sizes[~done]
                if not len(symbols):
                    break
            at = np.flatnonzero(rank == np.repeat(lowest, sizes))
            # Overlapping pairs go from left to right: every second one of a run.
            starts = np.r_[True, np.diff(at) != 1]
            step = np.arange(len(at))
            offset = step - np.maximum.accumulate(np.where(starts, step, 0))
            leftmost = np.r_[True, owner[at[1:]] != owner[at[:-1]]]
            at = at[leftmost | (self.at_once[into[at]] & (offset % 2 == 0))]

            symbols[at] = into[at]
            keep = np.ones(len(symbols), bool)
            keep[at + 1] = False
            at = np.cumsum(keep)[at] - 1
            symbols, owner, into = symbols[keep], owner[keep], into[keep]
            into[at] = 0
            for left in (at, at[at > 0] - 1):
                left = left[left + 1 < len(symbols)]
                inside = owner[left] == owner[left + 1]
                into[left[~inside]] = 0
                left = left[inside]
                into[left] = self.pair(symbols[left].astype(np.int64), symbols[left + 1])
        return counts.tolist()


class UnitCounts:
    """Numbers the units it meets and keeps a token count for each."""

    def __init__(self, model_file: str, limit: int = 500_000):
        self.merger = PieceMerger(model_file)
        self.limit = limit
        self.clear()

    def clear(self) -> None:
        self.number: defaultdict[str, int] = defaultdict(itertools.count().__next__)
        self.counts = np.zeros(0, np.int64)

    def of(self, texts: list[str]) -> list[int]:
        if len(self.number) > self.limit:
            self.clear()
        number = self.number.__getitem__
        found = [np.fromiter(map(number, UNIT.findall(part)), np.int64)
                 for part in texts]
        known = len(self.counts)
        if len(self.number) > known:
            new = [u.replace(" ", SPACE) for u in itertools.islice(self.number, known, None)]
            self.counts = np.r_[self.counts, self.merger.count(new)]
        return [int(self.counts[units].sum()) for units in found]


@functools.cache
def _counts(model_file: str) -> UnitCounts:
    return UnitCounts(model_file)


def count_texts(texts: list[str], model_file: str) -> list[int]:
    """Tokens of each text, without begin, end or other added tokens."""
    counts = _counts(model_file)
    return counts.of([counts.merger.normalize(t).replace(SPACE, " ") for t in texts])


def token_counts(docs: DataFrame, model_file: str, limit: int, key: str = "doc_id",
                 text: str = "text") -> DataFrame:
    """``key``, ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit`` per input row.

    NULL and empty texts have 0 bytes and 0 tokens.  Repeated rows and repeated or
    NULL keys each give their own row.  A text of any length is counted whole.
    """
    counted = map_texts(
        docs, key, text, [T.StructField("n_bytes", T.LongType()), T.StructField("n_tokens", T.LongType())],
        lambda texts: ([len(t.encode()) for t in texts], count_texts(texts, model_file)))
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
