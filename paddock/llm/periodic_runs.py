"""Runs of words that repeat with a fixed period, such as looping generated text.

A run is a stretch of words in which words one period apart are identical, long
enough to hold the period ``REPEATS`` times, and not extendable.  Every word of a run
therefore occurs several times in it, so words that are rare within a segment cannot
belong to a run there and split the segment.  Splitting repeats until all words of all
segments are frequent; only those segments are compared with themselves at every lag.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import count

import numpy as np
from pyspark.sql import DataFrame, types as T

from paddock.llm.texts import map_texts

REPEATS = 4    # periods that a run holds at least
SHORTEST = 6   # words that a run has at least

RUN = T.StructType([T.StructField(name, T.LongType()) for name in ("start", "length", "period")])


def frequent_segments(words: np.ndarray) -> Iterator[tuple[int, int]]:
    """Bounds of the segments in which every word occurs at least ``REPEATS`` times.

    All segments are split at once in each pass: a word is counted per segment.  No run
    is cut, as the words of a run that lies in a segment are frequent there.
    """
    places = np.arange(len(words))
    segments = np.zeros(len(words), np.int64)
    while len(places):
        _, group, sizes = np.unique(segments * (len(words) + 1) + words[places], return_inverse=True,
                                    return_counts=True)
        keep = sizes[group] >= REPEATS
        places, before = places[keep], segments[keep]
        breaks = np.ones(len(places), bool)
        breaks[1:] = (np.diff(places) > 1) | (np.diff(before) != 0)
        segments = np.cumsum(breaks)
        if keep.all():
            starts = np.flatnonzero(breaks)
            ends = np.append(starts[1:], len(places))
            yield from ((int(places[a]), int(places[b - 1]) + 1) for a, b in zip(starts, ends) if b - a >= SHORTEST)
            return


def _stretches(flags: np.ndarray) -> np.ndarray:
    """Starts and ends of the stretches of true values, one row each."""
    edges = np.diff(np.concatenate(([0], flags.view(np.int8), [0])))
    return np.stack([np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)], axis=1)


def lag_scan(words: np.ndarray) -> list[tuple[int, int, int]]:
    """All runs of a segment as (start, length, period).

    At lag q only every q-th word is compared first: a run holds ``REPEATS`` periods, so
    at least three comparisons in a row succeed in it.  Only such places are read in full.
    That keeps the work near n log n.  Lags ascend, and a stretch found before has a
    smaller period, so it isn't a run of this one.
    """
    runs: dict[tuple[int, int], int] = {}
    longest = np.zeros(len(words), np.int64)         # of the runs at each word
    known = np.zeros((len(words), 2), np.int64)      # start and period of that run
    for lag in range(1, len(words) // REPEATS + 1):
        sparse = words[::lag]
        equal = sparse[1:] == sparse[:-1]
        if not (equal[2:] & equal[1:-1] & equal[:-2]).any():
            continue
        for first, last in _stretches(equal):
            if last - first < REPEATS - 1:
                continue
            middle = (first + last) // 2 * lag
            start, period = known[middle]
            if period and lag % period == 0 and start <= first * lag and last * lag < start + longest[middle]:
                continue
            low, high = max(0, (first - 1) * lag), min(len(words) - lag, (last + 1) * lag)
            for begin, end in (_stretches(words[low:high] == words[low + lag:high + lag]) + low).tolist():
                length = end - begin + lag
                if length >= max(SHORTEST, REPEATS * lag) and (begin, length) not in runs:
                    runs[begin, length] = lag
                    longer = begin + np.flatnonzero(longest[begin:begin + length] < length)
                    longest[longer], known[longer] = length, (begin, lag)
    return [(start, length, period) for (start, length), period in runs.items()]


def find_runs(words: list[bytes]) -> list[tuple[int, int, int]]:
    """All runs of a text as (start, length, period), by start and period."""
    names: defaultdict[bytes, int] = defaultdict(count().__next__)
    numbers = np.fromiter(map(names.__getitem__, words), np.int64, len(words))
    return sorted((start + a, length, period) for a, b in frequent_segments(numbers)
                  for start, length, period in lag_scan(numbers[a:b]))


def collapse(words: list[bytes], runs: list[tuple[int, int, int]]) -> list[bytes]:
    """The words without those that a run repeats after its first period."""
    keep = np.ones(len(words), bool)
    for start, length, period in runs:
        keep[start + period:start + length] = False
    return [words[i] for i in np.flatnonzero(keep)] if runs else words


def periodic_runs(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key``, ``runs`` (start, length and period, counted in words from 0) and
    ``collapsed`` (the words that stay if each run keeps one period, joined by one
    space) per input row.

    Words are separated by ASCII white space.  A NULL, empty or blank text has no runs
    and collapses to an empty text.  Repeated rows and NULL keys are kept as they are;
    other columns are left out.
    """
    def compute(texts: list[str]) -> Iterator[list]:
        split = [t.encode().split() for t in texts]
        runs = [find_runs(words) for words in split]
        yield [[dict(zip(RUN.names, run)) for run in found] for found in runs]
        yield [b" ".join(collapse(words, found)).decode() for words, found in zip(split, runs)]

    return map_texts(docs, key, text, [T.StructField("runs", T.ArrayType(RUN)),
                                       T.StructField("collapsed", T.StringType())], compute)
