"""Removal of repeated passages against its definition, on words made up for the test."""

from __future__ import annotations

import random

import numpy as np
import pytest

from paddock.llm.repeated_passages import _numbers, interior_symbols, window_phrases, without_repeats


def plain(docs: list[tuple[int | None, str | None]], window: int) -> list[tuple]:
    """Every window against the smallest key that has it."""
    split = [(key, (text or "").encode().split()) for key, text in docs]
    first: dict[tuple, int] = {}
    for key, words in split:
        for i in range(len(words) - window + 1):
            if key is not None:
                passage = tuple(words[i:i + window])
                first[passage] = min(first.get(passage, key), key)
    rows = []
    for key, words in split:
        gone = set()
        for i in range(len(words) - window + 1):
            if key is not None and first[tuple(words[i:i + window])] < key:
                gone.update(range(i, i + window))
        rows.append((key, len(words), len(gone), b" ".join(w for i, w in enumerate(words) if i not in gone).decode()))
    return rows


def made_up(pick: random.Random, letters: int, size: int) -> str:
    return " ".join(f"w{pick.randrange(letters)}" for _ in range(size))


@pytest.mark.parametrize("window", [50, 30])
def test_kept_words_equal_the_definition(spark, window):
    pick = random.Random(11)
    passages = [made_up(pick, 500, n) for n in (49, 50, 51, 80, 200)] + ["la " * 70, "tick tock " * 40, "a b c d " * 30]
    docs: list[tuple[int | None, str | None]] = [(0, None), (1, ""), (2, " \n"), (None, passages[3])]
    for key in range(10, 150):
        parts = [pick.choice(passages) if pick.random() < 0.5 else made_up(pick, pick.choice([2, 30, 1_000]), pick.randrange(90))
                 for _ in range(pick.randrange(4))]
        docs.append((key * 3 % 151, "\n".join(parts)))
    docs += [(key, docs[20][1]) for key in range(1_000, 1_060)]                     # a large group of copies
    docs += [(500, passages[4]), (500, passages[4]), (500, passages[3] + " end"), (2**62 + 1, passages[4])]
    rows = [(k, t, -1) for k, t in docs]
    table = spark.createDataFrame(rows, "doc_id long, text string, n_words int").repartition(4)
    found = sorted(map(tuple, without_repeats(table, window).collect()), key=repr)
    assert found == sorted(plain(docs, window), key=repr)


def test_equal_passages_have_equal_phrases_and_interiors():
    pick = random.Random(2)
    for letters in (1, 2, 3, 5, 40, 2_000) * 60:
        passage = made_up(pick, letters, 50)
        seen = set()
        for _ in range(4):
            before = made_up(pick, letters, pick.randrange(40))
            words = _numbers(f"{before} {passage} {made_up(pick, letters, pick.randrange(40))}")
            start = len(before.split())
            names, first, end = interior_symbols(words)
            seen.add((int(window_phrases(words)[start]), tuple(names[first[start]:max(first[start], end[start + 49])])))
        assert len(seen) == 1


def test_no_documents_give_no_rows(spark):
    assert without_repeats(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_phrases_of_short_texts():
    assert len(window_phrases(np.zeros(49, np.uint64))) == 0
    assert len(window_phrases(np.zeros(0, np.uint64))) == 0
