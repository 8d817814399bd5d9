"""Periodic runs against the definition, on words made up for the test."""

from __future__ import annotations

import random

from paddock.llm.periodic_runs import REPEATS, SHORTEST, collapse, find_runs, periodic_runs


def plain_runs(words: list[bytes]) -> list[tuple[int, int, int]]:
    """Every stretch that no neighbour extends, for each lag; the smallest period wins."""
    found: dict[tuple[int, int], int] = {}
    for lag in range(1, len(words)):
        start = 0
        for i in range(len(words) - lag + 1):
            if i == len(words) - lag or words[i] != words[i + lag]:
                if i - start + lag >= max(SHORTEST, REPEATS * lag):
                    found.setdefault((start, i - start + lag), lag)
                start = i + 1
    return sorted((a, n, q) for (a, n), q in found.items())


def made_up_texts() -> list[list[bytes]]:
    pick = random.Random(5)
    texts = [[], [b"a"], [b"a"] * 6, [b"a"] * 5, [b"a"] * 300, [b"a", b"b"] * 40 + [b"a"] * 9]
    for _ in range(600):
        letters = pick.choice(["ab", "abc", "abcdefgh"])
        words: list[bytes] = []
        for _ in range(pick.randrange(1, 6)):
            unit = [c.encode() for c in pick.choices(letters, k=pick.randrange(1, 9))]
            words += (unit * pick.randrange(1, 9))[:pick.randrange(1, 60)] + [b"z"] * pick.randrange(2)
        texts.append(words)
    return texts


def test_runs_equal_the_definition():
    for words in made_up_texts():
        assert find_runs(words) == plain_runs(words), words


def test_long_loops_are_found_quickly():
    assert find_runs([b"a"] * 60_000) == [(0, 60_000, 1)]
    words = [b"%d" % i for i in range(3_000)] * 20 + [b"end"]
    assert find_runs(words) == [(0, 60_000, 3_000)]


def test_collapsed_text_keeps_one_period():
    words = b"x a b a b a b a b a y".split()
    assert collapse(words, find_runs(words)) == b"x a b y".split()


def test_rows_of_any_kind_get_a_result(spark):
    texts = [None, "", " \n\t", "one two", "so so so\nso  so so", "  \x1f  ", "go on " * 5_000]
    rows = [(None if i == 3 else i, t, "extra") for i, t in enumerate([*texts, texts[4]])]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs string").repartition(3)
    found = {r.doc_id: ([tuple(x) for x in r.runs], r.collapsed) for r in periodic_runs(docs).collect()}
    assert len(found) == len(rows)
    assert found[0] == found[1] == found[2] == ([], "")
    assert found[None] == ([], "one two")
    assert found[4] == found[7] == ([(0, 6, 1)], "so")
    assert found[5] == ([], "  \x1f  ")
    assert found[6] == ([(0, 10_000, 2)], "go on")
    assert periodic_runs(docs.limit(0)).collect() == []
