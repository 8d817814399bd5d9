"""Rules that reject low-quality documents, as a short-circuit cascade.

Every rule is a column expression over text statistics.  Cost and selectivity are
measured on a sample, and the rules run in order of rejections per second, so that
most bad documents never reach the expensive ones.  The order changes the work, not
the verdict.  All of it is DataFrame expressions.
"""

from __future__ import annotations

import time
from collections.abc import Callable
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, functions as F

SYMBOLS = "[#*$%&|<>]"
SAMPLE_ROWS = 1_000  # documents on which cost and selectivity are measured


def split_words(text: Column) -> Column:
    """Runs of characters other than ASCII white space."""
    for blank in "\n\t\r\x0b\x0c":
        text = F.replace(text, F.lit(blank), F.lit(" "))
    return F.array_remove(F.split(text, " "), "")


def word_chars(words: Column) -> Column:
    return F.length(F.array_join(words, ""))


def symbols(text: Column) -> Column:
    return F.length(text) - F.length(F.regexp_replace(text, f"{SYMBOLS}+", ""))


def letters(text: Column) -> Column:
    return F.length(F.regexp_replace(text, r"[^\p{L}]+", ""))


def repeated_lines(text: Column) -> Column:
    """Lines with a word that equal an earlier line."""
    lines = F.array_remove(F.transform(
        F.split(text, "\n"), lambda line: F.when(F.trim(line, F.lit(" \t\r\x0b\x0c")) == "", "").otherwise(line)), "")
    return F.size(lines) - F.size(F.array_distinct(lines))


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` applied to a value that is computed once."""
    return F.element_at(F.transform(F.array(value), body), 1)


def following(values: Column) -> Column:
    return F.slice(values, 2, F.greatest(F.size(values), F.lit(1)))


def repeated_words(words: Column) -> Column:
    """Words in three-word windows that occur more than once, the first included.

    Windows are sorted by hash, equal neighbours give the places of repeated ones, and
    the places, sorted, give the words they cover.
    """
    def places(windows: Column) -> Column:
        equal = F.zip_with(windows, following(windows),
                           lambda a, b: F.when(a["hash"] == b["hash"], F.array(a["place"], b["place"])))
        return F.sort_array(F.array_distinct(F.flatten(F.array_compact(equal))))

    def covered(at: Column) -> Column:
        steps = F.zip_with(at, following(at), lambda a, b: F.least(F.coalesce(b - a, F.lit(3)), F.lit(3)))
        return F.aggregate(steps, F.lit(0), lambda total, step: total + step)

    def of_words(w: Column) -> Column:
        window = lambda i: F.struct(F.xxhash64(*(F.get(w, i + k) for k in range(3))).alias("hash"), i.alias("place"))
        windows = F.sort_array(F.transform(F.sequence(F.lit(0), F.size(w) - 3), window))
        return F.when(F.size(w) < 4, 0).otherwise(bind(bind(windows, places), covered))

    return bind(words, of_words)


def with_statistics(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` and
    ``n_repeat_words``; columns of these names are replaced.  NULL counts as empty."""
    content = F.coalesce(F.col(text), F.lit(""))
    return docs.withColumn("_words", split_words(content)).withColumns({
        "n_words": F.size("_words").cast("long"), "word_chars": word_chars(F.col("_words")).cast("long"),
        "n_symbols": symbols(content).cast("long"), "n_dup_lines": repeated_lines(content).cast("long"),
        "n_repeat_words": repeated_words(F.col("_words")).cast("long"),
    }).drop("_words")


class Rule(NamedTuple):
    """Rejects the documents for which the expression is true."""

    name: str
    rejects: Column


def statistic_rules(text: str = "text") -> list[Rule]:
    """Rules over the columns of ``with_statistics``; the last one also reads the text, which
    only rows that the rules before it keep have to pay for."""
    words, chars, signs, lines, repeats = map(
        F.col, ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"))
    return [
        Rule("short", words < 50),
        Rule("repetitive", 100 * repeats > 50 * words),
        Rule("symbols", 10 * signs > words),
        Rule("repeated lines", 5 * lines > words),
        Rule("word length", (chars < 2 * words) | (chars > 15 * words)),
        Rule("few letters", 2 * letters(F.coalesce(F.col(text), F.lit(""))) < chars),
    ]


def text_rules(text: str = "text") -> list[Rule]:
    """The same rules straight from the text, each computing only what it needs."""
    content = F.coalesce(F.col(text), F.lit(""))
    sizes = lambda test: bind(split_words(content), lambda w: test(F.size(w), w))
    return [
        Rule("short", sizes(lambda n, w: n < 50)),
        Rule("repetitive", sizes(lambda n, w: 100 * repeated_words(w) > 50 * n)),
        Rule("symbols", sizes(lambda n, w: 10 * symbols(content) > n)),
        Rule("repeated lines", sizes(lambda n, w: 5 * repeated_lines(content) > n)),
        Rule("word length", sizes(lambda n, w: (word_chars(w) < 2 * n) | (word_chars(w) > 15 * n))),
        Rule("few letters", sizes(lambda n, w: 2 * letters(content) < word_chars(w))),
    ]


def sampled(docs: DataFrame, text: str) -> DataFrame:
    """About ``SAMPLE_ROWS`` texts from all over the table.  Each task passes on its share
    only, so that the one that joins them holds no more on a larger table."""
    share = 1.2 * SAMPLE_ROWS / max(docs.count(), 1)
    return docs.select(text).sample(min(share, 1.0), seed=1).limit(SAMPLE_ROWS)


def by_rejection_per_cost(sample: DataFrame, rules: list[Rule]) -> list[Rule]:
    """Order rules by the share of sample rows that each rejects per second."""
    def seconds(rejects: Column) -> tuple[float, int]:
        began = time.perf_counter()
        rejected = sample.where(rejects).count()
        return time.perf_counter() - began, rejected

    sample = sample.cache()
    try:
        idle = min(seconds(F.lit(None).cast("boolean") | F.rand().isNull())[0] for _ in range(3))
        worth = {}
        for rule in rules:
            seconds(rule.rejects)  # compiles the expression
            took, rejected = seconds(rule.rejects)
            worth[rule.name] = rejected / max(took - idle, 1e-3)
    finally:
        sample.unpersist()
    return sorted(rules, key=lambda rule: -worth[rule.name])


def rejected_by(rules: list[Rule]) -> Column:
    """The first rule that rejects a row, or NULL.  Later rules are not computed."""
    return reduce(lambda rest, rule: F.when(rule.rejects, rule.name).otherwise(rest),
                  reversed(rules), F.lit(None).cast("string"))


def apply_rules(docs: DataFrame, text: str = "text") -> DataFrame:
    """Keep the rows that no rule rejects, with their columns as they are.

    NULL and empty texts are short and go.  Repeated rows are judged alike.
    """
    rules = by_rejection_per_cost(sampled(docs, text), text_rules(text))
    return docs.where(rejected_by(rules).isNull())


def judged(docs: DataFrame, text: str = "text") -> DataFrame:
    """Every row with its text statistics, ``base_failed`` (too short or too
    repetitive) and ``kept`` (no rule rejects it)."""
    rows = with_statistics(docs, text)
    sample = with_statistics(sampled(docs, text), text)
    rules = statistic_rules(text)
    ordered = by_rejection_per_cost(sample, rules)
    base = reduce(lambda a, b: a | b, (rule.rejects for rule in rules[:2]))
    return rows.withColumns({"base_failed": base, "kept": rejected_by(ordered).isNull()})
