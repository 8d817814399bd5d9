"""Personal data in texts: e-mail and IP addresses, card and phone numbers.

Strict patterns give spans that always count.  Looser patterns propose more, and a
classifier decides on those.  It is trained without labels: pattern, gazetteer and
context labelers vote on every candidate of the corpus, expectation-maximisation
estimates how far each can be trusted, and a logistic model is fitted to the result.

Texts are only touched by DataFrame expressions.  The driver sees counts of vote
patterns, of which there is a fixed number.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame, functions as F

from paddock.llm.texts import stored

KINDS = ("email", "ip", "card", "phone")
SPAN = "array<struct<start:int,end:int,value:string>>"

# Possessive quantifiers and the look-behinds change no match; they keep long runs of
# letters or digits from being scanned again from every position.
LOCAL = "A-Za-z0-9._%+-"
STRICT = {
    "email": rf"(?:\G|(?<![{LOCAL}]))[{LOCAL}]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
# Forms that the strict patterns miss, such as a card number right after a phone number.
LOOSE = {
    "email": rf"(?<![{LOCAL}])[{LOCAL}]{{1,64}}+ ?(?:\(at\)|\[at\]|@) ?[A-Za-z0-9-]{{1,63}}"
             r"(?: ?(?:\(dot\)|\[dot\]|\.) ?[A-Za-z0-9-]{1,63}){1,8}",
    "ip": r"(?<![0-9A-Fa-f:])(?:[0-9A-Fa-f]{1,4}:){7}[0-9A-Fa-f]{1,4}(?![0-9A-Fa-f:])",
    "card": r"(?<![0-9])(?:[0-9]{4}([\x20-]?)[0-9]{4}\1[0-9]{4}\1[0-9]{4}|3[47][0-9]{2}([\x20-]?)[0-9]{6}\2[0-9]{5})(?![0-9])",
    "phone": r"\+[0-9]{1,3}[\x20.-]?(?:\([0-9]{2,4}\)|[0-9]{2,4})[\x20.-]?[0-9]{3,4}[\x20.-]?[0-9]{4}(?![0-9])"
             r"|(?<![0-9+.-])(?<![0-9)]\x20)(?:\([0-9]{3}\)\x20?|[0-9]{3}[.-])[0-9]{3}[.-][0-9]{4}(?![\x20.-]?[0-9])",
}
# Quick tests that save the search in most texts.  Every valid strict or loose match passes
# its kind's test: a card number has 13 digits or more with at most one sign between two.
HINT = {"email": "@|[(\\[]at[)\\]]", "ip": "[0-9][.:]|[A-Fa-f]:", "card": r"[0-9](?:[\x20-]?+[0-9]){12}",
        "phone": r"\+[0-9]|[0-9]{3}[.-][0-9]{4}"}

# Gazetteer: beginnings or endings that real values have.
KNOWN = {
    "email": r"(?i)(\.|dot[)\]] ?)(com|org|net|edu|gov|info|io|eu|uk|de|fr|es|it|nl|ch|at|us|ca|au|jp)$",
    "ip": r"^(?!0|127\.|255\.|22[4-9]\.|2[34][0-9]\.)",
    "card": r"^(4|5[1-5]|2[2-7]|3[0-9]|6)",
    "phone": r"^(\+(1|7|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|[2-9][0-9]{2})|\(?[2-9])",
}
NEAR = {  # context words right before a value that speak for its kind
    "email": r"(?i)(mail|contact|write|from|to)\W*$", "ip": r"(?i)(ip|address|host|server|from)\W*$",
    "card": r"(?i)(card|visa|mastercard|credit|paid|payment)\W*$", "phone": r"(?i)(phone|call|tel|mobile|fax|cell)\W*$",
}
AGAINST = r"(?i)(version|release|v|order|isbn|issn|section|invoice|ref|id|no|sha|hash)\W*$"
LABELERS = ("pattern", "gazetteer", "context", "edges")
FEATURES = ("spaced", "repetitive", "joined_before", "joined_after", "speaks_for", "speaks_against")


def matches(text: Column, pattern: str, keep: Callable[[Column], Column]) -> Column:
    """Start, end (code points, exclusive) and value of every match whose value passes
    ``keep``, from left to right.

    Others are passed over at once: the list is copied at each match, so it has to stay short
    in a text full of numbers.
    """
    between = F.transform(F.split(text, pattern, -1), F.length)
    pairs = F.zip_with(between, F.regexp_extract_all(text, F.lit(pattern), F.lit(0)),
                       lambda gap, value: F.struct(gap.alias("gap"), value.alias("value")))

    def extend(found: Column, pair: Column) -> Column:
        start = found["at"] + pair["gap"]
        end = start + F.length(pair["value"])
        span = F.struct(start.alias("start"), end.alias("end"), pair["value"].alias("value"))
        spans = F.when(keep(pair["value"]), F.concat(found["spans"], F.array(span))).otherwise(found["spans"])
        return F.struct(end.alias("at"), spans.alias("spans"))

    return F.aggregate(F.filter(pairs, lambda p: p["value"].isNotNull()),
                       F.struct(F.lit(0).alias("at"), F.array().cast(SPAN).alias("spans")), extend,
                       lambda found: found["spans"])


def _luhn(digits: Column) -> Column:
    """Whether the check digit of a number of up to 19 digits is right."""
    def add(total: Column, place: Column) -> Column:
        digit = F.substring(digits, -place - 1, F.lit(1)).cast("int")
        twice = F.when(digit > 4, 2 * digit - 9).otherwise(2 * digit)
        return total + F.when(place % 2 == 1, twice).otherwise(digit)

    return F.aggregate(F.sequence(F.lit(0), F.length(digits) - 1), F.lit(0), add) % 10 == 0


def valid(kind: str, value: Column) -> Column:
    """The check that a match of the strict pattern has to pass."""
    if kind == "email":
        return F.lit(True)
    if kind == "ip":
        return F.forall(F.split(value, r"\."), lambda part: F.coalesce(part.try_cast("bigint") <= 255, F.lit(False)))
    digits = F.regexp_replace(value, "[^0-9]", "")
    if kind == "card":
        return F.when(F.length(digits).between(13, 19), _luhn(digits)).otherwise(False)
    return F.length(digits).between(9, 15)


def strict_spans(text: Column, kind: str) -> Column:
    found = matches(text, STRICT[kind], lambda value: valid(kind, value))
    return F.when(text.rlike(HINT[kind]), found).otherwise(F.array().cast(SPAN))


def loose_spans(text: Column, kind: str) -> Column:
    found = matches(text, LOOSE[kind], lambda value: valid(kind, value) if kind == "card" else F.lit(True))
    return F.when(text.rlike(HINT[kind]), found).otherwise(F.array().cast(SPAN))


def _judged(text: Column, kind: str, spans: Column, strict: bool) -> Column:
    """Spans with the labelers' votes (-1, 0 or 1) and the classifier's features."""
    def vote(yes: Column, no: Column) -> Column:
        return F.when(yes, 1).when(no, -1).otherwise(0)

    def judge(span: Column) -> Column:
        value = span["value"]
        before = F.substring(text, F.greatest(span["start"] - 15, F.lit(1)), F.least(span["start"], F.lit(16)))
        after = F.substring(text, span["end"] + 1, F.lit(1))
        joined = [before.rlike("[A-Za-z0-9_]$"), after.rlike("^[A-Za-z0-9_]")]
        near, against = before.rlike(NEAR[kind]), before.rlike(AGAINST)
        known = value.rlike(KNOWN[kind])
        flags = [value.contains(" "), value.rlike(r"([0-9])\1{5}"), *joined, near, against]
        return F.struct(
            F.lit(kind).alias("kind"), span["start"].alias("start"), span["end"].alias("end"),
            F.lit(strict).alias("strict"),
            F.array(F.lit(1) if strict else vote(valid(kind, value), F.lit(kind in ("card", "phone"))),
                    vote(known, ~known), vote(near, against), vote(~(joined[0] | joined[1]), joined[0] | joined[1])
                    ).alias("votes"),
            F.array(*(flag.cast("int") for flag in flags)).alias("flags"))

    return F.transform(spans, judge)


def candidates(text: Column) -> Column:
    """All strict and loose spans of a text, with votes and features."""
    return F.concat(*(_judged(text, kind, find(text, kind), strict) for kind in KINDS
                      for find, strict in ((strict_spans, True), (loose_spans, False))))


def reliabilities(votes: np.ndarray, counts: np.ndarray, rounds: int = 50) -> tuple[np.ndarray, np.ndarray]:
    """For each vote pattern the probability that it is personal data, and for each
    labeler the share of its votes given to either class, by expectation-maximisation."""
    right = np.clip(0.5 + 0.35 * votes, 0.15, 0.85)
    belief = right.prod(axis=1) / (right.prod(axis=1) + (1 - right).prod(axis=1))
    shares = np.zeros((2, votes.shape[1], 3))
    for _ in range(rounds):
        weight = np.stack([(1 - belief) * counts, belief * counts])
        for value in range(3):
            shares[:, :, value] = weight @ (votes == value - 1) + 0.5
        shares /= shares.sum(axis=2, keepdims=True)
        prior = (weight.sum(axis=1) + 1) / (counts.sum() + 2)
        chance = np.stack([prior[y] * shares[y][np.arange(votes.shape[1]), votes + 1].prod(axis=1) for y in (0, 1)])
        belief = chance[1] / chance.sum(axis=0)
    return belief, shares


def train(found: DataFrame) -> dict[str, float]:
    """Weights of the span classifier from the ``candidates`` column of all texts."""
    patterns = (found.select(F.explode("candidates").alias("c")).groupBy("c.kind", "c.votes", "c.flags")
                .count().orderBy("kind", "votes", "flags").collect())
    names = ["always", *KINDS, *FEATURES, *LABELERS]
    if not patterns:
        return dict.fromkeys(names, 0.0)
    votes, counts = np.array([p["votes"] for p in patterns]), np.array([p["count"] for p in patterns], float)
    target, _ = reliabilities(votes, counts)
    rows = np.array([[1, *(p["kind"] == k for k in KINDS), *p["flags"], *p["votes"]] for p in patterns], float)
    weights = np.zeros(len(names))
    for _ in range(30):  # Newton steps of a ridge-penalised logistic regression
        chance = 1 / (1 + np.exp(-np.clip(rows @ weights, -30, 30)))
        hessian = (rows * (counts * chance * (1 - chance))[:, None]).T @ rows + np.eye(len(names))
        weights -= np.clip(np.linalg.solve(hessian, rows.T @ (counts * (chance - target)) + weights), -3, 3)
    return dict(zip(names, map(float, weights)))


def chosen_spans(found: Column, weights: dict[str, float]) -> Column:
    """Strict spans and the loose ones that the classifier accepts and that overlap no
    span taken before, by kind and start."""
    def accepted(span: Column) -> Column:
        parts = [weights["always"], *(F.when(span["kind"] == k, weights[k]).otherwise(0.0) for k in KINDS),
                 *(span["flags"][i] * weights[name] for i, name in enumerate(FEATURES)),
                 *(span["votes"][i] * weights[name] for i, name in enumerate(LABELERS))]
        return reduce(lambda a, b: a + b, parts[1:], F.lit(parts[0])) > 0

    def add(taken: Column, span: Column) -> Column:
        free = ~F.exists(taken, lambda other: (other["start"] < span["end"]) & (span["start"] < other["end"]))
        return F.when(free, F.concat(taken, F.array(span))).otherwise(taken)

    strict = F.filter(found, lambda span: span["strict"])
    loose = F.filter(found, lambda span: ~span["strict"] & accepted(span))
    order = lambda span: F.struct(F.array_position(F.lit(list(KINDS)), span["kind"]).alias("order"),
                                  span["start"].alias("start"), span["end"].alias("end"), span["kind"].alias("kind"),
                                  span["strict"].alias("strict"))
    return F.sort_array(F.transform(F.aggregate(loose, strict, add), order))


def listed(spans: Column) -> Column:
    """``kind:start:end`` of each span, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def personal_data(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key`` and ``spans`` (kind, start, end, strict; by kind and start) per input row.

    NULL and empty texts have no spans.  Texts are read once; spans are decided on the
    stored candidates.
    """
    content = F.coalesce(F.col(text), F.lit(""))
    found = stored(docs.select(key, candidates(content).alias("candidates")), "candidates")
    return found.select(key, chosen_spans(F.col("candidates"), train(found)).alias("spans"))


def redact(docs: DataFrame, text: str = "text") -> DataFrame:
    """Replace personal data in a text column by its kind, such as ``[EMAIL]``.  Other
    columns, and texts without any, stay as they are."""
    found = candidates(F.coalesce(F.col(text), F.lit("")))
    weights = train(docs.select(found.alias("candidates")))

    def cut(done: Column, span: Column) -> Column:
        gap = F.substring(text, done["at"] + 1, span["start"] - done["at"])
        piece = F.concat(gap, F.lit("["), F.upper(span["kind"]), F.lit("]"))
        return F.when(span["start"] < done["at"], F.struct(
            F.greatest(done["at"], span["end"]).alias("at"), done["parts"].alias("parts"))).otherwise(
            F.struct(span["end"].alias("at"), F.concat(done["parts"], F.array(piece)).alias("parts")))

    by_start = F.sort_array(F.transform(F.col("_spans"), lambda s: F.struct(
        s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"))))
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("parts"))
    clean = F.aggregate(by_start, start, cut, lambda done: F.concat(
        F.array_join(done["parts"], ""), F.substring(text, done["at"] + 1, F.length(text))))
    return docs.withColumn("_spans", chosen_spans(found, weights)).withColumn(
        text, F.when(F.size("_spans") > 0, clean).otherwise(F.col(text))).drop("_spans")


def personal_data_digests(docs: DataFrame) -> DataFrame:
    """Counts of strict spans by kind, their digest, and the list of all spans."""
    strict = F.filter("spans", lambda span: span["strict"])
    count = lambda kind: F.size(F.filter(strict, lambda span: span["kind"] == kind)).cast("long")
    return personal_data(docs).select(
        "doc_id", *(count(kind).alias(f"n_{kind}") for kind in KINDS),
        F.sha2(listed(strict), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))
