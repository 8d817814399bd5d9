"""Driver ratings from results against teammates, who have the same car.

The driver behind gives its vote to the teammate ahead.  A driver's score is what a
long walk along these votes finds there, so beating a strong teammate counts for more,
and drivers of different teams and years compare through the teammates they share.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paddock.operators.tables import read_table
from paddock.session import new_workspace

FOLLOW = 0.85        # share of a score that follows votes; the rest is spread evenly
STEPS = 10           # steps of the walk between two written results


def teammate_votes(results: DataFrame) -> DataFrame:
    """``loser``, ``winner`` and ``votes``: how often one finished behind the other in the same team."""
    cars = results.groupBy("race_id", "constructor_id", "driver_id").agg(F.min("position_order").alias("place"))
    team = ["race_id", "constructor_id"]
    behind = cars.select(*team, F.col("driver_id").alias("loser"), F.col("place").alias("lost"))
    ahead = cars.select(*team, F.col("driver_id").alias("winner"), F.col("place").alias("won"))
    return behind.join(ahead, team).where("lost > won").groupBy("loser", "winner").agg(F.count("*").alias("votes"))


def driver_rating(results: DataFrame, accuracy: float = 0.0005) -> DataFrame:
    """One row per driver with a vote: ``votes_received``, ``votes_given``, ``score``.

    Scores sum to 1.  A driver who gave no vote spreads its score over all.  That only
    scales all scores alike, so the walk leaves it out and the sum is set to 1 at the end.
    Each step adds what arrives over paths that are one vote longer.  As every driver
    starts with 1, all later steps together add at most ``last * largest`` to a score,
    relative to it, where ``last`` is the largest relative gain of this step and
    ``largest`` the highest total; the walk ends when that is within ``accuracy``.
    """
    spark = results.sparkSession
    folder = new_workspace(spark, "ratings")

    def written(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return read_table(spark, f"{folder}/{name}", df.schema)

    votes = written(teammate_votes(results), "votes")
    given = votes.groupBy(F.col("loser").alias("driver_id")).agg(F.sum("votes").alias("votes_given"))
    received = votes.groupBy(F.col("winner").alias("driver_id")).agg(F.sum("votes").alias("votes_received"))
    drivers = written(given.join(received, "driver_id", "full").select(
        "driver_id", *(F.coalesce(c, F.lit(0)).alias(c) for c in ("votes_received", "votes_given"))), "drivers")
    follow = votes.join(given, votes["loser"] == given["driver_id"]).select(
        "loser", "winner", (FOLLOW * F.col("votes") / F.col("votes_given")).alias("share"), F.lit(0.0).alias("keep"))
    # Each driver also keeps its total, by a path to itself.
    paths = written(follow.union(drivers.select("driver_id", "driver_id", F.lit(0.0), F.lit(1.0))), "paths")
    totals, block = drivers.select("driver_id", F.lit(1.0).alias("gain"), F.lit(1.0).alias("total")), 0
    while True:
        for _ in range(STEPS):
            gain = F.col("share") * F.col("gain")
            totals = paths.join(totals, F.col("loser") == F.col("driver_id")).groupBy(F.col("winner").alias("driver_id")).agg(
                F.sum(gain).alias("gain"), F.sum(gain + F.col("keep") * F.col("total")).alias("total"))
        block += 1
        totals = written(totals, f"totals-{block}")
        last, largest, whole = totals.agg(
            F.max(F.col("gain") / F.col("total")), F.max("total"), F.sum("total")).first()
        if last is None or last * largest <= accuracy:
            scores = totals.select("driver_id", (F.col("total") / F.lit(whole)).alias("score"))
            return drivers.join(scores, "driver_id")
