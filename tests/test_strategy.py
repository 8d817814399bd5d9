"""Ratings and podium chances over rows made up for the test; stops and stints are
compared with reference SQL in test_reference_sql.py."""

from __future__ import annotations

import datetime
import itertools
import random
import re

import numpy as np
import pytest
from paddock.plans.laps import close_duels
from paddock.plans.ratings import driver_rating
from paddock.plans.strategy import pit_undercuts, stint_pace


def test_ratings_solve_the_equations(spark):
    pick = random.Random(4)
    # Two groups of drivers who never share a team, and a driver without a teammate.
    rows = [(race, team, driver, pick.randrange(1, 9)) for race in range(40) for team in (1, 2, 3)
            for driver in pick.sample(range(10) if team < 3 else range(20, 24), pick.randrange(1, 4))]
    rows += [(1, 9, 99, 1), *rows[:5]]
    results = spark.createDataFrame(rows, "race_id long, constructor_id long, driver_id long, position_order int")
    place: dict = {}
    for race, team, driver, order in rows:
        place[race, team, driver] = min(order, place.get((race, team, driver), order))
    votes = np.zeros((100, 100))
    for (race, team, a), won in place.items():
        for (other, same, b), lost in place.items():
            if (race, team) == (other, same) and won < lost:
                votes[a, b] += 1
    known = np.flatnonzero(votes.sum(0) + votes.sum(1))
    votes = votes[np.ix_(known, known)]
    given, n = votes.sum(0), len(known)
    spread = np.where(given > 0, votes / np.where(given > 0, given, 1), 1 / n)
    exact = np.linalg.solve(np.eye(n) - 0.85 * spread, np.full(n, 0.15 / n))
    found = {r.driver_id: r for r in driver_rating(results).collect()}
    assert sorted(found) == known.tolist()
    for i, driver in enumerate(known):
        row = found[driver]
        assert (row.votes_received, row.votes_given) == (votes[i].sum(), given[i])
        assert row.score == pytest.approx(exact[i], rel=1e-3)
    assert driver_rating(results.limit(0)).collect() == []


def _shuffles(df) -> int:
    return df._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning")


def test_laps_dealt_by_race_are_shuffled_no_more_than_needed(spark):
    laps = spark.createDataFrame([], "race_id bigint, driver_id bigint, lap int, position int, milliseconds int")
    pits = spark.createDataFrame([], "race_id bigint, driver_id bigint, stop int, lap int")
    laps, pits = laps.repartition("race_id"), pits.repartition("race_id")
    assert _shuffles(close_duels(laps)) == 1
    assert _shuffles(stint_pace(laps, pits)) == 2


def test_laps_that_decide_no_undercut_are_not_shuffled(spark):
    # Car 2 stops on lap 4 right behind car 1, which stops on lap 6 and comes out behind.
    laps = spark.createDataFrame([(1, car, lap, car if lap < 7 else 3 - car) for car in (1, 2) for lap in range(1, 40)],
                                 "race_id bigint, driver_id bigint, lap int, position int")
    pits = spark.createDataFrame([(1, 2, 4), (1, 1, 6)], "race_id bigint, driver_id bigint, lap int")
    found = pit_undercuts(pits, laps)
    assert [tuple(r) for r in found.collect()] == [(1, 2, 1, 4, 6, True)]
    assert "specifiedwindowframe(RangeFrame, -6, -1)" in found._jdf.queryExecution().optimizedPlan().toString()
