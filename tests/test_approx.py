"""Approximate aggregates stay within their stated error of the exact values."""

from __future__ import annotations

import pytest

from paddock import jobs
from tests.compare import duck

EXACT_DRIVERS = """
WITH res AS (SELECT * FROM raw_results
             QUALIFY row_number() OVER (PARTITION BY resultId ORDER BY file_date DESC) = 1),
races AS (SELECT * FROM raw_races
          QUALIFY row_number() OVER (PARTITION BY raceId ORDER BY file_date DESC) = 1)
SELECT races.year AS race_year, count(DISTINCT res.driverId) AS drivers
FROM res JOIN races USING (raceId) GROUP BY 1"""

LAPS_BY_CIRCUIT = """
WITH laps AS (SELECT * FROM raw_lap_times
              QUALIFY row_number() OVER (PARTITION BY raceId, driverId, lap
                                         ORDER BY file_date DESC) = 1),
races AS (SELECT * FROM raw_races
          QUALIFY row_number() OVER (PARTITION BY raceId ORDER BY file_date DESC) = 1)
SELECT races.circuitId AS circuit_id, list(milliseconds ORDER BY milliseconds) AS ms
FROM laps JOIN races USING (raceId) WHERE milliseconds IS NOT NULL GROUP BY 1"""


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_distinct_drivers_within_five_percent(spark, data_dir, scale):
    sf = f"{data_dir}/{scale}"
    exact = dict(duck(sf).execute(EXACT_DRIVERS).fetchall())
    got = {r.race_year: r.drivers for r in jobs.approx_distinct_drivers_per_season(spark, sf).collect()}
    assert set(got) == set(exact)
    assert all(abs(got[y] - exact[y]) <= 0.05 * exact[y] for y in exact)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_lap_quantiles_within_one_percent_of_rank(spark, data_dir, scale):
    sf = f"{data_dir}/{scale}"
    exact = {c: ms for c, ms in duck(sf).execute(LAPS_BY_CIRCUIT).fetchall()}
    got = {r.circuit_id: r for r in jobs.approx_lap_time_quantiles(spark, sf).collect()}
    assert set(got) == set(exact)
    for c, ms in exact.items():
        n = len(ms)
        assert got[c].laps == n
        for value, q in ((got[c].p50_ms, 0.5), (got[c].p90_ms, 0.9)):
            lo = sum(1 for m in ms if m < value)
            hi = sum(1 for m in ms if m <= value)
            target = q * n
            assert lo - 0.01 * n <= target <= hi + 0.01 * n
