"""Lap-timing analytics over the current lap_times table.

Inputs are processed-shaped current rows (``race_id, driver_id, lap,
position, time, milliseconds``).  A lap is *timed* when ``milliseconds`` is
not NULL.  Every window here is partitioned by race and driver or by race
and lap, so a window partition holds at most one race's laps of one car or
one lap's cars, however large the table grows; the rest are hash
aggregates with map-side partial aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

CAR = ["race_id", "driver_id"]


def timed(laps: DataFrame) -> DataFrame:
    return laps.where(F.col("milliseconds").isNotNull())


def slow_laps(laps: DataFrame, factor: float = 1.5) -> DataFrame:
    """Timed laps slower than ``factor`` x the car's median lap in that race."""
    w = Window.partitionBy(*CAR)
    with_median = timed(laps).withColumn("median_ms", F.median("milliseconds").over(w))
    return (with_median.where(F.col("milliseconds") > F.lit(factor) * F.col("median_ms"))
            .select("race_id", "driver_id", "lap", "milliseconds",
                    F.col("median_ms").cast("double")))


def cumulative_times(laps: DataFrame) -> DataFrame:
    """Running race time per car and lap, where defined.

    ``cumulative_ms`` at lap L is the sum over laps 1..L and is defined only
    when every lap 1..L has a timed row: among timed laps numbered from 1,
    the running count equals L exactly then.
    """
    w = Window.partitionBy(*CAR).orderBy("lap").rowsBetween(Window.unboundedPreceding, 0)
    t = timed(laps).where(F.col("lap") >= 1)
    return (t.withColumn("cumulative_ms", F.sum(F.col("milliseconds").cast("bigint")).over(w))
            .withColumn("_laps_so_far", F.count(F.lit(1)).over(w))
            .where(F.col("_laps_so_far") == F.col("lap"))
            .select("race_id", "driver_id", "lap", "cumulative_ms"))


def lap_leaders(laps: DataFrame) -> DataFrame:
    """Leader of every race lap: smallest cumulative time, ties to the smaller driver."""
    best = (cumulative_times(laps).groupBy("race_id", "lap")
            .agg(F.min(F.struct("cumulative_ms", "driver_id")).alias("b")))
    return best.select("race_id", "lap", F.col("b.driver_id").alias("driver_id"),
                       F.col("b.cumulative_ms").alias("cumulative_ms"))


def laps_led(laps: DataFrame) -> DataFrame:
    """Laps led per race and driver, with the first lap led."""
    return (lap_leaders(laps).groupBy("race_id", "driver_id")
            .agg(F.count(F.lit(1)).alias("laps_led"), F.min("lap").alias("first_lap_led")))


def gap_to_leader(laps: DataFrame) -> DataFrame:
    """Running time of every car at every lap and its gap to the lap leader."""
    w = Window.partitionBy("race_id", "lap")
    cum = cumulative_times(laps)
    return cum.select("race_id", "driver_id", "lap", "cumulative_ms",
                      (F.col("cumulative_ms") - F.min("cumulative_ms").over(w)).alias("gap_ms"))


def fastest_lap_per_race(laps: DataFrame) -> DataFrame:
    """Fastest timed lap of each race; ties to the smaller driver, then lap."""
    best = (timed(laps).groupBy("race_id")
            .agg(F.min(F.struct("milliseconds", "driver_id", "lap")).alias("b")))
    return best.select("race_id", F.col("b.driver_id").alias("driver_id"),
                       F.col("b.lap").alias("lap"), F.col("b.milliseconds").alias("milliseconds"))


def driver_race_pace(laps: DataFrame) -> DataFrame:
    """Timed laps, best, mean and population spread per race and car."""
    return timed(laps).groupBy(*CAR).agg(
        F.count(F.lit(1)).alias("timed_laps"),
        F.min("milliseconds").alias("best_ms"),
        F.avg("milliseconds").alias("mean_ms"),
        F.stddev_pop("milliseconds").alias("stddev_ms"),
    )


def overtakes(laps: DataFrame) -> DataFrame:
    """Places gained and lost lap over lap, per race and car.

    A pair is laps L-1 and L both present with a position; cars with lap
    rows but no pair get zeros.
    """
    w = Window.partitionBy(*CAR).orderBy("lap")
    prev_lap = F.lag("lap").over(w)
    prev_pos = F.lag("position").over(w)
    x = laps.select(*CAR, "lap", "position",
                    prev_lap.alias("prev_lap"), prev_pos.alias("prev_pos"))
    pair = ((F.col("prev_lap") == F.col("lap") - 1)
            & F.col("position").isNotNull() & F.col("prev_pos").isNotNull())
    gained = F.when(pair, F.greatest(F.col("prev_pos") - F.col("position"), F.lit(0))).otherwise(0)
    lost = F.when(pair, F.greatest(F.col("position") - F.col("prev_pos"), F.lit(0))).otherwise(0)
    return x.groupBy(*CAR).agg(F.sum(gained).cast("bigint").alias("places_gained"),
                               F.sum(lost).cast("bigint").alias("places_lost"))


def _with_race(laps: DataFrame, races: DataFrame) -> DataFrame:
    return timed(laps).join(races.select("race_id", "circuit_id", "race_year"), "race_id")


def circuit_lap_records(laps: DataFrame, races: DataFrame) -> DataFrame:
    """Fastest timed lap ever at each circuit (ties: race, driver, lap)."""
    best = (_with_race(laps, races).groupBy("circuit_id")
            .agg(F.min(F.struct("milliseconds", "race_id", "driver_id", "lap", "race_year")).alias("b")))
    return best.select("circuit_id", *[F.col(f"b.{c}").alias(c) for c in
                                       ("milliseconds", "race_id", "driver_id", "lap", "race_year")])


def approx_lap_time_quantiles(laps: DataFrame, races: DataFrame,
                              accuracy: int = 10000) -> DataFrame:
    """Exact lap count and approximate median and 90th percentile per circuit.

    ``percentile_approx`` keeps a mergeable sketch per group (relative rank
    error 1/accuracy), so a circuit's laps are never gathered in one place.
    """
    q = F.percentile_approx("milliseconds", [0.5, 0.9], accuracy)
    agg = _with_race(laps, races).groupBy("circuit_id").agg(
        F.count(F.lit(1)).alias("laps"), q.alias("q"))
    return agg.select("circuit_id", "laps", F.col("q")[0].cast("int").alias("p50_ms"),
                      F.col("q")[1].cast("int").alias("p90_ms"))


def first_lap_gains(results: DataFrame, laps: DataFrame) -> DataFrame:
    """Places gained on the opening lap by cars that started on the grid."""
    lap1 = (laps.where((F.col("lap") == 1) & F.col("position").isNotNull())
            .select(*CAR, F.col("position").alias("after_lap_1")))
    r = results.where(F.col("grid") > 0).select("result_id", *CAR, "grid")
    return (r.join(lap1, CAR)
            .select("result_id", *CAR, "grid", "after_lap_1",
                    (F.col("grid") - F.col("after_lap_1")).alias("gained")))


def results_laps_check(results: DataFrame, laps: DataFrame) -> DataFrame:
    """Results whose lap count disagrees with the lap-timing rows of their car.

    Only races that have lap timing are checked; a car with no lap rows in
    such a race has ``timed_laps`` = 0.
    """
    per_car = laps.groupBy(*CAR).agg(F.count_distinct("lap").alias("timed_laps"))
    timed_races = laps.select("race_id").distinct()
    r = results.join(timed_races, "race_id", "left_semi")
    return (r.join(per_car, CAR, "left")
            .select("result_id", *CAR, F.col("laps").alias("result_laps"),
                    F.coalesce("timed_laps", F.lit(0)).cast("bigint").alias("timed_laps"))
            .where(~F.col("result_laps").eqNullSafe(F.col("timed_laps"))))


def close_duels(laps: DataFrame, within_ms: int = 1000, least_laps: int = 5) -> DataFrame:
    """Runs of at least ``least_laps`` laps on which two cars stay within ``within_ms``.

    On each lap a car meets only those that pass within the limit after it.  Laps that are
    dealt by race already are not shuffled again.  ``swaps`` counts how often the car ahead
    changes during the duel; level cars count as led by the smaller id.
    """
    cars = cumulative_times(laps.where("race_id IS NOT NULL AND driver_id IS NOT NULL"))
    behind = Window.partitionBy("race_id", "lap").orderBy("cumulative_ms").rangeBetween(0, within_ms)
    car = F.struct("cumulative_ms", "driver_id")
    # Level cars are in each other's range; the order by id leaves each pair once.
    pairs = cars.withColumn("next", F.collect_list(car).over(behind)).select(
        "race_id", "lap", car.alias("car"), F.explode(F.filter("next", lambda other: other > car)).alias("other"))
    first = F.col("car.driver_id") < F.col("other.driver_id")
    a, b = F.when(first, F.col("car")).otherwise(F.col("other")), F.when(first, F.col("other")).otherwise(F.col("car"))
    close = pairs.select("race_id", "lap", a["driver_id"].alias("driver_a"), a["cumulative_ms"].alias("a_ms"),
                         b["driver_id"].alias("driver_b"), b["cumulative_ms"].alias("b_ms"))
    pair = ["race_id", "driver_a", "driver_b"]
    w = Window.partitionBy(*pair).orderBy("lap")
    a_leads = F.col("a_ms") <= F.col("b_ms")
    swapped = (F.lag("lap").over(w) == F.col("lap") - 1) & (F.lag(a_leads).over(w) != a_leads)
    runs = close.select(*pair, "lap", (F.col("lap") - F.row_number().over(w)).alias("run"), swapped.alias("swapped"))
    return (runs.groupBy(*pair, "run").agg(
        F.min("lap").alias("first_lap"), F.max("lap").alias("last_lap"), F.count("*").alias("laps"),
        F.count_if("swapped").alias("swaps"))
        .where(F.col("laps") >= least_laps).drop("run"))


# Reference SQL (DuckDB, over the landing tables as views) stating what each
# lap job returns; the test suite compares the Spark jobs with it.
CURRENT_LAPS_SQL = """
laps AS (
  SELECT raceId AS race_id, driverId AS driver_id, lap, position, time, milliseconds
  FROM raw_lap_times
  QUALIFY row_number() OVER (PARTITION BY raceId, driverId, lap ORDER BY file_date DESC) = 1),
timed AS (SELECT * FROM laps WHERE milliseconds IS NOT NULL)"""

CUMULATIVE_SQL = CURRENT_LAPS_SQL + """,
cum AS (
  SELECT race_id, driver_id, lap, cumulative_ms FROM (
    SELECT race_id, driver_id, lap,
           sum(milliseconds::BIGINT) OVER w AS cumulative_ms, count(*) OVER w AS n
    FROM timed WHERE lap >= 1
    WINDOW w AS (PARTITION BY race_id, driver_id ORDER BY lap
                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))
  WHERE n = lap),
leaders AS (
  SELECT race_id, lap, driver_id, cumulative_ms FROM cum
  QUALIFY row_number() OVER (PARTITION BY race_id, lap ORDER BY cumulative_ms, driver_id) = 1)"""

SLOW_LAPS_SQL = "WITH " + CURRENT_LAPS_SQL + """,
m AS (SELECT race_id, driver_id, median(milliseconds) AS median_ms FROM timed GROUP BY ALL)
SELECT t.race_id, t.driver_id, t.lap, t.milliseconds, m.median_ms::DOUBLE AS median_ms
FROM timed t JOIN m USING (race_id, driver_id)
WHERE t.milliseconds > 1.5 * m.median_ms"""

LAP_LEADERS_SQL = "WITH " + CUMULATIVE_SQL + """
SELECT race_id, lap, driver_id, cumulative_ms FROM leaders"""

LAPS_LED_SQL = "WITH " + CUMULATIVE_SQL + """
SELECT race_id, driver_id, count(*) AS laps_led, min(lap) AS first_lap_led
FROM leaders GROUP BY race_id, driver_id"""

GAP_TO_LEADER_SQL = "WITH " + CUMULATIVE_SQL + """
SELECT c.race_id, c.driver_id, c.lap, c.cumulative_ms, c.cumulative_ms - l.cumulative_ms AS gap_ms
FROM cum c JOIN leaders l USING (race_id, lap)"""

FASTEST_LAP_PER_RACE_SQL = "WITH " + CURRENT_LAPS_SQL + """
SELECT race_id, driver_id, lap, milliseconds FROM timed
QUALIFY row_number() OVER (PARTITION BY race_id ORDER BY milliseconds, driver_id, lap) = 1"""

DRIVER_RACE_PACE_SQL = "WITH " + CURRENT_LAPS_SQL + """
SELECT race_id, driver_id, count(*) AS timed_laps, min(milliseconds) AS best_ms,
       avg(milliseconds) AS mean_ms, stddev_pop(milliseconds) AS stddev_ms
FROM timed GROUP BY race_id, driver_id"""

OVERTAKES_SQL = "WITH " + CURRENT_LAPS_SQL + """,
p AS (
  SELECT race_id, driver_id, lap, position,
         lag(lap) OVER w AS prev_lap, lag(position) OVER w AS prev_pos
  FROM laps WINDOW w AS (PARTITION BY race_id, driver_id ORDER BY lap))
SELECT race_id, driver_id,
  sum(CASE WHEN prev_lap = lap - 1 AND position IS NOT NULL AND prev_pos IS NOT NULL
           THEN greatest(prev_pos - position, 0) ELSE 0 END)::BIGINT AS places_gained,
  sum(CASE WHEN prev_lap = lap - 1 AND position IS NOT NULL AND prev_pos IS NOT NULL
           THEN greatest(position - prev_pos, 0) ELSE 0 END)::BIGINT AS places_lost
FROM p GROUP BY race_id, driver_id"""

_CURRENT_RACES_SQL = """
races AS (
  SELECT raceId AS race_id, year AS race_year, circuitId AS circuit_id FROM raw_races
  QUALIFY row_number() OVER (PARTITION BY raceId ORDER BY file_date DESC) = 1)"""

CIRCUIT_LAP_RECORDS_SQL = "WITH " + CURRENT_LAPS_SQL + "," + _CURRENT_RACES_SQL + """
SELECT circuit_id, milliseconds, race_id, driver_id, lap, race_year
FROM timed JOIN races USING (race_id)
QUALIFY row_number() OVER (PARTITION BY circuit_id
                           ORDER BY milliseconds, race_id, driver_id, lap) = 1"""

FIRST_LAP_GAINS_SQL = "WITH " + CURRENT_LAPS_SQL + """,
res AS (
  SELECT resultId AS result_id, raceId AS race_id, driverId AS driver_id, grid
  FROM raw_results
  QUALIFY row_number() OVER (PARTITION BY resultId ORDER BY file_date DESC) = 1)
SELECT r.result_id, r.race_id, r.driver_id, r.grid, l.position AS after_lap_1,
       r.grid - l.position AS gained
FROM res r JOIN laps l ON l.race_id = r.race_id AND l.driver_id = r.driver_id
WHERE r.grid > 0 AND l.lap = 1 AND l.position IS NOT NULL"""

RESULTS_LAPS_CHECK_SQL = "WITH " + CURRENT_LAPS_SQL + """,
res AS (
  SELECT resultId AS result_id, raceId AS race_id, driverId AS driver_id, laps
  FROM raw_results
  QUALIFY row_number() OVER (PARTITION BY resultId ORDER BY file_date DESC) = 1),
per_car AS (SELECT race_id, driver_id, count(DISTINCT lap) AS timed_laps FROM laps GROUP BY ALL)
SELECT r.result_id, r.race_id, r.driver_id, r.laps AS result_laps,
       coalesce(p.timed_laps, 0) AS timed_laps
FROM res r LEFT JOIN per_car p USING (race_id, driver_id)
WHERE r.race_id IN (SELECT race_id FROM laps)
  AND r.laps IS DISTINCT FROM coalesce(p.timed_laps, 0)"""

CLOSE_DUELS_SQL = "WITH " + CUMULATIVE_SQL + """,
close AS (
  SELECT race_id, a.driver_id AS driver_a, b.driver_id AS driver_b, lap, a.cumulative_ms <= b.cumulative_ms AS a_leads
  FROM cum a JOIN cum b USING (race_id, lap)
  WHERE a.driver_id < b.driver_id AND abs(a.cumulative_ms - b.cumulative_ms) <= 1000),
steps AS (
  SELECT *, lap - row_number() OVER w AS run, lag(a_leads) OVER w AS a_led, lag(lap) OVER w AS lap_before
  FROM close WINDOW w AS (PARTITION BY race_id, driver_a, driver_b ORDER BY lap))
SELECT race_id, driver_a, driver_b, min(lap) AS first_lap, max(lap) AS last_lap, count(*) AS laps,
       count(*) FILTER (WHERE lap_before = lap - 1 AND a_led <> a_leads) AS swaps
FROM steps GROUP BY race_id, driver_a, driver_b, run HAVING count(*) >= 5"""
