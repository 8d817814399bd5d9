"""Race strategy from laps and pit stops: undercuts and pace per stint.

Inputs are current processed-shaped rows.  Stops of one driver on one lap count once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paddock.plans.current import CURRENT_PIT_STOPS_SQL

CAR = ["race_id", "driver_id"]
UNDERCUT_LAPS = 5   # the rival stops at most so many laps later


def stop_laps(pits: DataFrame) -> DataFrame:
    """The laps on which each car stopped."""
    return pits.select(*CAR, "lap").distinct()


def _race_events(laps: DataFrame, pits: DataFrame, value: str) -> DataFrame:
    """Laps (``stop`` 0) with one more column and stops (``stop`` 1) in one frame, to be put in
    order per race instead of being joined."""
    stops = stop_laps(pits).select(*CAR, "lap", F.lit(None).cast("int").alias(value), F.lit(1).alias("stop"))
    return laps.select(*CAR, "lap", value, F.lit(0).alias("stop")).unionByName(stops)


def pit_undercuts(pits: DataFrame, laps: DataFrame) -> DataFrame:
    """Stops made to get past the car ahead, which stops up to five laps later.

    The attempt is decided one lap after the rival's stop.  The rival is the car one place
    ahead on the lap before the stop.  Only laps that can decide an attempt, those soon
    after a stop, are shuffled by car and lap.
    """
    car = Window.partitionBy(*CAR).orderBy("lap")
    race = Window.partitionBy("race_id").orderBy("driver_id", "lap")   # keeps whole races together for all windows below
    events = _race_events(laps.where("position IS NOT NULL"), pits, "position").withColumn(
        "_order", F.row_number().over(race)).where("_order > 0")
    cars = (events.withColumn("next_stop", F.min(F.when(F.col("stop") == 1, F.col("lap"))).over(
                car.rangeBetween(1, UNDERCUT_LAPS + 1)))
            .withColumn("stopped", F.max("stop").over(car.rangeBetween(-UNDERCUT_LAPS - 1, -1)))
            .where("stop = 0"))
    one_ahead = Window.partitionBy("race_id", "lap").orderBy("position").rangeBetween(-1, -1)
    attempts = (cars.withColumn("rivals", F.collect_list(F.struct("driver_id", "next_stop")).over(one_ahead))
                .where(F.col("next_stop") == F.col("lap") + 1)
                .select(*CAR, F.col("next_stop").alias("stop_lap"), F.explode("rivals").alias("rival"))
                .where("rival.next_stop > stop_lap AND rival.driver_id != driver_id")
                .select(*CAR, F.col("rival.driver_id").alias("rival_id"), "stop_lap",
                        F.col("rival.next_stop").alias("rival_stop_lap"), (F.col("rival.next_stop") + 1).alias("lap")))
    places = cars.where("stopped = 1").select(*CAR, "lap", "position")
    return (attempts.join(places.withColumnRenamed("position", "own"), [*CAR, "lap"])
            .join(places.withColumnsRenamed({"driver_id": "rival_id", "position": "other"}),
                  ["race_id", "rival_id", "lap"])
            .select(*CAR, "rival_id", "stop_lap", "rival_stop_lap", (F.col("own") < F.col("other")).alias("succeeded")))


def stint_pace(laps: DataFrame, pits: DataFrame) -> DataFrame:
    """Laps, mean time and wear of each car between its pit stops.

    The lap of a stop ends a stint.  Lap 1 and laps with a stop say nothing about pace and
    are left out of ``mean_ms`` and ``wear_ms_per_lap``, the slope of the least-squares
    line through the lap times.  Only races with a pit stop count.  Laps and stops are put
    in one order per race, so that they are sorted once instead of joined.
    """
    events = _race_events(laps, pits, "milliseconds")
    race = Window.partitionBy("race_id").orderBy("driver_id", "lap").rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing)
    car = Window.partitionBy(*CAR).orderBy("lap")
    stints = (events.where("race_id IS NOT NULL").withColumn("stops", F.max("stop").over(race))
              .withColumn("earlier", F.sum("stop").over(car.rangeBetween(Window.unboundedPreceding, -1)))
              .withColumn("stopped", F.max("stop").over(car.rangeBetween(0, 0)))
              .where("stop = 0 AND stops = 1")
              .withColumn("stint", (1 + F.coalesce("earlier", F.lit(0))).cast("int")))
    pace = F.when((F.col("lap") > 1) & (F.col("stopped") == 0), F.col("milliseconds").cast("double"))
    return stints.withColumn("pace", pace).groupBy(*CAR, "stint").agg(
        F.min("lap").alias("first_lap"), F.max("lap").alias("last_lap"), F.count("*").alias("laps"),
        F.avg("pace").alias("mean_ms"),
        F.when(F.count("pace") > 1, F.regr_slope(F.col("pace"), F.col("lap").cast("double"))).alias("wear_ms_per_lap"))


# Reference SQL (DuckDB over the landing tables).
_CURRENT = "WITH " + CURRENT_PIT_STOPS_SQL + """,
laps AS (SELECT raceId AS race_id, driverId AS driver_id, lap, position, milliseconds FROM raw_lap_times
         QUALIFY row_number() OVER (PARTITION BY raceId, driverId, lap ORDER BY file_date DESC) = 1),
stops AS (SELECT DISTINCT race_id, driver_id, lap FROM pits)"""

PIT_UNDERCUTS_SQL = _CURRENT + """,
tries AS (
  SELECT s.race_id, s.driver_id, b.driver_id AS rival_id, s.lap AS stop_lap,
         (SELECT min(n.lap) FROM stops n WHERE n.race_id = s.race_id AND n.driver_id = b.driver_id
          AND n.lap > s.lap) AS rival_stop_lap
  FROM stops s JOIN laps a ON a.race_id = s.race_id AND a.driver_id = s.driver_id AND a.lap = s.lap - 1
  JOIN laps b ON b.race_id = s.race_id AND b.lap = s.lap - 1 AND b.position = a.position - 1
  WHERE NOT EXISTS (SELECT 1 FROM stops n WHERE n.race_id = s.race_id AND n.driver_id = b.driver_id AND n.lap = s.lap))
SELECT t.race_id, t.driver_id, t.rival_id, stop_lap, rival_stop_lap, a.position < b.position AS succeeded
FROM tries t JOIN laps a ON a.race_id = t.race_id AND a.driver_id = t.driver_id AND a.lap = rival_stop_lap + 1
JOIN laps b ON b.race_id = t.race_id AND b.driver_id = t.rival_id AND b.lap = rival_stop_lap + 1
WHERE rival_stop_lap <= stop_lap + 5 AND a.position IS NOT NULL AND b.position IS NOT NULL"""

STINT_PACE_SQL = _CURRENT + """,
x AS (SELECT l.*, 1 + (SELECT count(*) FROM stops s WHERE s.race_id = l.race_id AND s.driver_id = l.driver_id
                       AND s.lap < l.lap) AS stint,
             CASE WHEN lap > 1 AND NOT EXISTS (SELECT 1 FROM stops s WHERE s.race_id = l.race_id
                  AND s.driver_id = l.driver_id AND s.lap = l.lap) THEN milliseconds::DOUBLE END AS pace
      FROM laps l WHERE race_id IN (SELECT race_id FROM stops))
SELECT race_id, driver_id, stint::INTEGER AS stint, min(lap) AS first_lap, max(lap) AS last_lap, count(*) AS laps,
       avg(pace) AS mean_ms, CASE WHEN count(pace) > 1 THEN regr_slope(pace, lap) END AS wear_ms_per_lap
FROM x GROUP BY race_id, driver_id, stint"""
