"""Pit-stop analytics over the current pit_stops table.

Inputs are processed-shaped current rows (``race_id, driver_id, stop, lap,
time, duration, milliseconds``).  Medians use Spark's exact ``median``
aggregate, whose partial buffers hold value counts, so a large team-season
is merged from partial results rather than gathered in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paddock.plans.current import CURRENT_PIT_STOPS_SQL, CURRENT_RACES_SQL, CURRENT_RESULTS_SQL


def pit_stop_summary(pits: DataFrame) -> DataFrame:
    """Stops, total and fastest stationary time, last stop lap per race and car."""
    return pits.groupBy("race_id", "driver_id").agg(
        F.count(F.lit(1)).alias("stops"),
        F.sum(F.col("milliseconds").cast("bigint")).alias("total_ms"),
        F.min("milliseconds").alias("fastest_ms"),
        F.max("lap").alias("last_lap"),
    )


def fastest_pit_stops(pits: DataFrame, races: DataFrame, top: int = 10) -> DataFrame:
    """The ``top`` fastest stops of each season, ranked 1..top.

    ``row_number() <= top`` over the season lets Spark keep only the best
    ``top`` rows per season in each map task before the shuffle.
    """
    stops = (pits.where(F.col("milliseconds").isNotNull())
             .join(races.select("race_id", "race_year"), "race_id"))
    w = Window.partitionBy("race_year").orderBy("milliseconds", "race_id", "driver_id", "stop")
    return (stops.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= top)
            .select("race_year", "rank", "race_id", "driver_id", "stop", "milliseconds"))


def team_pit_median(pits: DataFrame, results: DataFrame, races: DataFrame) -> DataFrame:
    """Median stop time per season and team.

    A stop's team is the constructor of the car's result in that race; cars
    whose results name more than one constructor are left out.
    """
    teams = (results.groupBy("race_id", "driver_id")
             .agg(F.count_distinct("constructor_id").alias("_teams"),
                  F.min("constructor_id").alias("constructor_id"))
             .where(F.col("_teams") == 1).drop("_teams"))
    stops = (pits.where(F.col("milliseconds").isNotNull())
             .join(teams, ["race_id", "driver_id"])
             .join(races.select("race_id", "race_year"), "race_id"))
    return stops.groupBy("race_year", "constructor_id").agg(
        F.count(F.lit(1)).alias("stops"),
        F.median("milliseconds").cast("double").alias("median_ms"),
    )


# Reference SQL (DuckDB over the landing tables) for the pit-stop jobs.
PIT_STOP_SUMMARY_SQL = "WITH " + CURRENT_PIT_STOPS_SQL + """
SELECT race_id, driver_id, count(*) AS stops, sum(milliseconds)::BIGINT AS total_ms,
       min(milliseconds) AS fastest_ms, max(lap) AS last_lap
FROM pits GROUP BY race_id, driver_id"""

FASTEST_PIT_STOPS_SQL = "WITH " + CURRENT_PIT_STOPS_SQL + "," + CURRENT_RACES_SQL + """
SELECT * FROM (
  SELECT race_year, row_number() OVER (PARTITION BY race_year
           ORDER BY milliseconds, race_id, driver_id, stop) AS rank,
         race_id, driver_id, stop, milliseconds
  FROM pits JOIN races USING (race_id) WHERE milliseconds IS NOT NULL)
WHERE rank <= 10"""

TEAM_PIT_MEDIAN_SQL = "WITH " + CURRENT_PIT_STOPS_SQL + "," + CURRENT_RACES_SQL + "," + \
    CURRENT_RESULTS_SQL + """,
teams AS (
  SELECT race_id, driver_id, min(constructor_id) AS constructor_id FROM res
  GROUP BY ALL HAVING count(DISTINCT constructor_id) = 1)
SELECT race_year, constructor_id, count(*) AS stops, median(milliseconds)::DOUBLE AS median_ms
FROM pits JOIN teams USING (race_id, driver_id) JOIN races USING (race_id)
WHERE milliseconds IS NOT NULL GROUP BY race_year, constructor_id"""
