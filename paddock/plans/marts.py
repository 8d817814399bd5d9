"""Published tables: race results, driver standings, constructor standings.

``race_results`` joins each result to its race, the race's circuit, the
driver and the team (inner joins: results with an unknown reference are
left out).  Standings aggregate race results per season and rank them:
points descending, then wins descending, ties share a rank and leave a gap.

Two ways to build them give the same rows:

* incrementally, by ``publish`` in ``paddock.plans.batches``: after each
  delivery the touched races are rebuilt from the processed tables and the
  touched seasons re-ranked;
* in one pass with ``race_results_as_of``: every race is joined to the
  dimension versions current at the latest delivery that carried one of its
  results, which is what the incremental refresh leaves behind.

Join strategy is left to Spark: the dimensions are small, so adaptive
execution broadcasts them after measuring their size; nothing is forced.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paddock.functions import is_win, load_timestamp
from paddock.operators.versions import current_at, latest_versions, version_intervals
from paddock.sources.deliveries import RawSource
from paddock.sources.entities import CIRCUITS, CONSTRUCTORS, DRIVERS, RACES, RESULTS

RACE_RESULTS_COLUMNS = [
    "race_id", "race_year", "race_name", "race_date", "circuit_location",
    "driver_name", "driver_number", "driver_nationality", "team", "grid",
    "fastest_lap", "fastest_lap_time", "race_time", "points", "position",
    "file_date", "created_date",
]
DRIVER_STANDINGS_KEYS = ["race_year", "driver_name", "driver_nationality", "team"]
CONSTRUCTOR_STANDINGS_KEYS = ["race_year", "team"]
STANDINGS_VALUES = ["total_points", "wins", "rank"]


def _race_side(races: DataFrame, *extra: str) -> DataFrame:
    return races.select(
        "race_id", "race_year", F.col("name").alias("race_name"),
        F.col("race_timestamp").alias("race_date"), "circuit_id", *extra)


def _circuit_side(circuits: DataFrame, *extra: str) -> DataFrame:
    return circuits.select("circuit_id", F.col("location").alias("circuit_location"), *extra)


def _driver_side(drivers: DataFrame, *extra: str) -> DataFrame:
    return drivers.select(
        "driver_id", F.col("name").alias("driver_name"),
        F.col("number").alias("driver_number"),
        F.col("nationality").alias("driver_nationality"), *extra)


def _team_side(constructors: DataFrame, *extra: str) -> DataFrame:
    return constructors.select("constructor_id", F.col("name").alias("team"), *extra)


def _result_side(results: DataFrame) -> DataFrame:
    return results.select(
        "result_id", "race_id", "driver_id", "constructor_id", "grid", "fastest_lap",
        "fastest_lap_time", F.col("time").alias("race_time"), "points",
        "position", "file_date")


def _final(df: DataFrame, created_at: str | None) -> DataFrame:
    return df.withColumn("created_date", load_timestamp(created_at)).select("result_id", *RACE_RESULTS_COLUMNS)


def join_race_results(results: DataFrame, races: DataFrame, circuits: DataFrame,
                      drivers: DataFrame, constructors: DataFrame,
                      created_at: str | None = None) -> DataFrame:
    """Race results from processed-shaped current tables (inner joins).

    ``result_id`` comes first; readers of the published table don't see it, but it
    lets a later run compare published rows with fresh ones.
    """
    race_loc = _race_side(races).join(_circuit_side(circuits), "circuit_id")
    out = (_result_side(results)
           .join(race_loc, "race_id")
           .join(_driver_side(drivers), "driver_id")
           .join(_team_side(constructors), "constructor_id"))
    return _final(out, created_at)


def _versions(source: RawSource, entity, upto: str | None) -> DataFrame:
    raw = source.upto(entity, upto)
    rows = raw.select(*entity.processed_columns(), F.col("file_date"))
    return version_intervals(rows, list(entity.key)).drop("file_date")


def race_results_as_of(source: RawSource, upto: str | None = None,
                       created_at: str | None = None) -> DataFrame:
    """The race_results table after every delivery up to ``upto`` was
    ingested and published in date order, computed in one pass.

    Each race was last rebuilt at ``published_at``, the latest delivery that
    carried one of its results; its rows hold the current results joined to
    the dimension versions current at that delivery.
    """
    raw_results = source.upto(RESULTS, upto)
    published = (raw_results.groupBy(F.col("raceId").alias("race_id"))
                 .agg(F.max("file_date").alias("published_at")))
    results = latest_versions(raw_results, list(RESULTS.raw_key), few_versions=True).select(
        *RESULTS.processed_columns(), F.col("file_date"))
    facts = _result_side(results).join(published, "race_id")

    races = _versions(source, RACES, upto)
    circuits = _versions(source, CIRCUITS, upto)
    drivers = _versions(source, DRIVERS, upto)
    teams = _versions(source, CONSTRUCTORS, upto)

    def as_of(left: DataFrame, versions: DataFrame, side, key: str) -> DataFrame:
        v = side(versions, "valid_from", "valid_to")
        return (left.join(v, key).where(current_at(v, "published_at"))
                .drop("valid_from", "valid_to"))

    out = as_of(facts, races, _race_side, "race_id")
    out = as_of(out, circuits, _circuit_side, "circuit_id")
    out = as_of(out, drivers, _driver_side, "driver_id")
    out = as_of(out, teams, _team_side, "constructor_id")
    return _final(out.drop("published_at"), created_at)


def rank_by_levels(df: DataFrame, season: str, value_cols: Sequence[str]) -> DataFrame:
    """Add ``rank`` within ``season`` by ``value_cols`` descending (NULLs
    last); ties share a rank and leave a gap.

    Rows are first counted per distinct value level; the window runs over
    those levels only, whose number per season is bounded by the range of
    the values rather than by the number of rows, and the rank is joined
    back (null-safe) on the level.
    """
    levels = df.groupBy(season, *value_cols).agg(F.count(F.lit(1)).alias("_n"))
    order = [F.col(c).desc_nulls_last() for c in value_cols]
    above = Window.partitionBy(season).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    levels = levels.select(
        *[F.col(c).alias(f"_l_{c}") for c in (season, *value_cols)],
        (F.lit(1) + F.coalesce(F.sum("_n").over(above), F.lit(0))).cast("int").alias("rank"))
    cond = None
    for c in (season, *value_cols):
        term = df[c].eqNullSafe(levels[f"_l_{c}"])
        cond = term if cond is None else cond & term
    return df.join(levels, cond).drop(*[f"_l_{c}" for c in (season, *value_cols)])


def standings(race_results: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Points, wins and rank per ``keys`` (the first key is the season).

    ``total_points`` is NULL for a group whose points are all NULL and ranks
    last.  Aggregation runs partial-then-final; the rank is computed over
    the distinct (points, wins) levels of each season.
    """
    agg = race_results.groupBy(*keys).agg(
        F.sum("points").alias("total_points"),
        F.count_if(is_win("position")).alias("wins"),
    )
    return rank_by_levels(agg, keys[0], ["total_points", "wins"]).select(*keys, *STANDINGS_VALUES)


def driver_standings(race_results: DataFrame) -> DataFrame:
    return standings(race_results, DRIVER_STANDINGS_KEYS)


def points_only_ranks(table: DataFrame) -> DataFrame:
    """Driver standings plus ``points_rank``, which ignores wins."""
    by_points = rank_by_levels(table.withColumnRenamed("rank", "_rank"), table.columns[0], ["total_points"])
    return by_points.select(*DRIVER_STANDINGS_KEYS, "total_points", "wins", F.col("_rank").alias("rank"),
                            F.col("rank").alias("points_rank"))


def constructor_standings(race_results: DataFrame) -> DataFrame:
    return standings(race_results, CONSTRUCTOR_STANDINGS_KEYS)


# Reference SQL (DuckDB over the landing tables) for the published tables.
def _as_of_join(alias: str, table: str, key: str, left_key: str) -> str:
    return (f"JOIN (SELECT DISTINCT * FROM {table}) {alias} ON {alias}.{key} = {left_key} "
            f"AND {alias}.file_date <= x.published_at")


RACE_RESULTS_SQL = """
WITH res AS (SELECT * FROM raw_results
             QUALIFY row_number() OVER (PARTITION BY resultId ORDER BY file_date DESC) = 1),
pub AS (SELECT raceId, max(file_date) AS published_at FROM raw_results GROUP BY raceId),
x AS (SELECT res.*, pub.published_at FROM res JOIN pub USING (raceId)),
xr AS (SELECT x.*, ra.year AS race_year, ra.name AS race_name,
              try_strptime(ra.date || ' ' || ra.time, '%Y-%m-%d %H:%M:%S') AS race_date,
              ra.circuitId AS race_circuit
       FROM x """ + _as_of_join("ra", "raw_races", "raceId", "x.raceId") + """
       QUALIFY row_number() OVER (PARTITION BY x.resultId ORDER BY ra.file_date DESC) = 1),
xc AS (SELECT x.*, c.location AS circuit_location
       FROM xr x """ + _as_of_join("c", "raw_circuits", "circuitId", "x.race_circuit") + """
       QUALIFY row_number() OVER (PARTITION BY x.resultId ORDER BY c.file_date DESC) = 1),
xd AS (SELECT x.*, d.name.forename || ' ' || d.name.surname AS driver_name,
              d.number AS driver_number, d.nationality AS driver_nationality
       FROM xc x """ + _as_of_join("d", "raw_drivers", "driverId", "x.driverId") + """
       QUALIFY row_number() OVER (PARTITION BY x.resultId ORDER BY d.file_date DESC) = 1),
xt AS (SELECT x.*, t.name AS team
       FROM xd x """ + _as_of_join("t", "raw_constructors", "constructorId", "x.constructorId") + """
       QUALIFY row_number() OVER (PARTITION BY x.resultId ORDER BY t.file_date DESC) = 1)
SELECT raceId AS race_id, race_year, race_name, race_date, circuit_location, driver_name,
       driver_number, driver_nationality, team, grid, fastestLap AS fastest_lap,
       fastestLapTime AS fastest_lap_time, time AS race_time, points, position, file_date,
       current_timestamp AS created_date
FROM xt"""

_STANDINGS_SQL = """
SELECT {keys}, sum(points) AS total_points,
       count(*) FILTER (WHERE coalesce(CASE WHEN regexp_full_match(position, '[0-9]+')
                                            THEN TRY_CAST(position AS INTEGER) END = 1, false)) AS wins,
       rank() OVER (PARTITION BY race_year ORDER BY sum(points) DESC NULLS LAST,
                    count(*) FILTER (WHERE coalesce(CASE WHEN regexp_full_match(position, '[0-9]+')
                                     THEN TRY_CAST(position AS INTEGER) END = 1, false)) DESC
                   )::INTEGER AS rank
FROM rr GROUP BY {keys}"""

DRIVER_STANDINGS_SQL = ("WITH rr AS (" + RACE_RESULTS_SQL + ")" +
                        _STANDINGS_SQL.format(keys=", ".join(DRIVER_STANDINGS_KEYS)))
CONSTRUCTOR_STANDINGS_SQL = ("WITH rr AS (" + RACE_RESULTS_SQL + ")" +
                             _STANDINGS_SQL.format(keys=", ".join(CONSTRUCTOR_STANDINGS_KEYS)))

REBUILD_RACE_RESULTS_SQL = """
WITH res AS (SELECT * FROM raw_results
             QUALIFY row_number() OVER (PARTITION BY resultId ORDER BY file_date DESC) = 1),
ra AS (SELECT * FROM raw_races
       QUALIFY row_number() OVER (PARTITION BY raceId ORDER BY file_date DESC) = 1),
c AS (SELECT * FROM raw_circuits
      QUALIFY row_number() OVER (PARTITION BY circuitId ORDER BY file_date DESC) = 1),
d AS (SELECT * FROM raw_drivers
      QUALIFY row_number() OVER (PARTITION BY driverId ORDER BY file_date DESC) = 1),
t AS (SELECT * FROM raw_constructors
      QUALIFY row_number() OVER (PARTITION BY constructorId ORDER BY file_date DESC) = 1)
SELECT res.raceId AS race_id, ra.year AS race_year, ra.name AS race_name,
       try_strptime(ra.date || ' ' || ra.time, '%Y-%m-%d %H:%M:%S') AS race_date,
       c.location AS circuit_location, d.name.forename || ' ' || d.name.surname AS driver_name,
       d.number AS driver_number, d.nationality AS driver_nationality, t.name AS team,
       res.grid, res.fastestLap AS fastest_lap, res.fastestLapTime AS fastest_lap_time,
       res.time AS race_time, res.points, res.position, res.file_date,
       current_timestamp AS created_date
FROM res JOIN ra ON ra.raceId = res.raceId JOIN c ON c.circuitId = ra.circuitId
JOIN d ON d.driverId = res.driverId JOIN t ON t.constructorId = res.constructorId"""


POINTS_ONLY_SQL = f"""
SELECT *, rank() OVER (PARTITION BY race_year ORDER BY total_points DESC NULLS LAST)::INTEGER AS points_rank
FROM ({DRIVER_STANDINGS_SQL})"""
