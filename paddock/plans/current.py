"""Current processed rows computed straight from the raw deliveries.

Loading every delivery in date order with a keyed upsert leaves, per
identity, the version from its latest delivery.  The analytical jobs need
exactly that table, so they derive it in one pass (``row_number`` per key)
instead of replaying the loads.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paddock.operators.versions import latest_versions
from paddock.sources.deliveries import RawSource
from paddock.sources.entities import Entity


def current_raw(source: RawSource, entity: Entity, upto: str | None = None, by_race: bool = False) -> DataFrame:
    """Latest raw version per identity (raw column names, plus ``file_date``).

    Laps and stops are dealt by race and driver, so that what is worked out per car next
    finds its rows together; with ``by_race`` whole races are kept together.
    """
    rows = source.upto(entity, upto)
    if len(entity.raw_key) > 2:
        rows = rows.repartition(*entity.raw_key[:1 if by_race else 2])
    return latest_versions(rows, list(entity.raw_key), few_versions=entity.kind == "fact")


def current(source: RawSource, entity: Entity, upto: str | None = None, by_race: bool = False) -> DataFrame:
    """Latest version per identity in processed shape (no audit columns but
    ``file_date``)."""
    raw = current_raw(source, entity, upto, by_race)
    return raw.select(*entity.processed_columns(), F.col("file_date"))


# Reference SQL fragments (DuckDB CTEs over the landing tables) for the
# current processed rows; the query modules build their reference SQL on them.
CURRENT_RESULTS_SQL = """
res AS (
  SELECT resultId AS result_id, raceId AS race_id, driverId AS driver_id,
         constructorId AS constructor_id, number, grid, position,
         positionText AS position_text, positionOrder AS position_order, points, laps,
         time, milliseconds, fastestLap AS fastest_lap, rank,
         fastestLapTime AS fastest_lap_time, fastestLapSpeed AS fastest_lap_speed_text,
         file_date
  FROM raw_results
  QUALIFY row_number() OVER (PARTITION BY resultId ORDER BY file_date DESC) = 1)"""

CURRENT_RACES_SQL = """
races AS (
  SELECT raceId AS race_id, year AS race_year, round, circuitId AS circuit_id, name,
         date, time,
         try_strptime(regexp_replace(date, '/', '-', 'g'), '%Y-%m-%d')::DATE AS race_day
  FROM raw_races
  QUALIFY row_number() OVER (PARTITION BY raceId ORDER BY file_date DESC) = 1)"""

CURRENT_DRIVERS_SQL = """
drivers AS (
  SELECT driverId AS driver_id, driverRef AS driver_ref, number, code,
         name.forename || ' ' || name.surname AS name, dob, nationality
  FROM raw_drivers
  QUALIFY row_number() OVER (PARTITION BY driverId ORDER BY file_date DESC) = 1)"""

CURRENT_QUALIFYING_SQL = """
qual AS (
  SELECT qualifyId AS qualify_id, raceId AS race_id, driverId AS driver_id,
         constructorId AS constructor_id, number, position, q1, q2, q3
  FROM raw_qualifying
  QUALIFY row_number() OVER (PARTITION BY qualifyId ORDER BY file_date DESC) = 1)"""

CURRENT_PIT_STOPS_SQL = """
pits AS (
  SELECT raceId AS race_id, driverId AS driver_id, stop, lap, time, duration, milliseconds
  FROM raw_pit_stops
  QUALIFY row_number() OVER (PARTITION BY raceId, driverId, stop ORDER BY file_date DESC) = 1)"""

# positions as integers where the text is a plain integer
POSITION_SQL = ("CASE WHEN regexp_full_match(position, '[0-9]+') "
                "THEN TRY_CAST(position AS INTEGER) END")
