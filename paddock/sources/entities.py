"""Declarations of the eight delivered entities.

One declaration per entity replaces per-entity load scripts and separate
SQL DDL: it names the delivered file, its format and read options, the raw
schema, the raw identity, and how a raw row becomes a processed row.  The
readers, the loads, the raw SQL layer and the validation report are all
generated from these declarations.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from typing import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from paddock.functions import concat_words, decimal_text, plain_decimal, race_timestamp

# Facts are partitioned by a coarse range of race ids, so a delivery that
# touches a few races rewrites only a few partitions.
RACE_BUCKET_WIDTH = 1000
# Laps take far more room than other facts, and corrections are spread over all races.
LAP_BUCKET_WIDTH = 250
RACE_BUCKET = "race_bucket"
_DECLARED: dict[str, list[Column]] = {}    # columns by entity, once built
_PROCESSED: dict[str, list[Column]] = {}


@dataclass(frozen=True)
class Entity:
    """How one delivered entity is read, identified and reshaped."""

    name: str
    kind: str                      # "dimension" (full snapshot) or "fact" (increment)
    path: str                      # file or glob under a delivery folder
    fmt: str                       # "csv" or "json"
    options: dict
    raw_ddl: str                   # declared raw schema, as delivered
    raw_key: tuple[str, ...]       # raw identity columns
    columns: tuple[tuple[str, Callable[[], Column]], ...]
    key: tuple[str, ...]           # processed identity columns
    references: dict = field(default_factory=dict)   # raw id column -> referenced entity
    bucket_width: int = RACE_BUCKET_WIDTH             # races in one partition of a fact

    @property
    def raw_schema(self) -> StructType:
        return StructType.fromDDL(self.raw_ddl)

    @property
    def raw_columns(self) -> list[str]:
        """Raw column names, read from the DDL without a Spark session."""
        names, depth, start = [], 0, 0
        for i, ch in enumerate(self.raw_ddl + ","):
            if ch == "<":
                depth += 1
            elif ch == ">":
                depth -= 1
            elif ch == "," and depth == 0:
                names.append(self.raw_ddl[start:i].strip().split()[0])
                start = i + 1
        return names

    def declared_columns(self) -> list[Column]:
        """Delivered row to declared raw row with its ``file_date``."""
        if self.name not in _DECLARED:
            _DECLARED[self.name] = [F.col(f.name).cast(f.dataType).alias(f.name) for f in (
                *self.raw_schema.fields, StructField("file_date", StringType()))]
        return list(_DECLARED[self.name])

    @property
    def raw_table(self) -> str:
        return f"raw_{self.name}"

    @property
    def partition_column(self) -> str | None:
        return RACE_BUCKET if self.kind == "fact" else None

    def bucket(self, race_id: str = "race_id") -> Column:
        """Partition value of this fact's rows."""
        return race_bucket(race_id, self.bucket_width)

    def processed_columns(self) -> list[Column]:
        """Raw row to processed row, in processed column order.

        These and the declared columns are built once: they are the same for every delivery,
        and building them takes longer than reading a small one.
        """
        if self.name not in _PROCESSED:
            _PROCESSED[self.name] = [expr().alias(name) for name, expr in self.columns]
        return list(_PROCESSED[self.name])

    @property
    def processed_names(self) -> list[str]:
        return [name for name, _ in self.columns]


def _c(name: str, cast: str | None = None) -> Callable[[], Column]:
    if cast:
        return lambda: F.col(name).cast(cast)
    return lambda: F.col(name)


CIRCUITS = Entity(
    name="circuits", kind="dimension", path="circuits.csv", fmt="csv",
    options={"header": "true"},
    raw_ddl=("circuitId BIGINT, circuitRef STRING, name STRING, location STRING, "
             "country STRING, lat DOUBLE, lon DOUBLE, alt INT, url STRING"),
    raw_key=("circuitId",),
    columns=(
        ("circuit_id", _c("circuitId")),
        ("circuit_ref", _c("circuitRef")),
        ("name", _c("name")),
        ("location", _c("location")),
        ("country", _c("country")),
        ("latitude", _c("lat")),
        ("longitude", _c("lon")),
        ("altitude", _c("alt")),
    ),
    key=("circuit_id",),
)

RACES = Entity(
    name="races", kind="dimension", path="races.csv", fmt="csv",
    options={"header": "true"},
    raw_ddl=("raceId BIGINT, year INT, round INT, circuitId BIGINT, name STRING, "
             "date STRING, time STRING, url STRING"),
    raw_key=("raceId",),
    columns=(
        ("race_id", _c("raceId")),
        ("race_year", _c("year")),
        ("round", _c("round")),
        ("circuit_id", _c("circuitId")),
        ("name", _c("name")),
        ("race_timestamp", lambda: race_timestamp("date", "time")),
    ),
    key=("race_id",),
    references={"circuitId": "circuits"},
)

CONSTRUCTORS = Entity(
    name="constructors", kind="dimension", path="constructors.json", fmt="json",
    options={},
    raw_ddl=("constructorId BIGINT, constructorRef STRING, name STRING, "
             "nationality STRING, url STRING"),
    raw_key=("constructorId",),
    columns=(
        ("constructor_id", _c("constructorId")),
        ("constructor_ref", _c("constructorRef")),
        ("name", _c("name")),
        ("nationality", _c("nationality")),
    ),
    key=("constructor_id",),
)

DRIVERS = Entity(
    name="drivers", kind="dimension", path="drivers.json", fmt="json",
    options={},
    raw_ddl=("driverId BIGINT, driverRef STRING, number INT, code STRING, "
             "name STRUCT<forename: STRING, surname: STRING>, dob STRING, "
             "nationality STRING, url STRING"),
    raw_key=("driverId",),
    columns=(
        ("driver_id", _c("driverId")),
        ("driver_ref", _c("driverRef")),
        ("number", _c("number")),
        ("code", _c("code")),
        ("name", lambda: concat_words("name.forename", "name.surname")),
        ("dob", _c("dob")),
        ("nationality", _c("nationality")),
    ),
    key=("driver_id",),
)

RESULTS = Entity(
    name="results", kind="fact", path="results.json", fmt="json",
    options={},
    raw_ddl=("resultId BIGINT, raceId BIGINT, driverId BIGINT, constructorId BIGINT, "
             "number INT, grid INT, position STRING, positionText STRING, "
             "positionOrder INT, points DOUBLE, laps INT, time STRING, "
             "milliseconds INT, fastestLap INT, rank INT, fastestLapTime STRING, "
             "fastestLapSpeed STRING, statusId INT"),
    raw_key=("resultId",),
    columns=(
        ("result_id", _c("resultId")),
        ("race_id", _c("raceId")),
        ("driver_id", _c("driverId")),
        ("constructor_id", _c("constructorId")),
        ("number", _c("number")),
        ("grid", _c("grid")),
        ("position", _c("position")),
        ("position_text", _c("positionText")),
        ("position_order", _c("positionOrder")),
        ("points", _c("points")),
        ("laps", _c("laps")),
        ("time", _c("time")),
        ("milliseconds", _c("milliseconds")),
        ("fastest_lap", _c("fastestLap")),
        ("rank", _c("rank")),
        ("fastest_lap_time", _c("fastestLapTime")),
        ("fastest_lap_speed", lambda: decimal_text("fastestLapSpeed", "float")),
    ),
    key=("result_id",),
    references={"raceId": "races", "driverId": "drivers",
                "constructorId": "constructors"},
)

PIT_STOPS = Entity(
    name="pit_stops", kind="fact", path="pit_stops.json", fmt="json",
    options={"multiLine": "true"},
    raw_ddl=("raceId BIGINT, driverId BIGINT, stop INT, lap INT, time STRING, "
             "duration STRING, milliseconds INT"),
    raw_key=("raceId", "driverId", "stop"),
    columns=(
        ("race_id", _c("raceId")),
        ("driver_id", _c("driverId")),
        ("stop", _c("stop")),
        ("lap", _c("lap")),
        ("time", _c("time")),
        ("duration", lambda: plain_decimal("duration", "float")),
        ("milliseconds", _c("milliseconds")),
    ),
    key=("race_id", "driver_id", "stop"),
    references={"raceId": "races", "driverId": "drivers"},
)

LAP_TIMES = Entity(
    name="lap_times", kind="fact", path="lap_times/lap_times_split_*.csv", fmt="csv",
    options={"header": "false"},
    raw_ddl=("raceId BIGINT, driverId BIGINT, lap INT, position INT, time STRING, "
             "milliseconds INT"),
    raw_key=("raceId", "driverId", "lap"),
    columns=(
        ("race_id", _c("raceId")),
        ("driver_id", _c("driverId")),
        ("lap", _c("lap")),
        ("position", _c("position")),
        ("time", _c("time")),
        ("milliseconds", _c("milliseconds")),
    ),
    key=("race_id", "driver_id", "lap"),
    references={"raceId": "races", "driverId": "drivers"},
    bucket_width=LAP_BUCKET_WIDTH,
)

QUALIFYING = Entity(
    name="qualifying", kind="fact", path="qualifying/qualifying_split_*.json", fmt="json",
    options={"multiLine": "true"},
    raw_ddl=("qualifyId BIGINT, raceId BIGINT, driverId BIGINT, constructorId BIGINT, "
             "number INT, position INT, q1 STRING, q2 STRING, q3 STRING"),
    raw_key=("qualifyId",),
    columns=(
        ("qualify_id", _c("qualifyId")),
        ("race_id", _c("raceId")),
        ("driver_id", _c("driverId")),
        ("constructor_id", _c("constructorId")),
        ("number", _c("number")),
        ("position", _c("position")),
        ("q1", _c("q1")),
        ("q2", _c("q2")),
        ("q3", _c("q3")),
    ),
    key=("qualify_id",),
    references={"raceId": "races", "driverId": "drivers",
                "constructorId": "constructors"},
)

# Load order: dimensions first, so facts of a delivery find their references.
ENTITIES: tuple[Entity, ...] = (
    CIRCUITS, RACES, CONSTRUCTORS, DRIVERS,
    RESULTS, PIT_STOPS, LAP_TIMES, QUALIFYING,
)
BY_NAME = {e.name: e for e in ENTITIES}


def entity(name: str) -> Entity:
    return BY_NAME[name]


def race_bucket(race_id: str | Column = "race_id", width: int = RACE_BUCKET_WIDTH) -> Column:
    """Partition value of a fact row: its race id's range."""
    c = F.col(race_id) if isinstance(race_id, str) else race_id
    return F.floor(c / F.lit(width)).cast("bigint")
