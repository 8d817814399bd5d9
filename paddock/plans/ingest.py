"""Entity loads: raw delivery to processed table.

A load reads one entity of one delivery with its declared raw schema,
reshapes it (renames, parsed timestamps, flattened names, typed numbers),
stamps ``ingestion_timestamp`` and ``file_date``, and upserts it into the
processed table by the entity's key.  Dimensions may instead be loaded by
full overwrite, which drops rows missing from the latest snapshot.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from paddock.functions import load_timestamp, snake_case
from paddock.operators.tables import SourceKeys, read_table, table_schema, upsert_by_key, write_full_overwrite
from paddock.plans.warehouse import Warehouse
from paddock.sources.deliveries import RawSource
from paddock.sources.entities import RACE_BUCKET, Entity


def processed_rows(raw: DataFrame, entity: Entity, loaded_at: str | None = None,
                   with_partition: bool = True) -> DataFrame:
    """Raw rows (declared schema + ``file_date``) to processed rows."""
    cols = entity.processed_columns() + [
        load_timestamp(loaded_at).alias("ingestion_timestamp"),
        F.col("file_date").cast("string").alias("file_date"),
    ]
    out = raw.select(*cols)
    if with_partition and entity.partition_column:
        out = out.withColumn(RACE_BUCKET, entity.bucket())
    return out


def processed_columns(entity: Entity) -> list[str]:
    """The documented column order of a processed table."""
    return entity.processed_names + ["ingestion_timestamp", "file_date"]


def load_rows(rows: DataFrame, entity: Entity, warehouse: Warehouse,
              mode: str = "upsert", checked: SourceKeys | None = None) -> None:
    """Write already reshaped rows of ``entity`` into its processed table."""
    path = warehouse.processed_path(entity.name)
    if mode == "overwrite":
        write_full_overwrite(rows, path, entity.partition_column)
        return
    upsert_by_key(rows, path, list(entity.key), entity.partition_column,
                  partition_follows_key="race_id" in entity.key, checked=checked)


def load_entity(source: RawSource, entity: Entity, file_date: str, warehouse: Warehouse,
                mode: str = "upsert", loaded_at: str | None = None,
                checked: SourceKeys | None = None) -> None:
    """Load one entity of one delivery (``mode`` is ``upsert`` or ``overwrite``).

    ``checked`` are its keys where the caller has checked them already.
    """
    raw = source.delivery(entity, file_date)
    load_rows(processed_rows(raw, entity, loaded_at), entity, warehouse, mode, checked)


def load_with_new_fields(raw: DataFrame, entity: Entity, warehouse: Warehouse, loaded_at: str | None = None) -> None:
    """Load raw rows of a delivery with all fields that the source sends by now.

    A field that ``entity`` doesn't declare becomes a column named in snake case.  The table
    gains it with the first delivery that has it; rows from deliveries without it have NULL,
    and partitions without a delivered row keep their files.
    """
    declared = {*entity.raw_columns, "file_date"}
    rows = raw.select(*entity.processed_columns(), load_timestamp(loaded_at).alias("ingestion_timestamp"), "file_date",
                      *(F.col(c).alias(snake_case(c)) for c in raw.columns if c not in declared))
    if entity.partition_column:
        rows = rows.withColumn(RACE_BUCKET, entity.bucket())
    upsert_by_key(rows, warehouse.processed_path(entity.name), list(entity.key), entity.partition_column,
                  partition_follows_key="race_id" in entity.key, new_columns=True)


def with_new_fields(entity: Entity, warehouse: Warehouse, expected: str = "") -> DataFrame:
    """The processed table with the columns it has gained, after the documented ones.

    ``expected`` (DDL) names gained columns that readers rely on: they are there, all
    NULL, even while no row with them has been delivered.
    """
    path = warehouse.processed_path(entity.name)
    schema = table_schema(warehouse.spark, path)
    schema = StructType(schema.fields + [f for f in StructType.fromDDL(expected).fields if f.name not in schema.names])
    known = processed_columns(entity)
    return read_table(warehouse.spark, path, schema).select(
        *known, *(c for c in schema.names if c not in known and c != entity.partition_column))


def catch_up(source: RawSource, entity: Entity, warehouse: Warehouse,
             upto: str | None = None, loaded_at: str | None = None) -> None:
    """Load every delivery up to ``upto`` in one upsert.

    Because the newest delivery wins per key, one upsert of many deliveries
    leaves the same rows as loading them one by one in date order; it is the
    cheap way to seed a new warehouse from history.
    """
    raw = source.upto(entity, upto)
    load_rows(processed_rows(raw, entity, loaded_at), entity, warehouse, "upsert")


def ingest_history(source: RawSource, entity: Entity, warehouse: Warehouse,
                   dates: list[str], mode: str = "upsert",
                   loaded_at: str | None = None) -> DataFrame:
    """Load the given deliveries one at a time in date order; return the table."""
    for d in sorted(dates):
        load_entity(source, entity, d, warehouse, mode, loaded_at)
    return warehouse.processed(entity.name).select(*processed_columns(entity))


# Reference SQL (DuckDB over the landing tables): the processed tables after
# every delivery was loaded in date order.
_DECIMAL = ("CASE WHEN regexp_full_match(trim({c}), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') "
            "THEN TRY_CAST(trim({c}) AS FLOAT) END")
_PLAIN = ("CASE WHEN regexp_full_match(trim({c}), '[0-9]+([.][0-9]+)?') "
          "THEN TRY_CAST(trim({c}) AS FLOAT) END")

_PROCESSED_SELECT = {
    "circuits": "circuitId AS circuit_id, circuitRef AS circuit_ref, name, location, country, "
                "lat AS latitude, lon AS longitude, alt AS altitude",
    "races": "raceId AS race_id, year AS race_year, round, circuitId AS circuit_id, name, "
             "try_strptime(date || ' ' || time, '%Y-%m-%d %H:%M:%S') AS race_timestamp",
    "constructors": "constructorId AS constructor_id, constructorRef AS constructor_ref, name, "
                    "nationality",
    "drivers": "driverId AS driver_id, driverRef AS driver_ref, number, code, "
               "name.forename || ' ' || name.surname AS name, dob, nationality",
    "results": "resultId AS result_id, raceId AS race_id, driverId AS driver_id, "
               "constructorId AS constructor_id, number, grid, position, "
               "positionText AS position_text, positionOrder AS position_order, points, laps, "
               "time, milliseconds, fastestLap AS fastest_lap, rank, "
               "fastestLapTime AS fastest_lap_time, "
               + _DECIMAL.format(c="fastestLapSpeed") + " AS fastest_lap_speed",
    "pit_stops": "raceId AS race_id, driverId AS driver_id, stop, lap, time, "
                 + _PLAIN.format(c="duration") + " AS duration, milliseconds",
    "lap_times": "raceId AS race_id, driverId AS driver_id, lap, position, time, milliseconds",
    "qualifying": "qualifyId AS qualify_id, raceId AS race_id, driverId AS driver_id, "
                  "constructorId AS constructor_id, number, position, q1, q2, q3",
}


def processed_table_sql(entity: Entity, upto: str | None = None,
                        only: str | None = None) -> str:
    """Reference SQL for a processed table after the deliveries up to ``upto``
    (or, with ``only``, for one delivery's snapshot)."""
    where = ""
    if upto:
        where = f"WHERE file_date <= '{upto}'"
    if only:
        where = f"WHERE file_date = '{only}'"
    keys = ", ".join(entity.raw_key)
    return (f"SELECT {_PROCESSED_SELECT[entity.name]}, current_timestamp AS ingestion_timestamp, "
            f"file_date FROM {entity.raw_table} {where} "
            f"QUALIFY row_number() OVER (PARTITION BY {keys} ORDER BY file_date DESC) = 1")
