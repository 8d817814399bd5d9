"""Where raw deliveries live, and how to read one entity of one delivery.

Two layouts are supported behind one interface:

``DeliveryFolders``
    The upstream layout: one folder per delivery, named ``yyyy-MM-dd``, with
    the entity files in their source formats (CSV, JSON lines, multi-line
    JSON, split files).  ``file_date`` comes from the folder name.

``LandingTables``
    A raw landing area that keeps every delivery of an entity in one Parquet
    table ``raw_<entity>`` with a ``file_date`` column.  Reading one delivery
    is a filter that Parquet pushes down.

Both return the declared raw columns (cast to their declared types) plus
``file_date``.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from paddock.sources import storage
from paddock.sources.entities import ENTITIES, Entity
from paddock.sources.readers import scan_csv, scan_json

_DATE_FOLDER = re.compile(r"^\d{4}-\d{2}-\d{2}$")


class MissingEntityError(RuntimeError):
    """A delivery does not contain one of the entities a batch needs."""


class LandingTables:
    """Raw deliveries kept as one Parquet table per entity."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._schemas: dict[str, StructType] = {}   # of the stored tables, read once each

    def table_path(self, entity: Entity) -> str:
        return f"{self.root}/{entity.raw_table}.parquet"

    def all(self, entity: Entity) -> DataFrame:
        """Every delivered row of ``entity``, repeats included."""
        path, reader = self.table_path(entity), self.spark.read
        if entity.name in self._schemas:
            rows = reader.schema(self._schemas[entity.name]).parquet(path)
        else:
            rows = reader.parquet(path)
            self._schemas[entity.name] = rows.schema
        return rows.select(*entity.declared_columns())

    def delivery(self, entity: Entity, file_date: str) -> DataFrame:
        return self.all(entity).where(F.col("file_date") == F.lit(file_date))

    def upto(self, entity: Entity, file_date: str | None) -> DataFrame:
        df = self.all(entity)
        if file_date is None:
            return df
        return df.where(F.col("file_date") <= F.lit(file_date))

    def dates(self, entities: tuple[Entity, ...] = ENTITIES) -> DataFrame:
        """Distinct delivery dates found in any of ``entities``."""
        frames = [self.all(e).select("file_date").distinct() for e in entities]
        out = frames[0]
        for f in frames[1:]:
            out = out.unionByName(f)
        return out.distinct()

    def missing(self, file_date: str, entities: tuple[Entity, ...] = ENTITIES) -> list[str]:
        """Entities that delivery ``file_date`` lacks.

        A landing table missing altogether lacks every delivery.  Dimensions
        arrive as full snapshots, so one with no row for ``file_date`` is
        missing; a fact increment may legitimately be empty.
        """
        out = [e.name for e in entities
               if not storage.exists(self.spark, self.table_path(e))]
        dims = tuple(e for e in entities if e.kind == "dimension" and e.name not in out)
        if dims:
            present = (self.dates_by_entity(dims)
                       .where(F.col("file_date") == file_date)
                       .select("entity").collect())
            have = {r.entity for r in present}
            out += [e.name for e in dims if e.name not in have]
        return out

    def dates_by_entity(self, entities: tuple[Entity, ...] = ENTITIES) -> DataFrame:
        frames = [self.all(e).select("file_date").distinct()
                  .withColumn("entity", F.lit(e.name)) for e in entities]
        out = frames[0]
        for f in frames[1:]:
            out = out.unionByName(f)
        return out


class DeliveryFolders:
    """Raw deliveries as dated folders of CSV and JSON files."""

    def __init__(self, spark: SparkSession, root: str, lap_times_header: bool = False):
        self.spark = spark
        self.root = root.rstrip("/")
        self.lap_times_header = lap_times_header

    def entity_path(self, entity: Entity, file_date: str) -> str:
        return f"{self.root}/{file_date}/{entity.path}"

    def _read(self, entity: Entity, path: str) -> DataFrame:
        if entity.fmt == "csv":
            header = entity.options.get("header", "true") == "true"
            if entity.name == "lap_times":
                header = self.lap_times_header
            return scan_csv(self.spark, path, entity.raw_schema, header=header)
        multiline = entity.options.get("multiLine", "false") == "true"
        return scan_json(self.spark, path, entity.raw_schema, multiline=multiline)

    def delivery(self, entity: Entity, file_date: str) -> DataFrame:
        """One entity of one delivery; raises when its files are missing."""
        df = self._read(entity, self.entity_path(entity, file_date))
        return df.withColumn("file_date", F.lit(file_date))

    def all(self, entity: Entity) -> DataFrame:
        """Every delivery of ``entity``; ``file_date`` from each file's folder."""
        df = self._read(entity, f"{self.root}/*/{entity.path}")
        date = F.regexp_extract(F.col("_metadata.file_path"),
                                r"/(\d{4}-\d{2}-\d{2})/", 1)
        return df.withColumn("file_date", date)

    def upto(self, entity: Entity, file_date: str | None) -> DataFrame:
        df = self.all(entity)
        if file_date is None:
            return df
        return df.where(F.col("file_date") <= F.lit(file_date))

    def date_list(self) -> list[str]:
        return [d for d in storage.list_dirs(self.spark, self.root) if _DATE_FOLDER.match(d)]

    def dates(self, entities: tuple[Entity, ...] = ENTITIES) -> DataFrame:
        rows = [(d,) for d in self.date_list()]
        return self.spark.createDataFrame(rows, "file_date string")

    def missing(self, file_date: str, entities: tuple[Entity, ...] = ENTITIES) -> list[str]:
        out = []
        for e in entities:
            base = f"{self.root}/{file_date}/{e.path}"
            if "*" in base:
                folder = base.rsplit("/", 1)[0]
                if not storage.has_data_files(self.spark, folder):
                    out.append(e.name)
            elif not storage.exists(self.spark, base):
                out.append(e.name)
        return out


class WithoutDeliveries:
    """Another source's deliveries except some, such as those that were withdrawn."""

    def __init__(self, source: LandingTables | DeliveryFolders, *file_dates: str):
        self.source, self.file_dates, self.spark = source, file_dates, source.spark

    def _others(self, df: DataFrame) -> DataFrame:
        return df.where(~F.col("file_date").isin(*self.file_dates))

    def all(self, entity: Entity) -> DataFrame:
        return self._others(self.source.all(entity))

    def delivery(self, entity: Entity, file_date: str) -> DataFrame:
        return self._others(self.source.delivery(entity, file_date))

    def upto(self, entity: Entity, file_date: str | None) -> DataFrame:
        return self._others(self.source.upto(entity, file_date))

    def dates(self, entities: tuple[Entity, ...] = ENTITIES) -> DataFrame:
        return self._others(self.source.dates(entities))

    def missing(self, file_date: str, entities: tuple[Entity, ...] = ENTITIES) -> list[str]:
        if file_date in self.file_dates:
            return [e.name for e in entities]
        return self.source.missing(file_date, entities)


RawSource = LandingTables | DeliveryFolders | WithoutDeliveries


def scan_batch_folder(spark: SparkSession, root: str, file_date: str, entity: Entity) -> DataFrame:
    """One entity of the delivery in ``<root>/<file_date>/`` and no other."""
    return DeliveryFolders(spark, root).delivery(entity, file_date)
