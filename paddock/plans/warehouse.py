"""Locations of the processed and presentation tables.

A warehouse is a root folder (any Hadoop-compatible URI) with one folder
per layer.  Processed tables hold typed, renamed, audit-stamped entity
rows; presentation tables hold published race results and standings.
Facts are partitioned by race-id range, presentation tables by season,
dimensions are not partitioned.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from paddock.operators.tables import read_table, table_exists
from paddock.sources import storage
from paddock.sources.entities import BY_NAME


@dataclass(frozen=True)
class Warehouse:
    spark: SparkSession
    root: str

    def processed_path(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/processed/{name}"

    def presentation_path(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/presentation/{name}"

    def state_path(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/_state/{name}"

    def processed(self, name: str) -> DataFrame:
        """A processed table without its storage-only partition column.

        A table whose loads so far were all empty has no data files; it reads
        as an empty frame with the entity's processed schema.
        """
        entity = BY_NAME[name]
        path = self.processed_path(name)
        if storage.has_data_files(self.spark, path):
            df = read_table(self.spark, path)
        else:
            df = self.empty_processed(name)
        part = entity.partition_column
        return df.drop(part) if part and part in df.columns else df

    def empty_processed(self, name: str) -> DataFrame:
        from paddock.plans.ingest import processed_rows

        entity = BY_NAME[name]
        raw = self.spark.createDataFrame(
            [], StructType(entity.raw_schema.fields + [StructField("file_date", StringType())]))
        return processed_rows(raw, entity, with_partition=False)

    def has_processed(self, name: str) -> bool:
        return table_exists(self.spark, self.processed_path(name))

    def has_presentation(self, name: str) -> bool:
        return table_exists(self.spark, self.presentation_path(name))

    def row_count(self, path: str) -> int:
        if not storage.has_data_files(self.spark, path):
            return 0
        return read_table(self.spark, path).count()


def ordered(df: DataFrame, columns: list[str]) -> DataFrame:
    """Select ``columns`` in order (presentation tables store the partition
    column last on disk; readers get the documented order back)."""
    return df.select(*[F.col(c) for c in columns])
