"""Upkeep of the warehouse's tables."""

from __future__ import annotations

from pyspark.sql import DataFrame

from paddock.operators.tables import compact_table, data_files
from paddock.plans.batches import PRESENTATION_TABLES, SEASON
from paddock.plans.warehouse import Warehouse
from paddock.sources import storage
from paddock.sources.entities import ENTITIES


def compact_tables(warehouse: Warehouse) -> DataFrame:
    """Merge the small files of all processed and published tables.

    One row per table with its rows, and its data files before and after.  A run that
    stops midway is finished by running it again.
    """
    spark = warehouse.spark
    tables = [(e.name, warehouse.processed_path(e.name), e.partition_column) for e in ENTITIES]
    tables += [(name, warehouse.presentation_path(name), SEASON) for name in PRESENTATION_TABLES]
    done = []
    for name, path, partition_col in tables:
        before = after = 0
        if storage.has_data_files(spark, path):
            before = data_files(spark, path).count()
            compact_table(spark, path, partition_col)
            after = data_files(spark, path).count()
        done.append((name, warehouse.row_count(path), before, after))
    return spark.createDataFrame(done, "table_name string, row_count bigint, files_before bigint, files_after bigint")
