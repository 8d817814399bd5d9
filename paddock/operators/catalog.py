"""Catalog registration: layer databases and external tables.

Tables are registered over files left in place (``LOCATION``), so dropping
a definition never deletes data and re-registering replaces only the
definition.  Raw tables get their schema and read options from the entity
declarations, so the SQL layer and the loads cannot drift apart.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from paddock.sources.deliveries import DeliveryFolders
from paddock.sources.entities import ENTITIES, Entity


def _quote(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def create_layer_database(spark: SparkSession, name: str, location: str | None = None) -> None:
    """Create a layer's database if missing (idempotent)."""
    sql = f"CREATE DATABASE IF NOT EXISTS {_quote(name)}"
    if location:
        sql += f" LOCATION '{location}'"
    spark.sql(sql)


def register_external_table(spark: SparkSession, database: str, name: str, ddl: str,
                            fmt: str, path: str, options: dict | None = None) -> None:
    """Drop and re-create ``database.name`` over the files at ``path``."""
    table = f"{_quote(database)}.{_quote(name)}"
    spark.sql(f"DROP TABLE IF EXISTS {table}")
    opts = dict(options or {})
    opts["path"] = path
    rendered = ", ".join(f"'{k}' '{v}'" for k, v in sorted(opts.items()))
    spark.sql(f"CREATE TABLE {table} ({ddl}) USING {fmt} OPTIONS ({rendered})")


def register_parquet_table(spark: SparkSession, database: str, name: str, path: str,
                           partitioned: bool = False) -> None:
    """Register a processed or presentation table written by path."""
    table = f"{_quote(database)}.{_quote(name)}"
    spark.sql(f"DROP TABLE IF EXISTS {table}")
    spark.sql(f"CREATE TABLE {table} USING parquet LOCATION '{path}'")
    if partitioned:
        spark.catalog.recoverPartitions(f"{database}.{name}")


def raw_table_options(entity: Entity, folders: DeliveryFolders) -> dict:
    """Reader options of an entity's raw files as SQL table options."""
    if entity.fmt == "csv":
        header = entity.options.get("header", "true")
        if entity.name == "lap_times":
            header = str(folders.lap_times_header).lower()
        return {"header": header, "mode": "PERMISSIVE", "nullValue": "\\u0000"}
    return {"multiLine": entity.options.get("multiLine", "false"), "mode": "PERMISSIVE"}


def register_raw_layer(spark: SparkSession, folders: DeliveryFolders, file_date: str,
                       database: str = "raw",
                       entities: tuple[Entity, ...] = ENTITIES) -> list[str]:
    """Make one delivery's raw files queryable in SQL as ``database.<entity>``.

    Nothing is copied: each table points at the delivery's files (globs for
    split entities) with the declared raw schema.  Returns the table names.
    """
    create_layer_database(spark, database)
    names = []
    for e in entities:
        register_external_table(spark, database, e.name, e.raw_ddl, e.fmt,
                                folders.entity_path(e, file_date),
                                raw_table_options(e, folders))
        names.append(e.name)
    return names


def raw_layer_counts(spark: SparkSession, database: str = "raw",
                     entities: tuple[Entity, ...] = ENTITIES) -> DataFrame:
    """Row count of every registered raw table, through SQL."""
    parts = [f"SELECT '{e.name}' AS table_name, count(*) AS row_count "
             f"FROM {_quote(database)}.{_quote(e.name)}" for e in entities]
    return spark.sql(" UNION ALL ".join(parts))


def register_warehouse(spark: SparkSession, warehouse, processed_db: str = "processed",
                       presentation_db: str = "presentation") -> list[str]:
    """Register every processed and presentation table of ``warehouse`` that
    has been written, as Parquet tables over their folders (partitions
    recovered), so the layers answer SQL.  Returns the qualified names."""
    from paddock.plans.batches import PRESENTATION_TABLES
    from paddock.sources import storage

    names = []
    create_layer_database(spark, processed_db)
    create_layer_database(spark, presentation_db)
    for e in ENTITIES:
        path = warehouse.processed_path(e.name)
        if storage.has_data_files(spark, path):
            register_parquet_table(spark, processed_db, e.name, path,
                                   partitioned=e.partition_column is not None)
            names.append(f"{processed_db}.{e.name}")
    for t in PRESENTATION_TABLES:
        path = warehouse.presentation_path(t)
        if storage.has_data_files(spark, path):
            register_parquet_table(spark, presentation_db, t, path, partitioned=True)
            names.append(f"{presentation_db}.{t}")
    return names
