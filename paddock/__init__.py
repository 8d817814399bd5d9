"""paddock: motor-racing deliveries to analytical tables on Spark.

Raw weekly deliveries (CSV and JSON in dated folders, or landing Parquet
tables that keep every delivery with a ``file_date`` column) are typed,
audit-stamped and upserted into processed Parquet tables, then published
as race results and ranked driver and constructor standings.  Everything
runs as Spark DataFrame, SQL and Structured Streaming jobs.

Subpackages
-----------
sources    raw entity declarations, typed readers, delivery discovery
functions  column expressions shared by every job (parsing, predicates)
operators  generic table operations: latest versions, upsert, group
           replace, partition overwrite, conform, catalog registration
plans      the racing jobs: entity loads, publishing, batch pipeline and
           the analytical queries
streaming  file-stream ingestion and publishing
"""

__all__ = ["session"]
