"""Typed readers for delivered files and stored tables.

Every reader takes an explicit schema (no inference) and is lenient: with
the default PERMISSIVE mode a field that does not fit its declared type
becomes NULL and the row survives.  Paths may be single files, directories
or globs, so split deliveries (``lap_times_split_*.csv``) are read as one
DataFrame without removing duplicates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def _schema(schema: StructType | str) -> StructType:
    return StructType.fromDDL(schema) if isinstance(schema, str) else schema


def scan_csv(spark: SparkSession, path: str | list[str], schema: StructType | str,
             header: bool = True, **options: str) -> DataFrame:
    """CSV with an explicit schema, bound by position.

    ``header=True`` skips the first line of *every* file; ``header=False``
    reads all lines.  Quoted fields may hold commas; text is UTF-8.  An
    unquoted empty field is NULL while a quoted empty field (``""``) stays
    an empty string, so text arrives exactly as delivered.
    """
    reader = (spark.read.schema(_schema(schema))
              .option("header", str(header).lower())
              .option("nullValue", "\u0000")
              .option("mode", "PERMISSIVE")
              .option("encoding", "UTF-8"))
    for k, v in options.items():
        reader = reader.option(k, v)
    return reader.csv(path)


def scan_json(spark: SparkSession, path: str | list[str], schema: StructType | str,
              multiline: bool = False, **options: str) -> DataFrame:
    """JSON with an explicit (possibly nested) schema, bound by name.

    ``multiline=False`` reads one object per line; ``multiline=True`` reads
    each file as one document (a top-level array of objects).
    """
    reader = (spark.read.schema(_schema(schema))
              .option("multiLine", str(multiline).lower())
              .option("mode", "PERMISSIVE")
              .option("encoding", "UTF-8"))
    for k, v in options.items():
        reader = reader.option(k, v)
    return reader.json(path)


def scan_stored_table(spark: SparkSession, path: str) -> DataFrame:
    """A processed or presentation table written by this library."""
    return spark.read.parquet(path)


def scan_csv_header(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """One CSV file (or folder of parts) whose first line is a header."""
    return scan_csv(spark, path, schema, header=True)


def scan_csv_headerless(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """CSV files without a header line: every line is a row."""
    return scan_csv(spark, path, schema, header=False)


def scan_csv_split(spark: SparkSession, pattern: str, schema: StructType | str,
                   header: bool = False) -> DataFrame:
    """A delivery split over many CSV files matched by a glob, read as one frame
    (duplicates across files are kept)."""
    return scan_csv(spark, pattern, schema, header=header)


def scan_json_lines(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """JSON lines: one flat object per line."""
    return scan_json(spark, path, schema, multiline=False)


def scan_json_nested(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """JSON lines whose objects hold nested structs (declared in ``schema``)."""
    return scan_json(spark, path, schema, multiline=False)


def scan_json_multiline(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Each file is one JSON document: a top-level array of objects."""
    return scan_json(spark, path, schema, multiline=True)


def scan_json_split(spark: SparkSession, pattern: str, schema: StructType | str) -> DataFrame:
    """Many multi-line JSON documents matched by a glob or folder."""
    return scan_json(spark, pattern, schema, multiline=True)
