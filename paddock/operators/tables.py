"""Writing Parquet tables: full overwrite, partition overwrite, keyed upsert
and group replace.

Parquet has no MERGE, so upsert and group replace are built from Spark
joins and partition overwrite:

1. validate the source (no NULL key, no key with two different rows of the
   same delivery) before anything is written;
2. find the touched partitions: the source's, plus those that hold a target
   row the source replaces (a row may move to another partition);
3. merge only those partitions with the source, shuffling only target rows
   that the source may replace;
4. write the merged rows to a staged copy beside the table, with a note of
   what it replaces, then overwrite exactly the touched partitions from it
   and empty those that have no rows left.

Untouched partitions keep their files.  A run that stops before the staged copy
is complete has not changed the table; one that stops later may leave it half
replaced, and the next write to the table finishes the job from the copy.  One
writer at a time per table is assumed.  Whether a table exists is decided from
its storage path, so a new session never overwrites existing data.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, IntegralType, StructType

from paddock.functions.columns import row_fingerprint
from paddock.sources import storage


class UpsertKeyError(ValueError):
    """The upsert source has a NULL key or two different rows for one key."""


class MissingColumnError(ValueError):
    """An input frame lacks a column of the table it is written to."""


def table_exists(spark: SparkSession, path: str) -> bool:
    return storage.exists(spark, path)


def read_table(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def table_schema(spark: SparkSession, path: str) -> StructType:
    """Every column that some file of the table has, also where older files lack it."""
    return spark.read.option("mergeSchema", "true").parquet(path).schema


# A staged copy is complete once it holds this note, and applied once it holds the other.
_PLAN, _APPLIED = "_replacement.json", "_applied"

# A staged copy of fewer bytes is dealt anew when it is applied, so that partitions have
# few files.  A larger one keeps its files, as shuffling it again would cost more than it saves.
_DEALT_ANEW = 256 << 20
# Up to so many first key values of a source are sent to all tasks (a few dozen MB).
FEW_KEYS = 1_000_000
# So many partitions can be written side by side in a task.  Without it Spark sorts all rows
# of a task by partition first, which fills memory and then disk where tables are large.
_OPEN_FILES = ("spark.sql.maxConcurrentOutputFileWriters", "64")
_NULL_FOLDER = "__HIVE_DEFAULT_PARTITION__"   # Spark's name for the partition of NULL


def _staging_prefix(path: str) -> str:
    return f"{path.rstrip('/')}__staging_"


def _replace(df: DataFrame, path: str, partition_col: str | None, touched: list | None = None,
             may_empty: bool = True, small: int | None = None, dealt: bool = False, packed: bool = False) -> None:
    """Replace the ``touched`` partitions of the table at ``path``, or all of it, by ``df``.

    ``df`` may be derived from the table itself, as it is staged first.  Without
    ``may_empty`` the caller knows that ``df`` has rows for every touched partition.  With
    ``small`` each partition gets files of at least that many bytes, or one file.  Rows that are
    ``dealt`` by partition already are written as they lie, and if they are ``packed`` into
    few files that way, the table gets them as they were staged.
    """
    spark = df.sparkSession
    staging = _staging_prefix(path) + uuid.uuid4().hex[:12]
    try:
        (_save if dealt else _write)(df, staging, partition_col, "overwrite")
    except Exception:
        storage.delete(spark, staging)
        raise
    emptied = []
    if touched and may_empty:
        filled = {r[0] for r in read_table(spark, staging, df.schema).select(partition_col).distinct().collect()}
        emptied = [v for v in touched if v not in filled]
    if emptied:
        stored = read_table(spark, path, df.schema).where(_in_partitions(partition_col, emptied))
        emptied = [r[0] for r in stored.select(partition_col).distinct().collect()]
    storage.write_text(spark, f"{staging}/{_PLAN}", json.dumps({
        "schema": df.schema.jsonValue(), "partition_col": partition_col, "whole": touched is None, "packed": packed,
        "files": None if small is None else _file_counts(spark, staging, partition_col, small),
        "emptied": [None if v is None else str(v) for v in emptied]}))
    _apply(spark, staging, path)
    storage.delete(spark, f"{staging}/{_PLAN}")  # first, so that a half-deleted copy never looks complete
    storage.delete(spark, staging)


def _apply(spark: SparkSession, staging: str, path: str) -> None:
    """Overwrite the table at ``path`` from a complete staged copy; repeating it changes nothing."""
    plan = json.loads(storage.read_text(spark, f"{staging}/{_PLAN}"))
    schema, partition_col = StructType.fromJson(plan["schema"]), plan["partition_col"]
    rows = read_table(spark, staging, schema)
    if plan.get("files") is None:
        write = _save if plan.get("packed") or storage.total_bytes(spark, staging) >= _DEALT_ANEW else _write
        write(rows, path, partition_col, "overwrite", dynamic=not plan["whole"])
    else:
        _save(_in_files(rows, partition_col, plan["files"]), path, partition_col, "overwrite", dynamic=not plan["whole"])
    if plan["emptied"]:
        clear_partitions(spark, path, schema, partition_col, plan["emptied"])


def finish_interrupted_write(spark: SparkSession, path: str) -> None:
    """Apply the complete staged copy that a stopped write left beside the table, if any.

    Every write calls this first.  The copy is marked as applied and stays, as
    only the run that made a folder deletes it.
    """
    parent, prefix = _staging_prefix(path).rsplit("/", 1)
    for name in storage.list_dirs(spark, parent):
        staging = f"{parent}/{name}"
        if (name.startswith(prefix) and storage.exists(spark, f"{staging}/{_PLAN}")
                and not storage.exists(spark, f"{staging}/{_APPLIED}")):
            _apply(spark, staging, path)
            storage.write_text(spark, f"{staging}/{_APPLIED}", "")


def write_full_overwrite(df: DataFrame, path: str, partition_col: str | None = None) -> None:
    """Replace the whole table at ``path`` (created when missing).

    The input is staged first, so it may be derived from the table itself.
    """
    finish_interrupted_write(df.sparkSession, path)
    if table_exists(df.sparkSession, path):
        _replace(df, path, partition_col)
    else:
        _write(df, path, partition_col, "overwrite")


def _write(df: DataFrame, path: str, partition_col: str | None, mode: str,
           dynamic: bool = False) -> None:
    """Write Parquet.

    Partitioned rows are rebalanced on the partition column first, so each
    partition gets a few right-sized files (adaptive execution splits large
    partitions and merges small ones) instead of one small file per task
    and partition.
    """
    if partition_col:
        df = df.hint("rebalance", partition_col)
    _save(df, path, partition_col, mode, dynamic)


def _save(df: DataFrame, path: str, partition_col: str | None, mode: str, dynamic: bool = False) -> None:
    writer = df.write.mode(mode)
    if dynamic:
        writer = writer.option("partitionOverwriteMode", "dynamic")
    if partition_col:
        writer = writer.partitionBy(partition_col)
        setting, files = _OPEN_FILES
        if df.sparkSession.conf.get(setting, "0") == "0":   # a session's own limit stays
            df.sparkSession.conf.set(setting, files)
    writer.parquet(path)


def data_files(spark: SparkSession, path: str, partition_col: str | None = None) -> DataFrame:
    """``path`` and ``bytes`` of each data file, after its ``partition`` (NULL without one)."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.parquet").load(path)
    value = F.col(partition_col) if partition_col else F.lit(None).cast("string")
    return files.select(value.alias("partition"), "path", F.col("length").alias("bytes"))


def _file_counts(spark: SparkSession, path: str, partition_col: str | None, small: int) -> dict:
    """How many files of twice ``small`` bytes each partition fills, if more than one."""
    sizes = data_files(spark, path, partition_col).groupBy(F.col("partition").cast("string")).agg(
        F.floor(F.sum("bytes") / (2 * small)).alias("files"))
    return {r[0] or "": r.files for r in sizes.where("files > 1").collect()}


def _in_files(df: DataFrame, partition_col: str | None, files: dict) -> DataFrame:
    """Deal rows so that a write makes the given number of files per partition, else one."""
    if partition_col is None:
        return df.repartition(files.get("", 1))
    count = F.lit(1)
    if files:
        known = F.create_map(*[F.lit(v) for pair in files.items() for v in pair])
        count = F.coalesce(F.try_element_at(known, F.coalesce(F.col(partition_col).cast("string"), F.lit(""))), count)
    return df.repartition(partition_col, F.pmod(F.xxhash64(*df.columns), count))


def compact_table(spark: SparkSession, path: str, partition_col: str | None = None, small: int = 64 << 20) -> None:
    """Merge files so that no partition has more than one smaller than ``small`` bytes.

    Rows stay as they are, each in its partition.  Partitions with at most one small file
    keep their files, so a second run changes nothing.
    """
    finish_interrupted_write(spark, path)
    crowded = [r[0] for r in data_files(spark, path, partition_col).where(F.col("bytes") < small)
               .groupBy("partition").count().where("count > 1").collect()]
    if not crowded:
        return
    table = read_table(spark, path, table_schema(spark, path))
    if partition_col:
        table = table.where(_in_partitions(partition_col, crowded))
    _replace(table, path, partition_col, crowded if partition_col else None, may_empty=False, small=small)


def write_partition_overwrite(df: DataFrame, path: str, partition_col: str) -> None:
    """Replace the partitions present in ``df``, add new ones, keep the rest.

    The option is set on the writer (not the session) and the write goes by
    path: Spark's ``insertInto`` would ignore a writer-level dynamic mode and
    drop every other partition.  Nothing is staged: the partitions hold only
    rows of ``df``, so the same call repairs a write that was stopped.
    """
    finish_interrupted_write(df.sparkSession, path)
    if not table_exists(df.sparkSession, path):
        _write(df, path, partition_col, "overwrite")
        return
    _write(df, path, partition_col, "overwrite", dynamic=True)


def conform_to_table(df: DataFrame, target: StructType, partition_col: str | None = None,
                     input_name: str = "input") -> DataFrame:
    """Cast, reorder and trim ``df`` to ``target``'s columns.

    The partition column goes last; extra input columns are dropped; a
    target column missing from the input raises, naming the input.  Casts
    use ``try_cast`` so text that does not fit a numeric type becomes NULL.
    """
    have = set(df.columns)
    fields = [f for f in target.fields if f.name != partition_col]
    if partition_col:
        fields += [f for f in target.fields if f.name == partition_col]
    missing = [f.name for f in fields if f.name not in have]
    if missing:
        raise MissingColumnError(
            f"{input_name} lacks column(s) {missing} required by the target table")
    return df.select(*[F.col(f.name).try_cast(f.dataType).alias(f.name) for f in fields])


@dataclass(frozen=True)
class SourceKeys:
    """What a write needs to know about its source: rows, faulty keys, partitions."""

    rows: int
    null_keys: int           # rows with a NULL in their key
    conflicting_keys: int    # keys with different rows of one delivery
    partitions: list         # partition values, NULL included
    first_keys: int | None = None   # about how many values the first key column has, if known

    def check(self, name: str) -> None:
        if self.null_keys or self.conflicting_keys:
            raise UpsertKeyError(f"{name} has {self.null_keys} row(s) with a NULL key and "
                                 f"{self.conflicting_keys} conflicting key(s)")


def key_summary(source: DataFrame, keys: Sequence[str], order: str = "file_date",
                partition: Column | None = None) -> DataFrame:
    """The fields of ``SourceKeys`` in one row.

    Rows of one key and delivery are compared by a 64-bit fingerprint of the
    whole row (min and max fingerprint differ only when the rows differ), so
    the check is a single hash aggregation rather than a shuffle of every
    distinct row.  Rows are dealt by key first, as most keys are unique.
    """
    null_key = " OR ".join(f"`{k}` IS NULL" for k in keys)
    value = F.lit(None).cast("string") if partition is None else partition
    rows = source.select(*keys, order, row_fingerprint(source.schema).alias("_row"), value.alias("_part"))
    per_key = rows.repartition(*keys).groupBy(*keys, order).agg(F.expr(
        "struct(min(_row) AS lo, max(_row) AS hi, count(1) AS rows, string(max(_part)) AS part)").alias("_found"))
    return per_key.agg(F.expr(f"""struct(
        coalesce(sum(_found.rows), 0L) AS rows,
        coalesce(sum(_found.rows) FILTER (WHERE {null_key}), 0L) AS null_keys,
        count_if(NOT ({null_key}) AND _found.lo != _found.hi) AS conflicting_keys,
        collect_set(struct(_found.part AS value)) AS partitions,
        approx_count_distinct(`{keys[0]}`) AS first_keys)""").alias("_summary")).select("_summary.*")


def source_keys(row, kind: DataType | None = None) -> SourceKeys:
    """A row of ``key_summary``, with partition values turned back into ``kind``."""
    number = isinstance(kind, IntegralType)
    values = [int(p.value) if number and p.value is not None else p.value for p in row["partitions"]]
    return SourceKeys(int(row["rows"]), int(row["null_keys"]), int(row["conflicting_keys"]), values, row["first_keys"])


def _source_partitions(source: DataFrame, keys: Sequence[str], partition_col: str) -> SourceKeys:
    """Rows and partitions of a source whose keys are checked later, without a shuffle of its rows."""
    row = source.agg(F.expr(f"""struct(count(1) AS rows, 0L AS null_keys, 0L AS conflicting_keys,
        collect_set(struct(string(`{partition_col}`) AS value)) AS partitions,
        approx_count_distinct(`{keys[0]}`) AS first_keys)""").alias("_summary")).select("_summary.*").first()
    return source_keys(row, source.schema[partition_col].dataType)


def _are_small(spark: SparkSession, path: str, partition_col: str, values: Sequence) -> bool:
    """Whether these partitions take fewer than ``_DEALT_ANEW`` bytes together."""
    size = 0
    for v in values:
        size += storage.total_bytes(spark, f"{path}/{partition_col}={_NULL_FOLDER if v is None else v}")
        if size >= _DEALT_ANEW:
            return False
    return True


def _in_partitions(partition_col: str, values: Sequence) -> Column:
    """Whether a row lies in one of the partitions; NULL is a partition too."""
    found = F.col(partition_col).isin([v for v in values if v is not None])
    return found | F.col(partition_col).isNull() if None in values else found


def _latest(df: DataFrame, keys: Sequence[str], order: str, tiebreak: str | None = None,
            partition_col: str | None = None, follows_key: bool = False, strict: bool = False) -> DataFrame:
    """The newest row per key, dealt by ``partition_col`` if there is one.

    Where the partition follows from the key, one shuffle by partition serves both.
    ``strict`` rows of a partitioned table fail the job if one has a NULL key or differs
    from another of its key and delivery; such rows are neighbours here.  With a ``tiebreak``
    only rows where it is 1 are checked, and only against each other.
    """
    ordering = [F.col(order).desc()]
    if tiebreak:
        ordering.append(F.col(tiebreak).desc())
    named = list(keys)
    if partition_col and follows_key:
        df, keys = df.repartition(partition_col), [partition_col, *keys]
    w = Window.partitionBy(*keys).orderBy(*ordering)
    if not partition_col:
        return (df.withColumn("_pick", F.row_number().over(w))
                .where(F.col("_pick") == 1).drop("_pick"))
    # Partitioned tables get increments, where most keys come once.  Ranking the rows would
    # make Spark sort them before the shuffle too, to drop repeats; the newest has none before it.
    wanted = F.col("_pick").isNull()
    if strict:
        row = row_fingerprint(df.schema)
        df = df.withColumn("_faulty", (F.lag(order).over(w) == F.col(order)) & (F.lag(row).over(w) != row))
        faulty = reduce(or_, [F.col(k).isNull() for k in named], F.col("_faulty"))
        if tiebreak:
            faulty &= F.col(tiebreak) == 1
        wanted = F.when(faulty, F.raise_error(F.lit("NULL or conflicting key")).cast("boolean")).otherwise(wanted)
    newest = df.withColumn("_pick", F.lag(F.lit(True)).over(w)).where(wanted).drop("_pick", "_faulty")
    return newest if follows_key else newest.hint("rebalance", partition_col)


def _join_null_safe(left: DataFrame, right: DataFrame, cols: Sequence[str],
                    how: str) -> DataFrame:
    """Join on ``cols`` where NULL equals NULL (for semi and anti joins)."""
    r = right.select(*[F.col(c).alias(f"_g_{c}") for c in cols])
    cond = None
    for c in cols:
        term = left[c].eqNullSafe(r[f"_g_{c}"])
        cond = term if cond is None else cond & term
    return left.join(r, cond, how)


def _literal(value) -> str:
    """A partition value as text; NULL has the name that Spark gives its folder."""
    text = _NULL_FOLDER if value is None else str(value)
    return "'" + text.replace("'", "\\'") + "'"


def clear_partitions(spark: SparkSession, path: str, schema: StructType, partition_col: str,
                     values: list) -> None:
    """Empty the given partitions of the Parquet table at ``path``.

    Done by Spark itself: a static ``INSERT OVERWRITE ... PARTITION`` of no
    rows through a temporary external definition of the table, which is
    dropped again (the files stay).
    """
    name = f"paddock_work.clear_{uuid.uuid4().hex[:12]}"
    cols = ", ".join(f"`{f.name}` {'string' if f.name == partition_col else f.dataType.simpleString()}"
                     for f in schema.fields)
    data_cols = [f for f in schema.fields if f.name != partition_col]
    empty = ", ".join(f"CAST(NULL AS {f.dataType.simpleString()}) AS `{f.name}`"
                      for f in data_cols)
    spark.sql("CREATE DATABASE IF NOT EXISTS paddock_work")
    spark.sql(f"CREATE TABLE {name} ({cols}) USING parquet PARTITIONED BY (`{partition_col}`) "
              f"LOCATION '{path}'")
    try:
        spark.sql(f"ALTER TABLE {name} RECOVER PARTITIONS")
        for v in values:
            spark.sql(f"INSERT OVERWRITE TABLE {name} PARTITION (`{partition_col}` = "
                      f"{_literal(v)}) SELECT {empty} WHERE false")
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")


def _first_load(source: DataFrame, path: str, keys: Sequence[str], partition_col: str, order: str,
                partition_follows_key: bool) -> None:
    """Create the partitioned table at ``path``, checking keys on the way.

    A first load is often the whole history, so its rows are shuffled and sorted only once.
    The table appears when all rows are written; faulty keys are counted only if there are any.
    """
    spark = source.sparkSession
    staging = _staging_prefix(path) + uuid.uuid4().hex[:12]
    try:
        _save(_latest(source, keys, order, None, partition_col, partition_follows_key, strict=True),
              staging, partition_col, "overwrite")
    except Exception:
        storage.delete(spark, staging)
        source_keys(key_summary(source, keys, order).first()).check("upsert source")
        raise
    if not storage.rename(spark, staging, path):
        raise OSError(f"{staging} could not be moved to {path}")


def upsert_by_key(source: DataFrame, path: str, keys: Sequence[str],
                  partition_col: str | None = None, order: str = "file_date",
                  partition_follows_key: bool = False, checked: SourceKeys | None = None,
                  new_columns: bool = False) -> None:
    """Keyed upsert of ``source`` into the Parquet table at ``path``.

    Per key the row with the later ``order`` (delivery date) wins and the
    source wins ties, so replaying an old delivery never replaces a newer
    version and applying the same source twice changes nothing.  New keys
    are inserted; nothing is deleted.  A NULL key, or two different rows of
    one key and delivery, fails before any write.  The first write creates
    the table; an empty source leaves an existing table untouched.
    ``partition_follows_key`` declares that the partition value
    is a function of the key, so rows cannot move between partitions and the
    target need not be searched for them, and that partitions are small enough
    for one task each.  A caller that has summed up the keys
    of this source already passes them as ``checked``; else one scan does.
    With ``new_columns`` the source may have columns that the table lacks, and the other
    way round: rows written without a column have NULL there, and no column is lost.
    """
    spark = source.sparkSession
    finish_interrupted_write(spark, path)
    if checked is None and partition_col and not table_exists(spark, path):
        _first_load(source, path, keys, partition_col, order, partition_follows_key)
        return
    # Where all rows of a key meet in one partition, the merge itself finds faulty keys.
    strict = checked is None and bool(partition_col) and partition_follows_key
    if strict:
        checked = _source_partitions(source, keys, partition_col)
    elif checked is None:
        part = F.col(partition_col) if partition_col else None
        kind = source.schema[partition_col].dataType if partition_col else None
        checked = source_keys(key_summary(source, keys, order, part).first(), kind)
    checked.check("upsert source")
    if checked.rows == 0 and table_exists(spark, path):
        return                      # an empty delivery changes nothing
    if new_columns and table_exists(spark, path):
        source = source.select("*", *(F.lit(None).cast(f.dataType).alias(f.name)
                                      for f in table_schema(spark, path).fields if f.name not in source.columns))
    src = _latest(source, keys, order, None, partition_col, partition_follows_key)
    if not table_exists(spark, path):
        _save(src, path, partition_col, "overwrite")
        return
    target = read_table(spark, path, src.schema).select(*src.columns)
    touched = None
    if partition_col:
        touched = list(checked.partitions)
        if not partition_follows_key:
            moved = (target.join(src.select(*keys).distinct(), list(keys), "left_semi")
                     .select(partition_col).distinct())
            touched = sorted(set(touched) | {r[0] for r in moved.collect()},
                             key=lambda v: (v is None, v))
        target = target.where(_in_partitions(partition_col, touched))
    others = None
    packed = bool(partition_col) and partition_follows_key and _are_small(spark, path, partition_col, touched)
    if partition_col and not packed and checked.first_keys is not None and checked.first_keys <= FEW_KEYS:
        # Rows that share no first key value with the source stay where they are.  In small
        # partitions they are shuffled with the others, which leaves a file for each partition.
        sent = F.broadcast(source.select(keys[0]).distinct())
        others = target.join(sent, keys[0], "left_anti").select(*src.columns)
        target = target.join(sent, keys[0], "left_semi").select(*src.columns)
    merged = _latest(
        target.withColumn("_from_source", F.lit(0))
        .unionByName(source.select(*src.columns).withColumn("_from_source", F.lit(1))),
        keys, order, "_from_source", partition_col, partition_follows_key, strict,
    ).drop("_from_source")
    if others is not None:
        merged = others.unionByName(merged)
    try:
        _replace(merged, path, partition_col, touched, may_empty=not partition_follows_key, dealt=True, packed=packed)
    except Exception:
        if strict:
            source_keys(key_summary(source, keys, order).first()).check("upsert source")
        raise


def withdraw_rows(replacement: DataFrame, path: str, value: str, order: str = "file_date",
                  partition_col: str | None = None) -> None:
    """Take the rows whose ``order`` is ``value`` out of the table at ``path`` and put
    ``replacement`` in their place.

    Undoes an upsert: the replacement holds, for each key that the withdrawn source
    had given its row, the version before it, if there was one.  Partitions without
    such a row keep their files; a table that holds none is left as it is.
    """
    spark = replacement.sparkSession
    finish_interrupted_write(spark, path)
    target = read_table(spark, path, replacement.schema).select(*replacement.columns)
    gone = target.where(F.col(order) == value)
    if gone.isEmpty():
        return
    touched = None
    if partition_col:
        parts = gone.select(partition_col).union(replacement.select(partition_col)).distinct()
        touched = [r[0] for r in parts.collect()]
        target = target.where(_in_partitions(partition_col, touched))
    if partition_col:
        replacement = replacement.hint("rebalance", partition_col)
    kept = target.where(~F.col(order).eqNullSafe(F.lit(value)))
    _replace(kept.unionByName(replacement), path, partition_col, touched, dealt=bool(partition_col))


def replace_groups(source: DataFrame, path: str, group_cols: Sequence[str],
                   partition_col: str | None = None, groups: DataFrame | None = None,
                   partitions: list | None = None) -> None:
    """Every group present in ``source`` (or listed in ``groups``) replaces all
    target rows of that group; other groups keep their rows.

    Listing a group in ``groups`` that has no source rows removes it, so a
    recomputed group that shrank keeps no stale rows.  ``partitions`` may
    name the partitions the groups live in, before and after, when the
    caller already knows them; otherwise they are looked up.
    """
    spark = source.sparkSession
    finish_interrupted_write(spark, path)
    if groups is None:
        groups = source.select(*group_cols).distinct()
    if not table_exists(spark, path):
        _write(source, path, partition_col, "overwrite")
        return
    target = read_table(spark, path, source.schema).select(*source.columns)
    touched = None
    if partition_col:
        if partitions is None:
            parts = source.select(partition_col).unionByName(
                _join_null_safe(target, groups, group_cols, "left_semi").select(partition_col))
            partitions = [r[0] for r in parts.distinct().collect()]
        touched = list(partitions)
        target = target.where(_in_partitions(partition_col, touched))
    kept = _join_null_safe(target, groups, group_cols, "left_anti")
    _replace(kept.unionByName(source), path, partition_col, touched)
