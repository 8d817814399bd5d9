"""Batch pipeline: ingest a delivery, publish it, process, backfill, resume.

``ingest_batch``   load all eight entities of one delivery (dimensions
                   first); a delivery that lacks an entity or has missing or
                   conflicting keys in any of them fails before any write.
``load_accepted``  load deliveries in order, leaving out those that fail.
``publish``        rebuild race_results for the races the delivery touched,
                   then re-rank the seasons those races belong to.
``process_batch``  ingest then publish, recording each completed step so a
                   stopped run resumes at the first incomplete step.
``backfill``       process every delivery in a date range, oldest first, in
                   seven-day windows starting on Sunday; empty weeks are
                   skipped and completed deliveries are not processed again.

Every step is idempotent: keyed upserts keep the newest version per key
and whole races and seasons are replaced, so rerunning a step gives the
same rows.
"""

from __future__ import annotations

import datetime as dt
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.functions import sunday_on_or_before
from paddock.operators.tables import (
    SourceKeys,
    finish_interrupted_write,
    read_table,
    replace_groups,
    table_exists,
)
from paddock.operators.versions import latest_versions
from paddock.plans.current import current
from paddock.plans.ingest import load_entity
from paddock.plans.marts import (
    CONSTRUCTOR_STANDINGS_KEYS,
    DRIVER_STANDINGS_KEYS,
    RACE_RESULTS_COLUMNS,
    join_race_results,
    standings,
)
from paddock.plans.quality import InvalidDeliveryError, assert_valid, delivery_keys
from paddock.plans.warehouse import Warehouse
from paddock.session import side_by_side
from paddock.sources import storage
from paddock.sources.deliveries import MissingEntityError, RawSource
from paddock.sources.entities import (
    CIRCUITS,
    CONSTRUCTORS,
    DRIVERS,
    ENTITIES,
    RACE_BUCKET,
    RACES,
    RESULTS,
    Entity,
    race_bucket,
)

PRESENTATION_TABLES = ("race_results", "driver_standings", "constructor_standings")
REFERENCED = (RACES, CIRCUITS, DRIVERS, CONSTRUCTORS)   # what a race result is joined to
SEASON = "race_year"
_VALIDATION_SCHEMA = "file_date string, table_name string, row_count bigint, null_keys bigint, conflicting_keys bigint"


def ingest_batch(source: RawSource, warehouse: Warehouse, file_date: str,
                 entities: tuple[Entity, ...] = ENTITIES,
                 loaded_at: str | None = None, summarize: bool = True) -> DataFrame | None:
    """Load every entity of delivery ``file_date``; one summary row each.

    Summary: ``table_name``, ``rows_in_delivery`` (raw rows, repeats
    counted) and ``rows_after`` (rows of the processed table after the load).
    """
    missing = source.missing(file_date, entities)
    if missing:
        raise MissingEntityError(f"delivery {file_date} lacks {missing}; nothing was loaded")
    keys = delivery_keys(source, file_date, entities)
    report = partial(record_validation, warehouse, file_date, keys)
    try:
        assert_valid(keys, file_date)
    except InvalidDeliveryError:
        report()
        raise
    # Facts are loaded once all dimensions are; tables of one kind don't depend on each other.
    loads = {kind: [partial(load_entity, source, e, file_date, warehouse, loaded_at=loaded_at, checked=keys[e.name])
                    for e in entities if e.kind == kind] for kind in ("dimension", "fact")}
    side_by_side([report, *loads["dimension"]])
    side_by_side(loads["fact"])
    if not summarize:
        return None
    summary = [(e.name, keys[e.name].rows, warehouse.processed(e.name).count()) for e in entities]
    return warehouse.spark.createDataFrame(
        summary, "table_name string, rows_in_delivery bigint, rows_after bigint")


def record_validation(warehouse: Warehouse, file_date: str, keys: dict[str, SourceKeys]) -> None:
    """Append what the gate found in one delivery to the validation report."""
    rows = [(file_date, name, k.rows, k.null_keys, k.conflicting_keys) for name, k in keys.items()]
    warehouse.spark.createDataFrame(rows, _VALIDATION_SCHEMA).coalesce(1).write.mode("append").parquet(
        warehouse.state_path("validation"))


def load_accepted(source: RawSource, warehouse: Warehouse, dates: list[str]) -> DataFrame:
    """Load deliveries oldest first; one that fails the gate leaves no row in any table
    and doesn't stop later ones.

    One row per delivery: ``accepted``, its ``null_keys`` and ``conflicting_keys`` over
    all entities, and ``results_after``, the rows of the processed results by then.
    """
    accepted = []
    for d in sorted(dates):
        try:
            ingest_batch(source, warehouse, d, summarize=False)
            ok = True
        except InvalidDeliveryError:
            ok = False
        accepted.append((d, ok, warehouse.row_count(warehouse.processed_path("results"))))
    spark = warehouse.spark
    # A delivery that was checked again after a stopped run has several equal reports.
    faults = read_table(spark, warehouse.state_path("validation")).distinct().groupBy("file_date").agg(
        F.sum("null_keys").alias("null_keys"), F.sum("conflicting_keys").alias("conflicting_keys"))
    return spark.createDataFrame(accepted, "file_date string, accepted boolean, results_after bigint").join(
        faults, "file_date").select("file_date", "accepted", "null_keys", "conflicting_keys", "results_after")


def publish(warehouse: Warehouse, file_date: str, created_at: str | None = None,
            source: RawSource | None = None) -> bool:
    """Refresh the presentation tables for delivery ``file_date``.

    The races touched are those with a result in this delivery and, when
    ``source`` is given, those that earlier deliveries named for the same
    results, so a result that moves to another race leaves the old one.  They
    are read from the raw results, which a stopped run does not change.  Each touched
    race is rebuilt whole from the current processed tables (so a one-row
    correction does not erase the rest of its race), reading only the
    race-range partitions that hold those races.  Then driver and
    constructor standings are recomputed for every season the races belong
    to, before and after the rebuild.  Returns False when the delivery holds
    no results, in which case nothing changes.
    """
    results_path = warehouse.processed_path("results")
    spark = warehouse.spark
    results = (read_table(spark, results_path) if storage.has_data_files(spark, results_path)
               else warehouse.processed("results"))
    if source is not None:
        touched = touched_races(source, file_date)
    else:
        touched = results.where(F.col("file_date") == file_date).select("race_id").distinct()
    return refresh_races(warehouse, touched, results, *(warehouse.processed(e.name) for e in REFERENCED), created_at)


def publish_delivered(source: RawSource, warehouse: Warehouse, file_date: str,
                      standings_tables: tuple[str, ...] = PRESENTATION_TABLES[1:]) -> bool:
    """Like ``publish``, for a warehouse without processed tables: current rows are
    taken from the deliveries up to ``file_date``.  ``standings_tables`` are kept too."""
    touched = touched_races(source, file_date)
    return refresh_races(warehouse, touched, current_results(source, file_date, touched),
                         *(current(source, e, file_date) for e in REFERENCED),
                         standings_tables=standings_tables)


def current_results(source: RawSource, file_date: str, races: DataFrame) -> DataFrame:
    """Current results of some races (``race_id``), and of results that left one of them.

    Only results that a delivery up to ``file_date`` placed in one of the races are sorted by
    version, not the whole history.
    """
    raw = source.upto(RESULTS, file_date)
    ids = raw.join(races.withColumnRenamed("race_id", "raceId"), "raceId", "left_semi").select(
        F.col("resultId").alias("_id")).distinct()
    rows = raw.join(ids, F.col("resultId").eqNullSafe(F.col("_id")), "left_semi")
    return latest_versions(rows, list(RESULTS.raw_key), few_versions=True).select(
        *RESULTS.processed_columns(), "file_date")


def touched_races(source: RawSource, file_date: str) -> DataFrame:
    """Races of a delivery's results, and those that earlier versions of them named."""
    delivered = source.delivery(RESULTS, file_date).select("resultId").distinct()
    return (source.upto(RESULTS, file_date).join(delivered, "resultId", "left_semi")
            .select(F.col("raceId").alias("race_id")).distinct())


def refresh_races(warehouse: Warehouse, touched: DataFrame, results: DataFrame, races: DataFrame,
                  circuits: DataFrame, drivers: DataFrame, constructors: DataFrame,
                  created_at: str | None = None,
                  standings_tables: tuple[str, ...] = PRESENTATION_TABLES[1:]) -> bool:
    """Rebuild the ``touched`` races (``race_id``) and re-rank their seasons.

    The other frames are current processed-shaped rows.  Returns False if no race is touched.
    """
    spark = warehouse.spark
    for name in PRESENTATION_TABLES:
        finish_interrupted_write(spark, warehouse.presentation_path(name))
    rr_path = warehouse.presentation_path("race_results")
    # seasons of the touched races now, where their published rows sit, and
    # the race-range partitions of the processed results that hold them
    years = touched.join(races.select("race_id", SEASON), "race_id", "left").select(
        F.lit(True).alias("_touched"), SEASON, race_bucket("race_id").alias("_bucket"))
    if table_exists(spark, rr_path):
        old = read_table(spark, rr_path).join(touched, "race_id", "left_semi")
        years = years.unionByName(old.select(F.lit(False).alias("_touched"), SEASON,
                                             F.lit(None).cast("bigint").alias("_bucket")))
    found = years.distinct().collect()
    if not any(r["_touched"] for r in found):
        return False
    seasons = sorted({r[SEASON] for r in found if r[SEASON] is not None})
    if RACE_BUCKET in results.columns:
        buckets = sorted({r["_bucket"] for r in found if r["_bucket"] is not None})
        results = results.where(F.col(RACE_BUCKET).isin(buckets)).drop(RACE_BUCKET)
    rebuilt = join_race_results(results.join(touched, "race_id", "left_semi"), races, circuits, drivers,
                                constructors, created_at)
    replace_groups(rebuilt, rr_path, ["race_id"], partition_col=SEASON, groups=touched,
                   partitions=seasons)
    refresh_standings(warehouse, seasons, standings_tables)
    return True


def refresh_standings(warehouse: Warehouse, seasons: list,
                      tables: tuple[str, ...] = PRESENTATION_TABLES[1:]) -> None:
    """Recompute the standings for ``seasons`` and replace those seasons."""
    if not seasons:
        return
    spark = warehouse.spark
    season_df = spark.createDataFrame([(s,) for s in seasons], f"{SEASON} int")
    rr = read_table(spark, warehouse.presentation_path("race_results")).where(
        F.col(SEASON).isin(seasons))
    keys = {"driver_standings": DRIVER_STANDINGS_KEYS, "constructor_standings": CONSTRUCTOR_STANDINGS_KEYS}
    side_by_side(partial(replace_groups, standings(rr, keys[name]), warehouse.presentation_path(name), [SEASON],
                         partition_col=SEASON, groups=season_df, partitions=seasons)
                 for name in keys if name in tables)


def presentation(warehouse: Warehouse, name: str) -> DataFrame:
    """A presentation table with its documented column order."""
    df = read_table(warehouse.spark, warehouse.presentation_path(name))
    if name == "race_results":
        return df.select(*RACE_RESULTS_COLUMNS)
    keys = DRIVER_STANDINGS_KEYS if name == "driver_standings" else CONSTRUCTOR_STANDINGS_KEYS
    return df.select(*keys, "total_points", "wins", "rank")


# -- progress log: which steps of which delivery completed -----------------

_PROGRESS_SCHEMA = "file_date string, step string, completed_at timestamp"


def completed_steps(warehouse: Warehouse) -> set[tuple[str, str]]:
    path = warehouse.state_path("progress")
    if not table_exists(warehouse.spark, path):
        return set()
    rows = read_table(warehouse.spark, path).select("file_date", "step").distinct().collect()
    return {(r.file_date, r.step) for r in rows}


def record_step(warehouse: Warehouse, file_date: str, step: str) -> None:
    spark = warehouse.spark
    row = spark.createDataFrame([(file_date, step)], "file_date string, step string")
    row = row.withColumn("completed_at", F.current_timestamp())
    row.write.mode("append").parquet(warehouse.state_path("progress"))


def process_batch(source: RawSource, warehouse: Warehouse, file_date: str,
                  resume: bool = True, stop_after: str | None = None,
                  loaded_at: str | None = None) -> DataFrame:
    """Ingest then publish one delivery; returns row counts per table.

    With ``resume`` a step recorded as complete for this delivery is not run
    again.  ``stop_after`` ("ingest") ends the run after that step, which is
    how an interrupted run is reproduced.
    """
    done = completed_steps(warehouse) if resume else set()
    _process(source, warehouse, file_date, stop_after, loaded_at, done)
    return table_counts(warehouse)


def _process(source: RawSource, warehouse: Warehouse, file_date: str,
             stop_after: str | None, loaded_at: str | None,
             done: set[tuple[str, str]]) -> None:
    if (file_date, "ingest") not in done:
        ingest_batch(source, warehouse, file_date, loaded_at=loaded_at, summarize=False)
        record_step(warehouse, file_date, "ingest")
    if stop_after != "ingest" and (file_date, "publish") not in done:
        publish(warehouse, file_date, created_at=loaded_at, source=source)
        record_step(warehouse, file_date, "publish")


def table_counts(warehouse: Warehouse) -> DataFrame:
    """Row count of every processed and presentation table."""
    rows = [(e.name, warehouse.row_count(warehouse.processed_path(e.name))) for e in ENTITIES]
    rows += [(t, warehouse.row_count(warehouse.presentation_path(t))) for t in PRESENTATION_TABLES]
    return warehouse.spark.createDataFrame(rows, "table_name string, rows_after bigint")


# -- scheduling -------------------------------------------------------------

def available_batches(source: RawSource) -> DataFrame:
    """Delivery dates that exist, each with the Sunday that starts its week."""
    dates = source.dates()
    return dates.select(
        F.col("file_date"),
        sunday_on_or_before(F.to_date("file_date", "yyyy-MM-dd")).alias("window_start"),
    )


def weekly_schedule(spark: SparkSession, source: RawSource, start: str, end: str) -> list[str]:
    """Delivery dates in [start, end], oldest first, walking seven-day
    windows that start on Sunday and skipping windows with no delivery."""
    batches = {r.file_date: r.window_start for r in available_batches(source)
               .where((F.col("file_date") >= start) & (F.col("file_date") <= end)).collect()}
    first = dt.date.fromisoformat(start)
    window = first - dt.timedelta(days=(first.weekday() + 1) % 7)
    last = dt.date.fromisoformat(end)
    plan = []
    by_window: dict = {}
    for d, w in batches.items():
        by_window.setdefault(w, []).append(d)
    while window <= last:
        plan.extend(sorted(by_window.get(window, [])))
        window += dt.timedelta(days=7)
    return plan


def backfill(source: RawSource, warehouse: Warehouse, start: str, end: str,
             stop_before_publish_of: int | None = None,
             loaded_at: str | None = None) -> DataFrame:
    """Process every delivery in [start, end] oldest first.

    Completed deliveries (both steps recorded) are skipped, so calling it
    again after an interruption finishes the remaining work.  Returns one
    row per delivery in the range: ``file_date`` and ``seq`` (1 = oldest).
    ``stop_before_publish_of`` = n stops after the n-th delivery's ingest.
    """
    plan = weekly_schedule(warehouse.spark, source, start, end)
    done = completed_steps(warehouse)
    for i, d in enumerate(plan, start=1):
        stop = "ingest" if stop_before_publish_of == i else None
        _process(source, warehouse, d, stop, loaded_at, done)
        if stop:
            break
    rows = [(d, i) for i, d in enumerate(plan, start=1)]
    return warehouse.spark.createDataFrame(rows, "file_date string, seq int")
