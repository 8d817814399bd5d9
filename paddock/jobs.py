"""Runnable jobs over a landing area of raw deliveries.

Every job takes a session and the landing root (one Parquet table per raw
entity, ``raw_<entity>.parquet``, each holding all deliveries with a
``file_date`` column) and returns a DataFrame.  Jobs that write tables use
a fresh warehouse folder under ``spark.checkpoint.dir``.  Parameters that
name deliveries default to deliveries of the bundled sample history; pass
others to run the same job for another date.
"""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.functions import load_timestamp, race_day
from paddock.operators.tables import (
    conform_to_table,
    read_table,
    replace_groups,
    upsert_by_key,
    write_full_overwrite,
    write_partition_overwrite,
)
from paddock.operators.versions import latest_versions
from paddock.plans import (
    batches,
    corrections,
    forecasts,
    laps,
    maintenance,
    pits,
    progress,
    qualifying,
    quality,
    ratings,
    reconcile,
    seasons,
    strategy,
)
from paddock.plans.current import current
from paddock.plans.ingest import (
    catch_up,
    ingest_history,
    load_entity,
    processed_columns,
    processed_table_sql,
)
from paddock.plans.marts import (
    CONSTRUCTOR_STANDINGS_SQL,
    DRIVER_STANDINGS_KEYS,
    DRIVER_STANDINGS_SQL,
    RACE_RESULTS_COLUMNS,
    RACE_RESULTS_SQL,
    REBUILD_RACE_RESULTS_SQL,
    constructor_standings,
    driver_standings,
    join_race_results,
    points_only_ranks,
    race_results_as_of,
)
from paddock.plans.warehouse import Warehouse
from paddock.session import new_workspace, side_by_side
from paddock.sources.deliveries import LandingTables
from paddock.sources.entities import (
    CIRCUITS,
    CONSTRUCTORS,
    DRIVERS,
    ENTITIES,
    LAP_TIMES,
    PIT_STOPS,
    QUALIFYING,
    RACES,
    RESULTS,
    Entity,
    race_bucket,
)

SEASON = "race_year"


# -- helpers -----------------------------------------------------------------

def _source(spark: SparkSession, root: str) -> LandingTables:
    return LandingTables(spark, root)


def _warehouse(spark: SparkSession, label: str) -> Warehouse:
    return Warehouse(spark, new_workspace(spark, label))


def _dates(source: LandingTables, entities: tuple[Entity, ...] = ENTITIES) -> list[str]:
    """Delivery dates in order (one row per delivery; never more than a few
    hundred a decade)."""
    return sorted(r[0] for r in source.dates(entities).collect())


def _previous(dates: list[str], d: str) -> str | None:
    earlier = [x for x in dates if x < d]
    return earlier[-1] if earlier else None


def current_races(source: LandingTables, upto: str | None = None) -> DataFrame:
    """Current races with ``race_day`` parsed from the delivered date text."""
    raw = latest_versions(source.upto(RACES, upto), ["raceId"])
    return raw.select(*RACES.processed_columns(), race_day("date").alias("race_day"),
                      "file_date")


def _processed(df: DataFrame, entity: Entity) -> DataFrame:
    return df.select(*processed_columns(entity))


def _seed_published(source: LandingTables, warehouse: Warehouse, upto: str | None) -> None:
    """Presentation tables as they stood after publishing every delivery up
    to ``upto`` in order, written in one pass."""
    rr = race_results_as_of(source, upto)
    write_full_overwrite(rr, warehouse.presentation_path("race_results"), SEASON)
    rr = read_table(warehouse.spark, warehouse.presentation_path("race_results"))
    write_full_overwrite(driver_standings(rr), warehouse.presentation_path("driver_standings"),
                         SEASON)
    write_full_overwrite(constructor_standings(rr),
                         warehouse.presentation_path("constructor_standings"), SEASON)


def _seed_processed(source: LandingTables, warehouse: Warehouse, upto: str | None) -> None:
    side_by_side(partial(catch_up, source, e, warehouse, upto) for e in ENTITIES)


# -- entity loads ------------------------------------------------------------

def _ingest_job(spark: SparkSession, root: str, entity: Entity) -> DataFrame:
    source = _source(spark, root)
    wh = _warehouse(spark, f"ingest-{entity.name}")
    return ingest_history(source, entity, wh, _dates(source, (entity,)))


def ingest_circuits(spark: SparkSession, root: str) -> DataFrame:
    """Every circuit delivery, in date order, upserted into processed circuits."""
    return _ingest_job(spark, root, CIRCUITS)


def ingest_races(spark: SparkSession, root: str) -> DataFrame:
    """Every race delivery, in date order, upserted into processed races."""
    return _ingest_job(spark, root, RACES)


def ingest_constructors(spark: SparkSession, root: str) -> DataFrame:
    """Every team delivery, in date order, upserted into processed constructors."""
    return _ingest_job(spark, root, CONSTRUCTORS)


def ingest_drivers(spark: SparkSession, root: str) -> DataFrame:
    """Every driver delivery, in date order, upserted into processed drivers."""
    return _ingest_job(spark, root, DRIVERS)


def ingest_results(spark: SparkSession, root: str) -> DataFrame:
    """Every result increment, in date order, upserted into processed results."""
    return _ingest_job(spark, root, RESULTS)


def ingest_pit_stops(spark: SparkSession, root: str) -> DataFrame:
    """Every pit-stop increment, in date order, upserted by race, driver and stop."""
    return _ingest_job(spark, root, PIT_STOPS)


def ingest_lap_times(spark: SparkSession, root: str) -> DataFrame:
    """Every lap-time increment, in date order, upserted by race, driver and lap."""
    return _ingest_job(spark, root, LAP_TIMES)


def ingest_qualifying(spark: SparkSession, root: str) -> DataFrame:
    """Every qualifying increment, in date order, upserted by qualify id."""
    return _ingest_job(spark, root, QUALIFYING)


def full_reload_drivers(spark: SparkSession, root: str) -> DataFrame:
    """Drivers loaded by full overwrite: the table holds the latest snapshot only."""
    source = _source(spark, root)
    wh = _warehouse(spark, "reload-drivers")
    for d in _dates(source, (DRIVERS,)):
        load_entity(source, DRIVERS, d, wh, mode="overwrite")
    return _processed(wh.processed("drivers"), DRIVERS)


# -- batch pipeline ------------------------------------------------------------

def ingest_batch(spark: SparkSession, root: str, file_date: str = "2021-04-18") -> DataFrame:
    """Load all eight entities of one delivery onto a warehouse holding every
    earlier delivery; one summary row per entity."""
    source = _source(spark, root)
    wh = _warehouse(spark, "ingest-batch")
    prev = _previous(_dates(source), file_date)
    if prev:
        _seed_processed(source, wh, prev)
    return batches.ingest_batch(source, wh, file_date)


def publish_batch(spark: SparkSession, root: str, file_date: str = "2021-05-09") -> DataFrame:
    """Publish one delivery onto a warehouse where it is ingested and every
    earlier delivery published; row counts of the three presentation tables."""
    source = _source(spark, root)
    wh = _warehouse(spark, "publish-batch")
    _seed_processed(source, wh, file_date)
    prev = _previous(_dates(source), file_date)
    if prev:
        _seed_published(source, wh, prev)
    batches.publish(wh, file_date, source=source)
    rows = [(t, wh.row_count(wh.presentation_path(t))) for t in batches.PRESENTATION_TABLES]
    return spark.createDataFrame(rows, "table_name string, rows_after bigint")


def process_batch(spark: SparkSession, root: str, file_date: str = "2021-06-06") -> DataFrame:
    """Ingest and publish one delivery after every earlier one; row counts of
    all eleven tables."""
    source = _source(spark, root)
    wh = _warehouse(spark, "process-batch")
    prev = _previous(_dates(source), file_date)
    if prev:
        _seed_processed(source, wh, prev)
        _seed_published(source, wh, prev)
    return batches.process_batch(source, wh, file_date)


def backfill_batches(spark: SparkSession, root: str, start: str = "2021-03-21",
                     end: str = "2021-08-29") -> DataFrame:
    """Process every delivery in [start, end] oldest first, week by week."""
    source = _source(spark, root)
    return batches.backfill(source, _warehouse(spark, "backfill"), start, end)


def resume_backfill(spark: SparkSession, root: str, start: str = "2021-03-21",
                    end: str = "2021-08-29", stop_after: int = 5) -> DataFrame:
    """A backfill stopped after the ``stop_after``-th delivery's ingest, then
    restarted; returns driver standings after the resumed run."""
    source = _source(spark, root)
    wh = _warehouse(spark, "resume")
    batches.backfill(source, wh, start, end, stop_before_publish_of=stop_after)
    batches.backfill(source, wh, start, end)
    return batches.presentation(wh, "driver_standings")


def available_batches(spark: SparkSession, root: str) -> DataFrame:
    """Delivery dates with the Sunday that starts their week."""
    return batches.available_batches(_source(spark, root))


def replay_old_delivery(spark: SparkSession, root: str, file_date: str = "2021-03-28") -> DataFrame:
    """Process an old delivery again after all of them; the processed results
    keep every newer correction."""
    source = _source(spark, root)
    wh = _warehouse(spark, "replay")
    _seed_processed(source, wh, None)
    _seed_published(source, wh, None)
    batches.process_batch(source, wh, file_date, resume=False)
    return _processed(wh.processed("results"), RESULTS)


# -- published tables ----------------------------------------------------------

def _published(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The presentation table ``name`` after every delivery was published in date order;
    each refreshes only its own races and seasons."""
    source = _source(spark, root)
    wh = _warehouse(spark, "publish")
    for d in _dates(source, (RESULTS,)):
        batches.publish_delivered(source, wh, d, standings_tables=(name,))
    return batches.presentation(wh, name)


def race_results(spark: SparkSession, root: str) -> DataFrame:
    """Race results after every delivery was published in order."""
    return _published(spark, root, "race_results")


def driver_standings_job(spark: SparkSession, root: str) -> DataFrame:
    """Season driver standings after every delivery."""
    return _published(spark, root, "driver_standings")


def constructor_standings_job(spark: SparkSession, root: str) -> DataFrame:
    """Season constructor standings after every delivery."""
    return _published(spark, root, "constructor_standings")


def refresh_stale_races(spark: SparkSession, root: str) -> DataFrame:
    """Races whose details changed after publishing, published again."""
    source = _source(spark, root)
    wh = _warehouse(spark, "stale")
    for e in (RESULTS, *batches.REFERENCED):
        catch_up(source, e, wh)
    _seed_published(source, wh, None)
    return corrections.refresh_stale_races(source, wh)


def withdraw_delivery(spark: SparkSession, root: str, file_date: str = "2021-04-18") -> DataFrame:
    """Driver standings after one delivery was taken out of all tables again."""
    source = _source(spark, root)
    wh = _warehouse(spark, "withdraw")
    _seed_processed(source, wh, None)
    _seed_published(source, wh, None)
    corrections.withdraw_delivery(source, wh, file_date)
    return batches.presentation(wh, "driver_standings")


def compact_tables(spark: SparkSession, root: str) -> DataFrame:
    """Merge the small files of all tables once every delivery is loaded and published."""
    source = _source(spark, root)
    wh = _warehouse(spark, "compact")
    _seed_processed(source, wh, None)
    _seed_published(source, wh, None)
    return maintenance.compact_tables(wh)


def season_standings_ranked_by_points_only(spark: SparkSession, root: str) -> DataFrame:
    """Driver standings with a second rank that leaves ties in points as ties."""
    return points_only_ranks(driver_standings(race_results_as_of(_source(spark, root))))


def rebuild_race_results(spark: SparkSession, root: str) -> DataFrame:
    """Race results rebuilt in full from the current processed tables."""
    source = _source(spark, root)
    return join_race_results(current(source, RESULTS), current(source, RACES),
                             current(source, CIRCUITS), current(source, DRIVERS),
                             current(source, CONSTRUCTORS)).select(*RACE_RESULTS_COLUMNS)


def standings_movers(spark: SparkSession, root: str, file_date: str = "2021-06-06") -> DataFrame:
    """Driver standings rows whose rank or points changed with one delivery."""
    source = _source(spark, root)
    prev = _previous(_dates(source), file_date)
    before = driver_standings(race_results_as_of(source, prev)) if prev else None
    after = driver_standings(race_results_as_of(source, file_date))
    keys = DRIVER_STANDINGS_KEYS
    b = before.select(*[F.col(k).alias(f"_b_{k}") for k in keys],
                      F.col("rank").alias("rank_before"),
                      F.col("total_points").alias("points_before"))
    cond = reduce(lambda x, y: x & y, [after[k].eqNullSafe(b[f"_b_{k}"]) for k in keys])
    j = after.join(b, cond, "full")
    out = j.select(*[F.coalesce(F.col(k), F.col(f"_b_{k}")).alias(k) for k in keys],
                   "rank_before", "points_before",
                   F.col("rank").alias("rank_after"), F.col("total_points").alias("points_after"))
    changed = ~(F.col("rank_before").eqNullSafe(F.col("rank_after"))
                & F.col("points_before").eqNullSafe(F.col("points_after")))
    return out.where(changed)


# -- generic table operations -------------------------------------------------

def upsert_pit_stops(spark: SparkSession, root: str, first: str = "2021-03-21") -> DataFrame:
    """Keyed upsert: the first pit-stop delivery as target, every later
    delivery applied as one source."""
    source = _source(spark, root)
    wh = _warehouse(spark, "upsert")
    path = wh.processed_path("pit_stops_raw")
    keys = ["raceId", "driverId", "stop"]
    raw = source.all(PIT_STOPS).withColumn("race_bucket", race_bucket("raceId"))
    target = raw.where(F.col("file_date") == first).distinct()
    upsert_by_key(target, path, keys, "race_bucket", partition_follows_key=True)
    upsert_by_key(raw.where(F.col("file_date") > first), path, keys, "race_bucket",
                  partition_follows_key=True)
    cols = ["raceId", "driverId", "stop", "lap", "time", "duration", "milliseconds", "file_date"]
    return read_table(spark, path).select(*cols)


def replace_result_races(spark: SparkSession, root: str) -> DataFrame:
    """Group replace by race: each delivery's results replace all rows of the
    races it carries; other races keep theirs."""
    source = _source(spark, root)
    wh = _warehouse(spark, "replace")
    path = wh.processed_path("results_by_race")
    raw = source.all(RESULTS).withColumn("race_bucket", race_bucket("raceId"))
    for d in _dates(source, (RESULTS,)):
        replace_groups(raw.where(F.col("file_date") == d).distinct(), path, ["raceId"],
                       partition_col="race_bucket")
    cols = RESULTS.raw_columns + ["file_date"]
    return read_table(spark, path).select(*cols)


def lap_times_by_season(spark: SparkSession, root: str) -> DataFrame:
    """Lap deliveries written into a season-partitioned table, each write
    replacing only the seasons it holds."""
    source = _source(spark, root)
    wh = _warehouse(spark, "partition-overwrite")
    path = wh.processed_path("lap_times_by_season")
    years = latest_versions(source.all(RACES), ["raceId"]).select(
        "raceId", F.col("year").alias(SEASON))
    raw = source.all(LAP_TIMES).join(years, "raceId", "left")
    cols = LAP_TIMES.raw_columns + ["file_date", SEASON]
    for d in _dates(source, (LAP_TIMES,)):
        # Dealt by car first: few rows repeat, so dropping them before the shuffle only fills memory.
        rows = raw.where(F.col("file_date") == d).select(*cols).repartition("raceId", "driverId")
        write_partition_overwrite(rows.distinct(), path, SEASON)
    return read_table(spark, path).select(*cols)


def conform_pit_stops(spark: SparkSession, root: str) -> DataFrame:
    """Raw pit stops conformed to the processed pit_stops schema."""
    from pyspark.sql.types import StructType
    target = StructType.fromDDL(
        "race_id bigint, driver_id bigint, stop int, lap int, time string, duration float, "
        "milliseconds int, ingestion_timestamp timestamp, file_date string")
    raw = (_source(spark, root).all(PIT_STOPS)
           .withColumnsRenamed({"raceId": "race_id", "driverId": "driver_id"})
           .withColumn("ingestion_timestamp", load_timestamp())
           .withColumn("source_system", F.lit("landing")))
    return conform_to_table(raw, target, partition_col="file_date", input_name="raw_pit_stops")


# -- quality -------------------------------------------------------------------

def validate_delivery(spark: SparkSession, root: str) -> DataFrame:
    """Quality report per delivery and entity, written to the warehouse."""
    path = _warehouse(spark, "validate").state_path("quality_report")
    quality.validate_delivery(_source(spark, root)).write.parquet(path)
    return read_table(spark, path)


def quarantine_results(spark: SparkSession, root: str) -> DataFrame:
    """Set current results that cannot be published aside, with the reason, and publish the rest."""
    source = _source(spark, root)
    wh = _warehouse(spark, "quarantine")
    quality.quarantine_results(source).write.parquet(wh.state_path("quarantine"))
    aside = read_table(spark, wh.state_path("quarantine"))
    clean = current(source, RESULTS).join(aside, "result_id", "left_anti")
    write_full_overwrite(join_race_results(clean, *(current(source, e) for e in batches.REFERENCED)),
                         wh.presentation_path("race_results"), SEASON)
    return aside


def reconcile_results(spark: SparkSession, root: str) -> DataFrame:
    """What became of every delivered result, once all deliveries were published in order."""
    source = _source(spark, root)
    wh = _warehouse(spark, "reconcile")
    for d in _dates(source, (RESULTS,)):
        batches.publish_delivered(source, wh, d)
    return reconcile.reconcile_results(source, wh)


def race_results_orphans(spark: SparkSession, root: str) -> DataFrame:
    """Results left out at each delivery as a reference was unknown."""
    return quality.race_results_orphans(_source(spark, root))


def late_results(spark: SparkSession, root: str) -> DataFrame:
    """Results delivered after their race's due delivery."""
    return quality.late_results(_source(spark, root))


def affected_seasons(spark: SparkSession, root: str) -> DataFrame:
    """Seasons and races each delivery's results touch."""
    return quality.affected_seasons(_source(spark, root))


def delivery_changes(spark: SparkSession, root: str) -> DataFrame:
    """Row changes between consecutive dimension snapshots."""
    return quality.delivery_changes(_source(spark, root))


def driver_history(spark: SparkSession, root: str) -> DataFrame:
    """Validity intervals of every driver version."""
    return quality.driver_history(_source(spark, root))


def results_as_of(spark: SparkSession, root: str, file_date: str = "2021-05-23") -> DataFrame:
    """The processed results table as it stood after delivery ``file_date``."""
    source = _source(spark, root)
    rows = current(source, RESULTS, upto=file_date).withColumn(
        "ingestion_timestamp", load_timestamp())
    return _processed(rows, RESULTS)


# -- lap analytics -------------------------------------------------------------

def _laps(spark: SparkSession, root: str) -> DataFrame:
    return current(_source(spark, root), LAP_TIMES)


def slow_laps(spark: SparkSession, root: str) -> DataFrame:
    return laps.slow_laps(_laps(spark, root))


def lap_leaders(spark: SparkSession, root: str) -> DataFrame:
    return laps.lap_leaders(_laps(spark, root))


def laps_led(spark: SparkSession, root: str) -> DataFrame:
    return laps.laps_led(_laps(spark, root))


def gap_to_leader(spark: SparkSession, root: str) -> DataFrame:
    return laps.gap_to_leader(_laps(spark, root))


def close_duels(spark: SparkSession, root: str) -> DataFrame:
    return laps.close_duels(current(_source(spark, root), LAP_TIMES, by_race=True))


def fastest_lap_per_race(spark: SparkSession, root: str) -> DataFrame:
    return laps.fastest_lap_per_race(_laps(spark, root))


def driver_race_pace(spark: SparkSession, root: str) -> DataFrame:
    return laps.driver_race_pace(_laps(spark, root))


def overtakes(spark: SparkSession, root: str) -> DataFrame:
    return laps.overtakes(_laps(spark, root))


def circuit_lap_records(spark: SparkSession, root: str) -> DataFrame:
    source = _source(spark, root)
    return laps.circuit_lap_records(current(source, LAP_TIMES), current(source, RACES))


def approx_lap_time_quantiles(spark: SparkSession, root: str) -> DataFrame:
    source = _source(spark, root)
    return laps.approx_lap_time_quantiles(current(source, LAP_TIMES), current(source, RACES))


def first_lap_gains(spark: SparkSession, root: str) -> DataFrame:
    source = _source(spark, root)
    return laps.first_lap_gains(current(source, RESULTS), current(source, LAP_TIMES))


def results_laps_check(spark: SparkSession, root: str) -> DataFrame:
    source = _source(spark, root)
    return laps.results_laps_check(current(source, RESULTS), current(source, LAP_TIMES))


# -- pit stops and qualifying --------------------------------------------------

def pit_stop_summary(spark: SparkSession, root: str) -> DataFrame:
    return pits.pit_stop_summary(current(_source(spark, root), PIT_STOPS))


def fastest_pit_stops(spark: SparkSession, root: str) -> DataFrame:
    source = _source(spark, root)
    return pits.fastest_pit_stops(current(source, PIT_STOPS), current(source, RACES))


def team_pit_median(spark: SparkSession, root: str) -> DataFrame:
    source = _source(spark, root)
    return pits.team_pit_median(current(source, PIT_STOPS), current(source, RESULTS),
                                current(source, RACES))


def pit_undercuts(spark: SparkSession, root: str) -> DataFrame:
    source = _source(spark, root)
    return strategy.pit_undercuts(current(source, PIT_STOPS, by_race=True), current(source, LAP_TIMES, by_race=True))


def stint_pace(spark: SparkSession, root: str) -> DataFrame:
    source = _source(spark, root)
    return strategy.stint_pace(current(source, LAP_TIMES, by_race=True), current(source, PIT_STOPS, by_race=True))


def qualifying_best_time(spark: SparkSession, root: str) -> DataFrame:
    return qualifying.qualifying_best_time(current(_source(spark, root), QUALIFYING))


def poles_per_season(spark: SparkSession, root: str) -> DataFrame:
    source = _source(spark, root)
    return qualifying.poles_per_season(current(source, QUALIFYING), current(source, RACES))


def pole_conversion(spark: SparkSession, root: str) -> DataFrame:
    source = _source(spark, root)
    return qualifying.pole_conversion(current(source, QUALIFYING), current(source, RESULTS),
                                      current(source, RACES))


def grid_vs_qualifying(spark: SparkSession, root: str) -> DataFrame:
    source = _source(spark, root)
    return qualifying.grid_vs_qualifying(current(source, RESULTS), current(source, QUALIFYING))


# -- results and seasons -------------------------------------------------------

def _results_races(spark: SparkSession, root: str):
    source = _source(spark, root)
    return current(source, RESULTS), current_races(source)


def positions_gained(spark: SparkSession, root: str) -> DataFrame:
    return seasons.positions_gained(current(_source(spark, root), RESULTS))


def race_summary(spark: SparkSession, root: str) -> DataFrame:
    source = _source(spark, root)
    return seasons.race_summary(current(source, RESULTS), current(source, QUALIFYING))


def dnf_rate_by_circuit(spark: SparkSession, root: str) -> DataFrame:
    return seasons.dnf_rate_by_circuit(*_results_races(spark, root))


def teammate_head_to_head(spark: SparkSession, root: str) -> DataFrame:
    return seasons.teammate_head_to_head(*_results_races(spark, root))


def constructor_race_points(spark: SparkSession, root: str) -> DataFrame:
    return seasons.constructor_race_points(current(_source(spark, root), RESULTS))


def points_by_nationality(spark: SparkSession, root: str) -> DataFrame:
    source = _source(spark, root)
    return seasons.points_by_nationality(current(source, RESULTS), current(source, RACES),
                                         current(source, DRIVERS))


def season_points_rollup(spark: SparkSession, root: str) -> DataFrame:
    return seasons.season_points_rollup(*_results_races(spark, root))


def driver_career_summary(spark: SparkSession, root: str) -> DataFrame:
    return seasons.driver_career_summary(*_results_races(spark, root))


def constructor_season_summary(spark: SparkSession, root: str) -> DataFrame:
    return seasons.constructor_season_summary(*_results_races(spark, root))


def approx_distinct_drivers_per_season(spark: SparkSession, root: str) -> DataFrame:
    return seasons.approx_distinct_drivers_per_season(*_results_races(spark, root))


def season_champions(spark: SparkSession, root: str) -> DataFrame:
    return seasons.season_champions(*_results_races(spark, root))


def youngest_winners(spark: SparkSession, root: str) -> DataFrame:
    source = _source(spark, root)
    return seasons.youngest_winners(current(source, RESULTS), current_races(source),
                                    current(source, DRIVERS))


def points_by_round(spark: SparkSession, root: str) -> DataFrame:
    return seasons.points_by_round(*_results_races(spark, root))


def driver_rating_by_teammates(spark: SparkSession, root: str) -> DataFrame:
    return ratings.driver_rating(current(_source(spark, root), RESULTS))


def predict_podiums(spark: SparkSession, root: str, season: int = 2021) -> DataFrame:
    """Podium chances of every car of ``season``."""
    return forecasts.predict_podiums(*_results_races(spark, root), current(_source(spark, root), QUALIFYING), season)


def forecast_final_standings(spark: SparkSession, root: str, season: int = 2021) -> DataFrame:
    """How the championship of ``season`` may end."""
    return forecasts.final_standings(*_results_races(spark, root), season)


def win_streaks(spark: SparkSession, root: str) -> DataFrame:
    return progress.win_streaks(*_results_races(spark, root))


def standings_after_each_race(spark: SparkSession, root: str) -> DataFrame:
    return progress.standings_after_each_race(*_results_races(spark, root), "driver_id")


def constructor_standings_after_each_race(spark: SparkSession, root: str) -> DataFrame:
    return progress.standings_after_each_race(*_results_races(spark, root), "constructor_id")


def championship_decided_race(spark: SparkSession, root: str) -> DataFrame:
    return progress.championship_decided_race(*_results_races(spark, root))


def driver_championship(spark: SparkSession, root: str) -> DataFrame:
    """Flagship report: who led each season's drivers' championship."""
    return driver_standings(race_results_as_of(_source(spark, root))).where(F.col("rank") == 1)


# -- reference SQL (DuckDB over the landing tables as views) ------------------

def as_of_sql(sql: str, upto: str) -> str:
    """Rewrite reference SQL to see only deliveries up to ``upto``."""
    import re
    return re.sub(r"\b(raw_[a-z_]+)\b",
                  lambda m: f"(SELECT * FROM {m.group(1)} WHERE file_date <= '{upto}')", sql)


def without_sql(sql: str, file_date: str) -> str:
    """Rewrite reference SQL to see every delivery but one."""
    import re
    return re.sub(r"\b(raw_[a-z_]+)\b",
                  lambda m: f"(SELECT * FROM {m.group(1)} WHERE file_date <> '{file_date}')", sql)


def _sql_dates() -> str:
    return "(" + " UNION ".join(f"SELECT DISTINCT file_date FROM {e.raw_table}"
                                for e in ENTITIES) + ")"


AVAILABLE_BATCHES_SQL = f"""
SELECT file_date, (file_date::DATE - dayofweek(file_date::DATE)::INTEGER) AS window_start
FROM {_sql_dates()}"""

BACKFILL_BATCHES_SQL = f"""
SELECT file_date, row_number() OVER (ORDER BY file_date)::INTEGER AS seq
FROM {_sql_dates()} WHERE file_date BETWEEN '2021-03-21' AND '2021-08-29'"""

RESULTS_AS_OF_SQL = processed_table_sql(RESULTS, upto="2021-05-23")

FULL_RELOAD_DRIVERS_SQL = (processed_table_sql(DRIVERS)
                           + " AND file_date = (SELECT max(file_date) FROM raw_drivers)")

UPSERT_PIT_STOPS_SQL = """
SELECT raceId, driverId, stop, lap, time, duration, milliseconds, file_date FROM raw_pit_stops
QUALIFY row_number() OVER (PARTITION BY raceId, driverId, stop ORDER BY file_date DESC) = 1"""

REPLACE_RESULT_RACES_SQL = """
SELECT DISTINCT r.* FROM raw_results r
JOIN (SELECT raceId, max(file_date) AS m FROM raw_results GROUP BY raceId) x
  ON r.raceId = x.raceId AND r.file_date = x.m"""

LAP_TIMES_BY_SEASON_SQL = """
WITH y AS (SELECT raceId, year AS race_year FROM raw_races
           QUALIFY row_number() OVER (PARTITION BY raceId ORDER BY file_date DESC) = 1),
l AS (SELECT DISTINCT l.*, y.race_year FROM raw_lap_times l LEFT JOIN y USING (raceId)),
m AS (SELECT race_year, max(file_date) AS m FROM l GROUP BY race_year)
SELECT l.raceId, l.driverId, l.lap, l.position, l.time, l.milliseconds, l.file_date, l.race_year
FROM l JOIN m ON l.race_year IS NOT DISTINCT FROM m.race_year AND l.file_date = m.m"""

CONFORM_PIT_STOPS_SQL = """
SELECT raceId AS race_id, driverId AS driver_id, stop, lap, time,
       CASE WHEN regexp_full_match(trim(duration), '[0-9]+([.][0-9]+)?')
            THEN TRY_CAST(trim(duration) AS FLOAT) END AS duration,
       milliseconds, current_timestamp AS ingestion_timestamp, file_date
FROM raw_pit_stops"""


def _ingest_batch_sql(d: str) -> str:
    parts = [f"SELECT '{e.name}' AS table_name, "
             f"(SELECT count(*) FROM {e.raw_table} WHERE file_date = '{d}') AS rows_in_delivery, "
             f"(SELECT count(*) FROM (SELECT DISTINCT {', '.join(e.raw_key)} FROM {e.raw_table} "
             f"WHERE file_date <= '{d}')) AS rows_after" for e in ENTITIES]
    return " UNION ALL ".join(parts)


def _presentation_counts_sql(d: str) -> str:
    return " UNION ALL ".join([
        f"SELECT 'race_results' AS table_name, (SELECT count(*) FROM ({as_of_sql(RACE_RESULTS_SQL, d)})) AS rows_after",
        f"SELECT 'driver_standings', (SELECT count(*) FROM ({as_of_sql(DRIVER_STANDINGS_SQL, d)}))",
        f"SELECT 'constructor_standings', (SELECT count(*) FROM ({as_of_sql(CONSTRUCTOR_STANDINGS_SQL, d)}))",
    ])


def _process_batch_sql(d: str) -> str:
    processed = " UNION ALL ".join(
        f"SELECT '{e.name}' AS table_name, (SELECT count(*) FROM (SELECT DISTINCT "
        f"{', '.join(e.raw_key)} FROM {e.raw_table} WHERE file_date <= '{d}')) AS rows_after"
        for e in ENTITIES)
    return processed + " UNION ALL " + _presentation_counts_sql(d)


INGEST_BATCH_SQL = _ingest_batch_sql("2021-04-18")
PUBLISH_BATCH_SQL = _presentation_counts_sql("2021-05-09")
PROCESS_BATCH_SQL = _process_batch_sql("2021-06-06")
WITHDRAW_DELIVERY_SQL = without_sql(DRIVER_STANDINGS_SQL, "2021-04-18")

def _row_sql(alias: str) -> str:
    return "(" + ", ".join(f"{alias}.{c}" for c in RACE_RESULTS_COLUMNS if c != "created_date") + ")"


REFRESH_STALE_RACES_SQL = f"""
WITH old AS ({RACE_RESULTS_SQL.replace("SELECT raceId AS race_id,", "SELECT resultId, raceId AS race_id,")}),
new AS ({REBUILD_RACE_RESULTS_SQL.replace("SELECT res.raceId AS", "SELECT res.resultId, res.raceId AS")}),
published AS (SELECT raceId, max(file_date) AS published_on FROM raw_results GROUP BY raceId)
SELECT coalesce(old.race_id, new.race_id) AS race_id, any_value(published_on) AS published_on,
       count(*) FILTER (WHERE old.resultId = new.resultId) AS changed,
       count(*) FILTER (WHERE old.resultId IS NULL) AS added, count(*) FILTER (WHERE new.resultId IS NULL) AS removed
FROM old FULL JOIN new ON old.resultId = new.resultId
JOIN published ON published.raceId = coalesce(old.race_id, new.race_id)
WHERE {_row_sql("old")} IS DISTINCT FROM {_row_sql("new")}
GROUP BY coalesce(old.race_id, new.race_id)"""

STANDINGS_MOVERS_SQL = f"""
WITH a AS ({as_of_sql(DRIVER_STANDINGS_SQL, "2021-06-06")}),
b AS ({as_of_sql(DRIVER_STANDINGS_SQL, "2021-05-23")})
SELECT coalesce(a.race_year, b.race_year) AS race_year,
       coalesce(a.driver_name, b.driver_name) AS driver_name,
       coalesce(a.driver_nationality, b.driver_nationality) AS driver_nationality,
       coalesce(a.team, b.team) AS team,
       b.rank AS rank_before, b.total_points AS points_before,
       a.rank AS rank_after, a.total_points AS points_after
FROM a FULL JOIN b ON a.race_year IS NOT DISTINCT FROM b.race_year
  AND a.driver_name IS NOT DISTINCT FROM b.driver_name
  AND a.driver_nationality IS NOT DISTINCT FROM b.driver_nationality
  AND a.team IS NOT DISTINCT FROM b.team
WHERE a.rank IS DISTINCT FROM b.rank OR a.total_points IS DISTINCT FROM b.total_points"""
