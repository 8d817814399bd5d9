"""Reference SQL per query, for testing the Spark jobs against DuckDB.

Each statement runs over the landing tables registered as views under their
own names (``raw_results`` ...) and states what the job of the same name
returns.  Columns documented as not fixed (load and publish times) are
given as ``current_timestamp`` and are not compared.
"""

from __future__ import annotations

from paddock import jobs
from paddock.plans import laps, pits, reconcile, strategy
from paddock.plans.ingest import processed_table_sql
from paddock.plans.marts import (
    CONSTRUCTOR_STANDINGS_SQL,
    DRIVER_STANDINGS_SQL,
    POINTS_ONLY_SQL,
    RACE_RESULTS_SQL,
    REBUILD_RACE_RESULTS_SQL,
)
from paddock.sources.entities import ENTITIES, RESULTS

# Columns whose values are load or publish times.
UNFIXED_COLUMNS = {"ingestion_timestamp", "created_date"}

ORACLES: dict[str, str] = {
    **{f"ingest_{e.name}": processed_table_sql(e) for e in ENTITIES},
    "ingest_batch": jobs.INGEST_BATCH_SQL,
    "race_results": RACE_RESULTS_SQL,
    "driver_standings": DRIVER_STANDINGS_SQL,
    "constructor_standings": CONSTRUCTOR_STANDINGS_SQL,
    "publish_batch": jobs.PUBLISH_BATCH_SQL,
    "process_batch": jobs.PROCESS_BATCH_SQL,
    "backfill_batches": jobs.BACKFILL_BATCHES_SQL,
    "resume_backfill": DRIVER_STANDINGS_SQL,
    "available_batches": jobs.AVAILABLE_BATCHES_SQL,
    "rebuild_race_results": REBUILD_RACE_RESULTS_SQL,
    "replay_old_delivery": processed_table_sql(RESULTS),
    "results_laps_check": laps.RESULTS_LAPS_CHECK_SQL,
    "refresh_stale_races": jobs.REFRESH_STALE_RACES_SQL,
    "withdraw_delivery": jobs.WITHDRAW_DELIVERY_SQL,
    "season_standings_ranked_by_points_only": POINTS_ONLY_SQL,
    "upsert_by_key": jobs.UPSERT_PIT_STOPS_SQL,
    "replace_groups": jobs.REPLACE_RESULT_RACES_SQL,
    "write_partition_overwrite": jobs.LAP_TIMES_BY_SEASON_SQL,
    "conform_to_table": jobs.CONFORM_PIT_STOPS_SQL,
    "full_reload_drivers": jobs.FULL_RELOAD_DRIVERS_SQL,
    "results_as_of": jobs.RESULTS_AS_OF_SQL,
    "slow_laps": laps.SLOW_LAPS_SQL,
    "first_lap_gains": laps.FIRST_LAP_GAINS_SQL,
    "standings_movers": jobs.STANDINGS_MOVERS_SQL,
    "lap_leaders": laps.LAP_LEADERS_SQL,
    "laps_led": laps.LAPS_LED_SQL,
    "fastest_lap_per_race": laps.FASTEST_LAP_PER_RACE_SQL,
    "driver_race_pace": laps.DRIVER_RACE_PACE_SQL,
    "gap_to_leader": laps.GAP_TO_LEADER_SQL,
    "overtakes": laps.OVERTAKES_SQL,
    "circuit_lap_records": laps.CIRCUIT_LAP_RECORDS_SQL,
    "close_duels": laps.CLOSE_DUELS_SQL,
    "reconcile_results": reconcile.RECONCILE_RESULTS_SQL,
    "pit_undercuts": strategy.PIT_UNDERCUTS_SQL,
    "stint_pace": strategy.STINT_PACE_SQL,
    "pit_stop_summary": pits.PIT_STOP_SUMMARY_SQL,
    "fastest_pit_stops": pits.FASTEST_PIT_STOPS_SQL,
    "team_pit_median": pits.TEAM_PIT_MEDIAN_SQL,
    "driver_championship": f"SELECT * FROM ({DRIVER_STANDINGS_SQL}) WHERE rank = 1",
}
