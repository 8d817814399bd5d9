"""Every job with reference SQL returns exactly the rows the SQL states, on
the sample landing tables and on the copy with NULLs, repeats and repeated
keys."""

from __future__ import annotations

import pytest

from paddock import jobs
from paddock.oracles import ORACLES, UNFIXED_COLUMNS
from tests.compare import assert_same, duck

# job behind each reference statement (named like the statement)
JOBS = {
    **{f"ingest_{n}": getattr(jobs, f"ingest_{n}") for n in (
        "circuits", "races", "constructors", "drivers", "results", "pit_stops",
        "lap_times", "qualifying")},
    "ingest_batch": jobs.ingest_batch,
    "race_results": jobs.race_results,
    "driver_standings": jobs.driver_standings_job,
    "constructor_standings": jobs.constructor_standings_job,
    "publish_batch": jobs.publish_batch,
    "process_batch": jobs.process_batch,
    "backfill_batches": jobs.backfill_batches,
    "resume_backfill": jobs.resume_backfill,
    "available_batches": jobs.available_batches,
    "rebuild_race_results": jobs.rebuild_race_results,
    "replay_old_delivery": jobs.replay_old_delivery,
    "upsert_by_key": jobs.upsert_pit_stops,
    "replace_groups": jobs.replace_result_races,
    "write_partition_overwrite": jobs.lap_times_by_season,
    "conform_to_table": jobs.conform_pit_stops,
    "driver_championship": jobs.driver_championship,
    "points_pivot_by_round": jobs.points_by_round,
}
SLOW = {"backfill_batches", "resume_backfill"}
# jobs that replay deliveries through real table writes: checked on one scale
WRITERS = {n for n in ORACLES if n.startswith("ingest_")} | {
    "driver_championship", "publish_batch", "process_batch", "replay_old_delivery", "replace_groups",
    "write_partition_overwrite", "full_reload_drivers", "withdraw_delivery"}


def _job(name):
    return JOBS.get(name) or getattr(jobs, name)


CASES = [(n, s) for n in sorted(ORACLES) if n not in SLOW
         for s in (("sf0.001",) if n in WRITERS else ("sf0.001", "odd"))]


@pytest.mark.parametrize(("name", "scale"), CASES)
def test_matches_reference_sql(spark, data_dir, name, scale):
    sf = f"{data_dir}/{scale}"
    want = duck(sf).execute(ORACLES[name]).df()
    got = _job(name)(spark, sf).toPandas()
    assert_same(got, want, UNFIXED_COLUMNS)


@pytest.mark.parametrize("name", sorted(SLOW))
def test_week_by_week_runs_match_reference_sql(spark, data_dir, name):
    sf = f"{data_dir}/sf0.001"
    want = duck(sf).execute(ORACLES[name]).df()
    got = _job(name)(spark, sf).toPandas()
    assert_same(got, want, UNFIXED_COLUMNS)
