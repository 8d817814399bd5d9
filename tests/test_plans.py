"""Physical plans: filters reach the Parquet scan, unused columns are not
read, nothing runs as a row-at-a-time Python UDF, and no join degenerates
into a cartesian product."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from paddock import jobs
from paddock.plans.batches import current_results
from paddock.plans.current import current
from paddock.plans.laps import fastest_lap_per_race
from paddock.plans.marts import race_results_as_of
from paddock.sources.deliveries import LandingTables
from paddock.sources.entities import LAP_TIMES, RESULTS


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_one_delivery_is_a_pushed_down_filter(spark, data_dir):
    df = LandingTables(spark, f"{data_dir}/sf0.001").delivery(RESULTS, "2021-03-28")
    text = plan(df)
    assert "PushedFilters: [IsNotNull(file_date), EqualTo(file_date,2021-03-28)]" in text


def test_scan_reads_only_the_columns_a_job_needs(spark, data_dir):
    laps = current(LandingTables(spark, f"{data_dir}/sf0.001"), LAP_TIMES)
    text = plan(fastest_lap_per_race(laps))
    read = text[text.index("ReadSchema: "):].split("\n")[0]
    assert "position" not in read and "time:" not in read and "milliseconds" in read


@pytest.mark.parametrize("name", ["race_results", "lap_leaders", "gap_to_leader",
                                  "team_pit_median", "teammate_head_to_head",
                                  "points_by_nationality", "late_results", "quarantine_results"])
def test_no_python_row_udfs_and_no_cartesian_joins(spark, data_dir, name):
    if name == "race_results":
        df = race_results_as_of(LandingTables(spark, f"{data_dir}/sf0.001"))
    else:
        df = getattr(jobs, name)(spark, f"{data_dir}/sf0.001")
    text = plan(df)
    for bad in ("BatchEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in text, bad


def test_processed_fact_tables_prune_partitions(spark, data_dir, scratch):
    from paddock.plans.ingest import catch_up
    from paddock.plans.warehouse import Warehouse

    wh = Warehouse(spark, scratch)
    catch_up(LandingTables(spark, f"{data_dir}/sf0.001"), LAP_TIMES, wh)
    df = spark.read.parquet(wh.processed_path("lap_times")).where(F.col("race_bucket") == 0)
    assert "PartitionFilters: [isnotnull(race_bucket" in plan(df)


def test_a_stored_table_is_asked_for_its_schema_once(spark, data_dir):
    source, context = LandingTables(spark, f"{data_dir}/sf0.001"), spark.sparkContext
    context.setJobGroup("reading-deliveries", "")
    try:
        rows = [source.delivery(RESULTS, d) for d in ("2021-03-21", "2021-03-28", "2021-04-18")]
    finally:
        context.setLocalProperty("spark.jobGroup.id", None)
    assert len(context.statusTracker().getJobIdsForGroup("reading-deliveries")) <= 1
    assert all(r.columns == [*RESULTS.raw_columns, "file_date"] for r in rows)


def test_current_results_of_some_races_include_those_that_left_or_have_no_id(spark, scratch):
    # Results made up for the test: number 2 moves to race 9, number 4 to race 1.
    rows = [(1, 1, "2021-01-03"), (2, 1, "2021-01-03"), (3, 5, "2021-01-03"), (4, 5, "2021-01-03"), (None, 1, "2021-01-03"),
            (2, 9, "2021-01-10"), (4, 1, "2021-01-10"), (None, 5, "2021-01-10"), (1, 9, "2021-01-17")]
    raw = spark.createDataFrame(rows, "resultId long, raceId long, file_date string")
    missing = [F.lit(None).cast(f.dataType).alias(f.name) for f in RESULTS.raw_schema if f.name not in raw.columns]
    raw.select("*", *missing).write.parquet(f"{scratch}/raw_results.parquet")
    source = LandingTables(spark, scratch)
    races = spark.createDataFrame([(1,)], "race_id long")
    found = {(r.result_id, r.race_id) for r in current_results(source, "2021-01-10", races).collect()}
    assert found == {(1, 1), (2, 9), (4, 1), (None, 5)}
    assert found <= {(r.result_id, r.race_id) for r in current(source, RESULTS, "2021-01-10").collect()}
