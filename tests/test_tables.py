"""Upsert, group replace, partition overwrite and conform on Parquet."""

from __future__ import annotations

import os
import threading

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from paddock.operators import tables
from paddock.operators.tables import (
    MissingColumnError,
    UpsertKeyError,
    conform_to_table,
    key_summary,
    read_table,
    replace_groups,
    upsert_by_key,
    write_partition_overwrite,
)
from paddock.operators.versions import latest_versions
from paddock.session import side_by_side

SCHEMA = "race_id bigint, driver_id bigint, stop int, ms int, file_date string, part int"
KEYS = ["race_id", "driver_id", "stop"]


def _rows(spark, path):
    return sorted(tuple(r) for r in read_table(spark, path)
                  .select("race_id", "driver_id", "stop", "ms", "file_date", "part").collect())


def test_upsert_updates_one_stop_and_keeps_the_other(spark, scratch):
    path = f"{scratch}/t"
    first = spark.createDataFrame([(1, 7, 1, 2100, "2021-03-21", 0),
                                   (1, 7, 2, 2500, "2021-03-21", 0)], SCHEMA)
    upsert_by_key(first, path, KEYS, "part", partition_follows_key=True)
    resent = spark.createDataFrame([(1, 7, 2, 2400, "2021-03-28", 0)], SCHEMA)
    upsert_by_key(resent, path, KEYS, "part", partition_follows_key=True)
    assert _rows(spark, path) == [(1, 7, 1, 2100, "2021-03-21", 0),
                                  (1, 7, 2, 2400, "2021-03-28", 0)]


def test_replaying_an_old_delivery_keeps_the_correction(spark, scratch):
    path = f"{scratch}/t"
    old = spark.createDataFrame([(1, 7, 1, 2100, "2021-03-21", 0)], SCHEMA)
    upsert_by_key(old, path, KEYS, "part")
    upsert_by_key(spark.createDataFrame([(1, 7, 1, 1900, "2021-03-28", 0)], SCHEMA), path, KEYS, "part")
    upsert_by_key(old, path, KEYS, "part")
    assert _rows(spark, path) == [(1, 7, 1, 1900, "2021-03-28", 0)]


@pytest.mark.parametrize("bad", [
    [(None, 7, 1, 1, "2021-03-28", 0)],
    [(1, 7, 1, 1, "2021-03-28", 0), (1, 7, 1, 2, "2021-03-28", 0)],
])
def test_null_or_conflicting_key_fails_and_leaves_the_table(spark, scratch, bad):
    path = f"{scratch}/t"
    upsert_by_key(spark.createDataFrame([(1, 7, 1, 5, "2021-03-21", 0)], SCHEMA), path, KEYS, "part")
    with pytest.raises(UpsertKeyError):
        upsert_by_key(spark.createDataFrame(bad, SCHEMA), path, KEYS, "part")
    assert _rows(spark, path) == [(1, 7, 1, 5, "2021-03-21", 0)]


def test_exact_repeats_in_the_source_count_once(spark, scratch):
    path = f"{scratch}/t"
    row = (1, 7, 1, 5, "2021-03-21", 0)
    upsert_by_key(spark.createDataFrame([row, row], SCHEMA), path, KEYS, "part")
    assert _rows(spark, path) == [row]


def test_a_row_moving_partition_leaves_no_copy_and_no_empty_partition(spark, scratch):
    path = f"{scratch}/t"
    upsert_by_key(spark.createDataFrame([(1, 7, 1, 5, "2021-03-21", 0),
                                         (2, 7, 1, 6, "2021-03-21", 1)], SCHEMA),
                  path, ["race_id"], "part")
    upsert_by_key(spark.createDataFrame([(1, 7, 1, 9, "2021-03-28", 2)], SCHEMA),
                  path, ["race_id"], "part")
    assert _rows(spark, path) == [(1, 7, 1, 9, "2021-03-28", 2), (2, 7, 1, 6, "2021-03-21", 1)]
    assert not os.path.exists(f"{path}/part=0")


def test_a_new_session_keeps_existing_rows(spark, scratch):
    path = f"{scratch}/t"
    upsert_by_key(spark.createDataFrame([(1, 7, 1, 5, "2021-03-21", 0)], SCHEMA), path, KEYS, "part")
    other = spark.newSession()
    upsert_by_key(other.createDataFrame([(2, 7, 1, 6, "2021-03-28", 0)], SCHEMA), path, KEYS, "part")
    assert len(_rows(spark, path)) == 2


def test_partition_overwrite_keeps_other_partitions_files(spark, scratch):
    path = f"{scratch}/t"
    rows = [(i, 1, 1, i, "2021-03-21", i) for i in range(3)]
    write_partition_overwrite(spark.createDataFrame(rows, SCHEMA), path, "part")
    before = {p: sorted(os.listdir(f"{path}/part={p}")) for p in range(3)}
    write_partition_overwrite(spark.createDataFrame([(9, 1, 1, 9, "2021-03-28", 1)], SCHEMA),
                              path, "part")
    after = {p: sorted(os.listdir(f"{path}/part={p}")) for p in range(3)}
    assert before[0] == after[0] and before[2] == after[2] and before[1] != after[1]
    assert _rows(spark, path) == [(0, 1, 1, 0, "2021-03-21", 0), (2, 1, 1, 2, "2021-03-21", 2),
                                  (9, 1, 1, 9, "2021-03-28", 1)]


def test_replace_groups_removes_stale_rows_and_empty_groups(spark, scratch):
    path = f"{scratch}/t"
    start = spark.createDataFrame([(1, 1, 1, 1, "a", 0), (1, 2, 1, 1, "a", 0),
                                   (2, 1, 1, 1, "a", 0)], SCHEMA)
    replace_groups(start, path, ["race_id"], "part")
    shrunk = spark.createDataFrame([(1, 2, 1, 7, "b", 0)], SCHEMA)
    groups = spark.createDataFrame([(1,), (2,)], "race_id bigint")
    replace_groups(shrunk, path, ["race_id"], "part", groups=groups)
    assert _rows(spark, path) == [(1, 2, 1, 7, "b", 0)]


def test_conform_reorders_casts_drops_and_rejects_missing(spark):
    target = StructType.fromDDL("race_id bigint, duration float, file_date string")
    df = spark.createDataFrame([("2021-03-21", "21.5", 3, "x")],
                               "file_date string, duration string, race_id int, extra string")
    out = conform_to_table(df, target, partition_col="file_date")
    assert out.columns == ["race_id", "duration", "file_date"]
    assert [tuple(r) for r in out.collect()] == [(3, 21.5, "2021-03-21")]
    bad = spark.createDataFrame([("1:02.5",)], "duration string").withColumn("race_id", F.lit(1))
    assert conform_to_table(bad.withColumn("file_date", F.lit("d")), target).first()[1] is None
    with pytest.raises(MissingColumnError, match="input lacks"):
        conform_to_table(df.drop("race_id"), target)


def test_upsert_keeps_the_rows_of_the_null_partition(spark, scratch):
    path = f"{scratch}/t"
    upsert_by_key(spark.createDataFrame([(1, 7, 1, 5, "2021-03-21", None)], SCHEMA), path, KEYS, "part")
    upsert_by_key(spark.createDataFrame([(2, 7, 1, 6, "2021-03-28", None)], SCHEMA), path, KEYS, "part")
    assert [r[:4] for r in _rows(spark, path)] == [(1, 7, 1, 5), (2, 7, 1, 6)]


def test_group_replace_keeps_other_groups_of_the_null_partition(spark, scratch):
    path = f"{scratch}/t"
    first = spark.createDataFrame([(1, 7, 1, 5, "2021-03-21", None), (2, 7, 1, 5, "2021-03-21", None)], SCHEMA)
    replace_groups(first, path, ["race_id"], "part")
    replace_groups(spark.createDataFrame([(2, 7, 1, 9, "2021-03-28", None)], SCHEMA), path, ["race_id"], "part")
    assert [r[:4] for r in _rows(spark, path)] == [(1, 7, 1, 5), (2, 7, 1, 9)]


def test_a_row_that_moves_out_of_the_null_partition_leaves_it(spark, scratch):
    path = f"{scratch}/t"
    upsert_by_key(spark.createDataFrame([(1, 7, 1, 5, "2021-03-21", None)], SCHEMA), path, KEYS, "part")
    upsert_by_key(spark.createDataFrame([(1, 7, 1, 6, "2021-03-28", 3)], SCHEMA), path, KEYS, "part")
    assert _rows(spark, path) == [(1, 7, 1, 6, "2021-03-28", 3)]


def test_rows_that_differ_in_which_field_is_null_conflict(spark, scratch):
    schema = "id bigint, a int, b int, name struct<first:string,last:string>, file_date string"
    for rows in ([(1, None, 5, None, "d"), (1, 5, None, None, "d")],
                 [(1, 1, 1, (None, "x"), "d"), (1, 1, 1, ("x", None), "d")]):
        with pytest.raises(UpsertKeyError):
            upsert_by_key(spark.createDataFrame(rows, schema), f"{scratch}/t", ["id"])


@pytest.mark.parametrize("part", ["part", None])
def test_the_next_write_finishes_one_that_stopped_while_replacing(spark, scratch, monkeypatch, part):
    path = f"{scratch}/t"
    upsert_by_key(spark.createDataFrame(
        [(r, 7, 1, 5, "2021-03-21", r) for r in (1, 2, 3)], SCHEMA), path, KEYS, part)
    write = tables._write

    def stopping(df, target, partition_col, mode, dynamic=False):
        if target != path:
            return write(df, target, partition_col, mode, dynamic)
        # Partition 1 is replaced and partition 2 gone when the run stops.
        write(df.where("part = 1"), path, partition_col, mode, dynamic)
        if partition_col:
            tables.clear_partitions(spark, path, df.schema, partition_col, [2])
        raise RuntimeError("stopped")

    monkeypatch.setattr(tables, "_write", stopping)
    with pytest.raises(RuntimeError, match="stopped"):
        upsert_by_key(spark.createDataFrame(
            [(1, 7, 1, 6, "2021-03-28", 1), (2, 8, 1, 6, "2021-03-28", 2)], SCHEMA), path, KEYS, part)
    monkeypatch.undo()
    assert len(_rows(spark, path)) < 4
    upsert_by_key(spark.createDataFrame([(3, 8, 1, 7, "2021-04-04", 3)], SCHEMA), path, KEYS, part)
    assert _rows(spark, path) == [
        (1, 7, 1, 6, "2021-03-28", 1), (2, 7, 1, 5, "2021-03-21", 2), (2, 8, 1, 6, "2021-03-28", 2),
        (3, 7, 1, 5, "2021-03-21", 3), (3, 8, 1, 7, "2021-04-04", 3)]


def test_an_incremental_write_leaves_few_files_per_partition(spark, scratch):
    path = f"{scratch}/t"
    rows = spark.range(400).selectExpr(
        "id race_id", "7L driver_id", "1 stop", "5 ms", "'2021-03-21' file_date", "int(id % 3) part")
    upsert_by_key(rows, path, KEYS, "part")
    upsert_by_key(rows.withColumn("file_date", F.lit("2021-03-28")).repartition(8), path, KEYS, "part")
    files = read_table(spark, path).select("part", F.input_file_name().alias("file")).distinct()
    assert all(r["count"] <= 2 for r in files.groupBy("part").count().collect())


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_rows_with_few_versions_are_neither_sorted_nor_added_up_before_their_shuffle(spark):
    rows = spark.createDataFrame([(1, 1, "a", "2021-01-01"), (1, 1, "b", "2021-01-08"), (1, 2, "c", "2021-01-01"),
                                  (1, 2, "c", "2021-01-01"), (None, 3, "d", "2021-01-01")],
                                 "race long, lap int, time string, file_date string")
    newest = latest_versions(rows, ["race", "lap"], few_versions=True)
    assert sorted(r.time for r in newest.collect()) == ["b", "c", "d"]
    assert "WindowGroupLimit" not in _plan(newest)
    summary = _plan(key_summary(rows, ["race", "lap"]))
    assert summary.count("Exchange hashpartitioning") == summary.count("Exchange hashpartitioning(race") == 1


def test_an_upsert_keeps_rows_whose_first_key_it_does_not_name(spark, scratch):
    schema, path = "race long, lap int, time string, file_date string, part long", f"{scratch}/laps"
    old = [(race, lap, f"{race}-{lap}", "2021-01-08", race // 4) for race in range(8) for lap in range(3)]
    keys = ["race", "lap"]
    upsert_by_key(spark.createDataFrame(old, schema), path, keys, "part", partition_follows_key=True)
    new = [(1, 0, "late", "2021-01-01", 0), (1, 1, "new", "2021-01-15", 0), (9, 0, "first", "2021-01-15", 2)]
    upsert_by_key(spark.createDataFrame(new, schema), path, keys, "part", partition_follows_key=True)
    want = {(r[0], r[1]): r[2] for r in old} | {(1, 1): "new", (9, 0): "first"}
    assert sorted((r.race, r.lap, r.time) for r in read_table(spark, path).collect()) == sorted((*k, v) for k, v in want.items())


def test_a_first_load_shuffles_its_rows_once_and_still_rejects_faulty_keys(spark, scratch, monkeypatch):
    good = [(1, 7, 1, 5, "2021-03-21", 0), (1, 7, 1, 5, "2021-03-21", 0), (1, 7, 1, 6, "2021-03-28", 0)]
    for follows in (True, False):
        for fault in ((1, 7, 1, 8, "2021-03-21", 0), (1, None, 1, 5, "2021-03-21", 0)):
            with pytest.raises(UpsertKeyError, match="1 (row|conflicting)"):
                upsert_by_key(spark.createDataFrame([*good, fault], SCHEMA), f"{scratch}/bad", KEYS, "part",
                              partition_follows_key=follows)
            assert os.listdir(scratch) == (["good-True"] if not follows else [])
        with monkeypatch.context() as m:
            m.setattr(tables, "key_summary", None)   # no scan of its own for the keys
            upsert_by_key(spark.createDataFrame(good, SCHEMA), f"{scratch}/good-{follows}", KEYS, "part",
                          partition_follows_key=follows)
        assert _rows(spark, f"{scratch}/good-{follows}") == [good[2]]


def test_later_loads_find_faulty_keys_while_merging_and_leave_a_file_per_partition(spark, scratch, monkeypatch):
    path = f"{scratch}/t"
    old = [(race, 7, 1, 5, "2021-03-21", race // 2) for race in range(6)]
    upsert_by_key(spark.createDataFrame(old, SCHEMA), path, KEYS, "part", partition_follows_key=True)
    # The stored row of race 1 differs from the source's, which is no conflict: it was loaded before.
    new = [(1, 7, 1, 6, "2021-03-21", 0), (1, 7, 1, 6, "2021-03-21", 0), (2, 8, 1, 4, "2021-03-28", 1)]
    for fault in ((2, 8, 1, 9, "2021-03-28", 1), (2, None, 1, 9, "2021-03-28", 1)):
        with pytest.raises(UpsertKeyError, match="1 (row|conflicting)"):
            upsert_by_key(spark.createDataFrame([*new, fault], SCHEMA), path, KEYS, "part", partition_follows_key=True)
        assert _rows(spark, path) == old and os.listdir(scratch) == ["t"]
    with monkeypatch.context() as m:
        m.setattr(tables, "key_summary", None)   # no scan of its own for the keys
        upsert_by_key(spark.createDataFrame(new, SCHEMA).repartition(3), path, KEYS, "part", partition_follows_key=True)
    assert _rows(spark, path) == sorted([old[0], new[0], *old[2:], new[2]])
    files = read_table(spark, path).select("part", F.input_file_name().alias("file")).distinct()
    assert [r["count"] for r in files.groupBy("part").count().collect()] == [1, 1, 1]


def test_independent_steps_run_at_the_same_time():
    meet = threading.Barrier(3, timeout=20)
    assert sorted(side_by_side([meet.wait] * 3)) == [0, 1, 2]
    with pytest.raises(ZeroDivisionError):
        side_by_side([lambda: 1 / 0, lambda: 1])
