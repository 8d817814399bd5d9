"""Merging files, taking up new fields and reconciling totals, on small rows made up for the test."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from paddock.operators.tables import compact_table, data_files, read_table, write_full_overwrite
from paddock.plans.ingest import load_with_new_fields, with_new_fields
from paddock.plans.maintenance import compact_tables
from paddock.plans.reconcile import ReconciliationError, reconcile_results
from paddock.plans.warehouse import Warehouse
from paddock.sources.deliveries import DeliveryFolders
from paddock.sources.entities import RESULTS
from tests.test_corrections import _rows, _season, _seeded


def _files(spark, path: str, partition_col: str | None = None) -> dict:
    return {r.path: (r.partition, r.bytes) for r in data_files(spark, path, partition_col).collect()}


@pytest.mark.parametrize("partition_col", ["part", None])
def test_files_are_merged_and_rows_kept(spark, scratch, partition_col):
    path = f"{scratch}/table"
    rows = spark.range(6000).select("id", F.when(F.col("id") % 3 > 0, F.col("id") % 3).alias("part"),
                                    F.sha2(F.col("id").cast("string"), 256).alias("text"))
    writer = rows.repartition(24).write
    (writer.partitionBy(partition_col) if partition_col else writer).parquet(path)
    if partition_col:
        rows.limit(1).select(F.lit(-1).cast("long").alias("id"), F.lit(9).alias("part"), "text").coalesce(1).write.mode(
            "append").partitionBy("part").parquet(path)
    want = sorted(map(str, read_table(spark, path).collect()))
    before = _files(spark, path, partition_col)
    small = 18_000     # a partition holds about four times as much
    compact_table(spark, path, partition_col, small)
    after = _files(spark, path, partition_col)
    assert sorted(map(str, read_table(spark, path).collect())) == want
    assert 1 < len(after) < len(before)
    for value in {v for v, _ in after.values()}:
        assert sum(v == value and size < small for v, size in after.values()) <= 1
    if partition_col:
        assert {p for p, (v, _) in after.items() if v == 9} == {p for p, (v, _) in before.items() if v == 9}
    compact_table(spark, path, partition_col, small)
    assert _files(spark, path, partition_col) == after


def test_all_tables_are_compacted_and_reconciled(spark, scratch):
    _season(f"{scratch}/raw")
    source = DeliveryFolders(spark, f"{scratch}/raw")
    wh = _seeded(source, f"{scratch}/wh")
    path = wh.processed_path("drivers")
    write_full_overwrite(read_table(spark, path), path)
    read_table(spark, path).limit(0).repartition(1).write.mode("append").parquet(path)   # an empty file
    want = _rows(wh)
    found = {r.table_name: r for r in compact_tables(wh).collect()}
    assert {name: r.row_count for name, r in found.items()} == {name: len(rows) for name, rows in want.items()}
    assert found["drivers"].files_before > found["drivers"].files_after == 1
    assert _rows(wh) == want

    accounts = reconcile_results(source, wh).collect()
    assert all(r.received == r.repeated + r.replaced + r.left_out + r.published for r in accounts)
    assert sum(r.published for r in accounts) == len(want["race_results"])
    path = wh.presentation_path("constructor_standings")
    write_full_overwrite(read_table(spark, path).withColumn("total_points", F.col("total_points") + 1), path, "race_year")
    with pytest.raises(ReconciliationError, match="constructor_standings"):
        reconcile_results(source, wh)


def test_a_new_field_becomes_a_column_and_stays(spark, scratch):
    wh = Warehouse(spark, scratch)

    def load(day: str, *results: tuple, **fields) -> None:
        raw = spark.createDataFrame([(i, race) for i, race in results], "resultId long, raceId long")
        missing = [F.lit(None).cast(f.dataType).alias(f.name) for f in RESULTS.raw_schema if f.name not in raw.columns]
        load_with_new_fields(raw.select("*", *missing, F.lit(day).alias("file_date"),
                                        *(F.lit(v).alias(k) for k, v in fields.items())), RESULTS, wh)

    def values() -> dict:
        return {r.result_id: r.sprint_points for r in with_new_fields(RESULTS, wh).collect()}

    load("2021-01-03", (1, 1), (2, 1), (3, 5000))
    old = {p for p, (v, _) in _files(spark, wh.processed_path("results"), "race_bucket").items() if v == 5}
    load("2021-01-10", (2, 1), (4, 1), sprintPoints=2.5)
    assert values() == {1: None, 2: 2.5, 3: None, 4: 2.5}
    assert old < set(_files(spark, wh.processed_path("results")))
    load("2021-01-03", (1, 1), (2, 1), (3, 5000))
    assert values() == {1: None, 2: 2.5, 3: None, 4: 2.5}
    load("2021-01-17", (4, 1))
    assert values() == {1: None, 2: 2.5, 3: None, 4: None}
