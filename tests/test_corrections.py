"""Withdrawing deliveries, refreshing stale races and the gate, on a small season made up
for the test."""

from __future__ import annotations

import pytest

from paddock import jobs
from paddock.plans import batches, corrections
from paddock.plans.marts import join_race_results
from paddock.plans.warehouse import Warehouse
from paddock.sources import storage
from paddock.sources.deliveries import DeliveryFolders, WithoutDeliveries
from paddock.sources.entities import ENTITIES
from tests.folders import delivery
from tests.test_golden import BATCHES, CIRCUITS, DRIVERS, RACES, TEAMS, _result

STAMPS = ("ingestion_timestamp", "created_date")


def _season(root: str, **changes) -> None:
    """Four deliveries; ``changes`` replaces files of the third one."""
    for date, results in BATCHES.items():
        files = dict(circuits=CIRCUITS, races=RACES, constructors=TEAMS, drivers=DRIVERS, results=results,
                     lap_files=["1,1,1,1,1:30.000,90000\n", f"2,2,{len(results)},1,1:31.000,91000\n"])
        delivery(root, date, **files | (changes if date == "2021-04-18" else {}))


def _seeded(source, root: str) -> Warehouse:
    wh = Warehouse(source.spark, root)
    jobs._seed_processed(source, wh, None)
    jobs._seed_published(source, wh, None)
    return wh


def _rows(wh: Warehouse) -> dict:
    frames = {e.name: wh.processed(e.name) for e in ENTITIES} | {
        t: batches.presentation(wh, t) for t in batches.PRESENTATION_TABLES}
    return {name: sorted((tuple(r) for r in df.drop(*STAMPS).collect()), key=repr) for name, df in frames.items()}


def _files(wh: Warehouse, table: str) -> dict:
    path = wh.presentation_path(table)
    return {p: storage.list_files(wh.spark, f"{path}/{p}") for p in storage.list_dirs(wh.spark, path)}


def test_a_withdrawn_delivery_leaves_no_trace(spark, scratch):
    # The third delivery renames a driver, who is missing from the last one, and adds a circuit.
    renamed = [d | ({"name": {"forename": "Boris", "surname": "Brook"}} if d["driverId"] == 2 else {}) for d in DRIVERS]
    _season(f"{scratch}/raw", drivers=renamed, circuits=CIRCUITS + "3,west,Westend,Westend,Ruritania,1.0,1.0,1,u3\n")
    delivery(f"{scratch}/raw", "2021-04-25", circuits=CIRCUITS, races=RACES, constructors=TEAMS,
             drivers=[d for d in DRIVERS if d["driverId"] != 2], results=BATCHES["2021-04-25"], lap_files=[""])
    source = DeliveryFolders(spark, f"{scratch}/raw")
    wh = _seeded(source, f"{scratch}/wh")
    want = _rows(_seeded(WithoutDeliveries(source, "2021-04-18"), f"{scratch}/never"))
    assert _rows(wh) != want
    before = _files(wh, "race_results")
    corrections.withdraw_delivery(source, wh, "2021-04-18")
    assert _rows(wh) == want
    after = _files(wh, "race_results")
    assert after["race_year=2020"] == before["race_year=2020"] and after != before
    for date in ("2021-04-18", "2019-01-06"):
        corrections.withdraw_delivery(source, wh, date)
    assert _files(wh, "race_results") == after


def test_races_with_changed_details_are_published_again(spark, scratch):
    # A team is renamed, and an unknown driver of an earlier race is delivered, after the races were published.
    teams = [t | ({"name": "Birch GP"} if t["constructorId"] == 2 else {}) for t in TEAMS]
    late = DRIVERS[0] | {"driverId": 99, "name": {"forename": "Eve", "surname": "Eden"}}
    _season(f"{scratch}/raw")
    delivery(f"{scratch}/raw", "2021-05-02", circuits=CIRCUITS, races=RACES, constructors=teams,
             drivers=[*DRIVERS, late], results=[_result(11, 3, 1, 1, "\\N", 1)], lap_files=[""])
    source = DeliveryFolders(spark, f"{scratch}/raw")
    wh = _seeded(source, f"{scratch}/wh")
    found = sorted(tuple(r) for r in corrections.refresh_stale_races(source, wh).collect())
    assert found == [(1, "2021-03-21", 1, 0, 0), (2, "2021-04-25", 1, 1, 0)]
    fresh = join_race_results(wh.processed("results"), *(wh.processed(e.name) for e in batches.REFERENCED))
    rows = lambda df: sorted((tuple(r) for r in df.drop("result_id", *STAMPS).collect()), key=repr)
    assert rows(batches.presentation(wh, "race_results")) == rows(fresh)
    standings = batches.presentation(wh, "driver_standings")
    assert standings.where("driver_name = 'Eve Eden'").count() == 1
    assert standings.where("team = 'Birch'").count() == 0
    assert corrections.refresh_stale_races(source, wh).count() == 0
