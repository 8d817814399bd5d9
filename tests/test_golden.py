"""A four-delivery season, week by week: standings after each delivery.

All names, ids and results here are made up for the test.
"""

from __future__ import annotations

import pytest

from paddock.plans import batches
from paddock.plans.warehouse import Warehouse
from paddock.sources.deliveries import DeliveryFolders, MissingEntityError
from tests.folders import delivery

CIRCUITS = ("circuitId,circuitRef,name,location,country,lat,lng,alt,url\n"
            "1,north,Northport Ring,Northport,Ruritania,1.0,2.0,10,u1\n"
            "2,south,\"Southbay, Park\",Southbay,Ruritania,3.0,4.0,\\N,u2\n")
RACES = ("raceId,year,round,circuitId,name,date,time,url\n"
         "1,2020,1,1,Opening,2020-05-01,\\N,r1\n"
         "2,2021,1,1,Second,2021-03-27,14:00:00,r2\n"
         "3,2021,2,2,Third,2021-04-17,14:00:00,r3\n")
TEAMS = [{"constructorId": 1, "constructorRef": "amber", "name": "Amber", "nationality": "x", "url": "c1"},
         {"constructorId": 2, "constructorRef": "birch", "name": "Birch", "nationality": "x", "url": "c2"},
         {"constructorId": 3, "constructorRef": "cedar", "name": "Cedar", "nationality": "x", "url": "c3"}]
DRIVERS = [{"driverId": i, "driverRef": ref, "number": None, "code": "\\N",
            "name": {"forename": f, "surname": s}, "dob": "1990-01-01", "nationality": "n", "url": "d"}
           for i, ref, f, s in [(1, "ada", "Ada", "Arden"), (2, "bo", "Bo", "Brook"),
                                (3, "cy", "Cy", "Clay"), (4, "di", "Di", "Dale")]]


def _result(rid, race, drv, team, pos, pts):
    return {"resultId": rid, "raceId": race, "driverId": drv, "constructorId": team,
            "number": drv, "grid": drv, "position": pos, "positionText": pos if pos != "\\N" else "R",
            "positionOrder": rid, "points": pts, "laps": 50, "time": "\\N", "milliseconds": None,
            "fastestLap": 44, "rank": 1, "fastestLapTime": "1:30.000", "fastestLapSpeed": "\\N",
            "statusId": 1}


BATCHES = {
    "2021-03-21": [_result(1, 1, 1, 1, "1", 10), _result(2, 1, 2, 2, "2", 4.5),
                   _result(3, 1, 3, 3, "3", 4.5), _result(4, 1, 4, 1, "\\N", 0)],
    "2021-03-28": [_result(5, 2, 1, 1, "1", 25), _result(6, 2, 2, 2, "2", 18),
                   _result(7, 2, 3, 3, "3", 15), _result(8, 2, 99, 3, "4", 12)],
    "2021-04-18": [_result(9, 3, 3, 1, "1", 26), _result(10, 3, 2, 2, "2", 7),
                   _result(11, 3, 1, 1, "\\N", 0)],
    "2021-04-25": [_result(6, 2, 2, 2, "2", 20)],
}

EXPECTED = {
    "2021-03-21": (4, {(2020, "Ada Arden", "Amber"): (10, 1, 1), (2020, "Bo Brook", "Birch"): (4.5, 0, 2),
                       (2020, "Cy Clay", "Cedar"): (4.5, 0, 2), (2020, "Di Dale", "Amber"): (0, 0, 4)},
                   {(2020, "Amber"): (10, 1, 1), (2020, "Birch"): (4.5, 0, 2), (2020, "Cedar"): (4.5, 0, 2)}),
    "2021-03-28": (7, {(2021, "Ada Arden", "Amber"): (25, 1, 1), (2021, "Bo Brook", "Birch"): (18, 0, 2),
                       (2021, "Cy Clay", "Cedar"): (15, 0, 3)},
                   {(2021, "Amber"): (25, 1, 1), (2021, "Birch"): (18, 0, 2), (2021, "Cedar"): (15, 0, 3)}),
    "2021-04-18": (10, {(2021, "Cy Clay", "Amber"): (26, 1, 1), (2021, "Ada Arden", "Amber"): (25, 1, 2),
                        (2021, "Bo Brook", "Birch"): (25, 0, 3), (2021, "Cy Clay", "Cedar"): (15, 0, 4)},
                   {(2021, "Amber"): (51, 2, 1), (2021, "Birch"): (25, 0, 2), (2021, "Cedar"): (15, 0, 3)}),
    "2021-04-25": (10, {(2021, "Bo Brook", "Birch"): (27, 0, 1), (2021, "Cy Clay", "Amber"): (26, 1, 2),
                        (2021, "Ada Arden", "Amber"): (25, 1, 3), (2021, "Cy Clay", "Cedar"): (15, 0, 4)},
                   {(2021, "Amber"): (51, 2, 1), (2021, "Birch"): (27, 0, 2), (2021, "Cedar"): (15, 0, 3)}),
}


def _write_all(root):
    for d, results in BATCHES.items():
        delivery(root, d, circuits=CIRCUITS, races=RACES, constructors=TEAMS, drivers=DRIVERS,
                 results=results, lap_files=["1,1,1,1,1:30.000,90000\n"])


def _season(rows, year):
    return {k: v for k, v in rows.items() if k[0] == year}


def test_standings_after_every_delivery(spark, scratch):
    root = f"{scratch}/raw"
    _write_all(root)
    folders = DeliveryFolders(spark, root)
    wh = Warehouse(spark, f"{scratch}/wh")
    for d, (rr_rows, drivers, teams) in EXPECTED.items():
        batches.process_batch(folders, wh, d)
        assert batches.presentation(wh, "race_results").count() == rr_rows
        ds = {(r.race_year, r.driver_name, r.team): (r.total_points, r.wins, r.rank)
              for r in batches.presentation(wh, "driver_standings").collect()}
        cs = {(r.race_year, r.team): (r.total_points, r.wins, r.rank)
              for r in batches.presentation(wh, "constructor_standings").collect()}
        year = next(iter(drivers))[0]
        assert _season(ds, year) == drivers
        assert {k: v for k, v in cs.items() if k[0] == year} == teams
        assert _season(ds, 2020) == EXPECTED["2021-03-21"][1]
    # replaying the last delivery changes nothing
    before = sorted(map(tuple, batches.presentation(wh, "driver_standings").collect()))
    batches.process_batch(folders, wh, "2021-04-25", resume=False)
    assert sorted(map(tuple, batches.presentation(wh, "driver_standings").collect())) == before


def test_backfill_skips_empty_weeks_and_resumes(spark, scratch):
    root = f"{scratch}/raw"
    _write_all(root)
    folders = DeliveryFolders(spark, root)
    assert batches.weekly_schedule(spark, folders, "2021-03-21", "2021-04-25") == list(BATCHES)
    wh = Warehouse(spark, f"{scratch}/wh")
    batches.backfill(folders, wh, "2021-03-21", "2021-04-25", stop_before_publish_of=3)
    assert ("2021-04-18", "ingest") in batches.completed_steps(wh)
    assert ("2021-04-18", "publish") not in batches.completed_steps(wh)
    out = batches.backfill(folders, wh, "2021-03-21", "2021-04-25")
    assert [tuple(r) for r in out.collect()] == [(d, i + 1) for i, d in enumerate(BATCHES)]
    ds = {(r.race_year, r.driver_name, r.team): (r.total_points, r.wins, r.rank)
          for r in batches.presentation(wh, "driver_standings").collect()}
    assert _season(ds, 2021) == EXPECTED["2021-04-25"][1]


def test_a_delivery_missing_a_file_fails_before_any_write(spark, scratch):
    root = f"{scratch}/raw"
    delivery(root, "2021-03-21", circuits=CIRCUITS, races=RACES, constructors=TEAMS,
             drivers=DRIVERS, results=BATCHES["2021-03-21"], skip=("pit_stops",))
    wh = Warehouse(spark, f"{scratch}/wh")
    with pytest.raises(MissingEntityError, match="pit_stops"):
        batches.process_batch(DeliveryFolders(spark, root), wh, "2021-03-21")
    assert not wh.has_processed("circuits")


def test_published_layers_answer_sql(spark, scratch):
    from paddock.operators.catalog import register_warehouse

    root = f"{scratch}/raw"
    _write_all(root)
    wh = Warehouse(spark, f"{scratch}/wh")
    batches.process_batch(DeliveryFolders(spark, root), wh, "2021-03-21")
    names = register_warehouse(spark, wh, "golden_processed", "golden_presentation")
    assert "golden_presentation.driver_standings" in names
    top = spark.sql("SELECT driver_name FROM golden_presentation.driver_standings "
                    "WHERE race_year = 2020 AND rank = 1").collect()
    assert [r[0] for r in top] == ["Ada Arden"]
    assert spark.sql("SELECT count(*) FROM golden_processed.results").first()[0] == 4


@pytest.mark.parametrize("old_race, new_race", [(2, 3), (1, 2)])
def test_a_result_that_moves_to_another_race_counts_once(spark, scratch, old_race, new_race):
    root = f"{scratch}/raw"
    stays = _result(1, old_race, 2, 2, "2", 18)
    for date, results in {"2021-03-21": [stays, _result(2, old_race, 1, 1, "1", 25)],
                          "2021-03-28": [_result(2, new_race, 1, 1, "1", 25)]}.items():
        delivery(root, date, circuits=CIRCUITS, races=RACES, constructors=TEAMS, drivers=DRIVERS,
                 results=results, lap_files=["1,1,1,1,1:30.000,90000\n"])
    wh = Warehouse(spark, f"{scratch}/wh")
    batches.backfill(DeliveryFolders(spark, root), wh, "2021-03-21", "2021-03-28")
    rows = batches.presentation(wh, "driver_standings").where("driver_name = 'Ada Arden'").collect()
    assert [(r.race_year, r.total_points, r.wins) for r in rows] == [(2021, 25, 1)]
    assert batches.presentation(wh, "race_results").count() == 2
