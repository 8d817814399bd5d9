"""Reading delivered files: lenient types, positional CSV, nested and
multi-line JSON, split files, and the raw SQL layer.

Every row below is made up for the test.
"""

from __future__ import annotations

from pyspark.sql import functions as F

from paddock.operators.catalog import raw_layer_counts, register_raw_layer
from paddock.plans.ingest import processed_rows
from paddock.sources.deliveries import DeliveryFolders
from paddock.sources.entities import CIRCUITS, DRIVERS, LAP_TIMES, PIT_STOPS, RACES, RESULTS
from tests.folders import delivery, json_array, json_lines, write_text

D = "2021-03-21"


def test_csv_binds_by_position_keeps_quoted_commas_and_nulls_bad_ints(spark, scratch):
    write_text(f"{scratch}/{D}/circuits.csv",
               "circuitId,circuitRef,name,location,country,lat,lng,alt,url\n"
               "1,a,\"Ring, North\",Sāo Zoë,R,1.5,2.5,\\N,u\n")
    row = processed_rows(DeliveryFolders(spark, scratch).delivery(CIRCUITS, D), CIRCUITS).first()
    assert (row.circuit_id, row.name, row.location, row.longitude, row.altitude) == \
        (1, "Ring, North", "Sāo Zoë", 2.5, None)


def test_json_marker_in_int_field_keeps_the_row(spark, scratch):
    json_lines(f"{scratch}/{D}/results.json", [
        {"resultId": 1, "raceId": 1, "driverId": 1, "constructorId": 1, "number": "\\N",
         "grid": 1, "position": "\\N", "positionText": "R", "positionOrder": 1, "points": 0,
         "laps": 3, "time": "\\N", "milliseconds": "\\N", "fastestLap": 44, "rank": 1,
         "fastestLapTime": "1:30.000", "fastestLapSpeed": " 213.874", "statusId": 5}])
    row = processed_rows(DeliveryFolders(spark, scratch).delivery(RESULTS, D), RESULTS).first()
    assert row.number is None and row.milliseconds is None and row.position == "\\N"
    assert (row.fastest_lap, row.fastest_lap_time) == (44, "1:30.000")
    assert abs(row.fastest_lap_speed - 213.874) < 1e-3


def test_nested_driver_name_is_flattened_and_null_when_a_part_is_null(spark, scratch):
    json_lines(f"{scratch}/{D}/drivers.json", [
        {"driverId": 1, "driverRef": "a", "name": {"forename": "Zoë", "surname": "Ōta"}},
        {"driverId": 2, "driverRef": "b", "name": {"forename": None, "surname": "Brook"}}])
    rows = processed_rows(DeliveryFolders(spark, scratch).delivery(DRIVERS, D), DRIVERS) \
        .orderBy("driver_id").collect()
    assert [r.name for r in rows] == ["Zoë Ōta", None]


def test_multiline_pit_stops_read_duration_as_plain_decimal(spark, scratch):
    json_array(f"{scratch}/{D}/pit_stops.json", [
        {"raceId": 1, "driverId": 1, "stop": 1, "lap": 5, "time": "14:05:00", "duration": 21.5,
         "milliseconds": 21500},
        {"raceId": 1, "driverId": 1, "stop": 2, "lap": 9, "time": "14:25:00", "duration": "21.5",
         "milliseconds": 21500},
        {"raceId": 1, "driverId": 1, "stop": 3, "lap": 30, "time": "15:05:00", "duration": "1:02.5",
         "milliseconds": 62500}])
    rows = processed_rows(DeliveryFolders(spark, scratch).delivery(PIT_STOPS, D), PIT_STOPS) \
        .orderBy("stop").collect()
    assert [r.duration for r in rows] == [21.5, 21.5, None]


def test_headerless_split_lap_files_lose_no_row(spark, scratch):
    for i in (1, 2):
        write_text(f"{scratch}/{D}/lap_times/lap_times_split_{i}.csv",
                   f"1,{i},1,1,1:30.000,90000\n1,{i},2,1,1:31.000,91000\n")
    assert DeliveryFolders(spark, scratch).delivery(LAP_TIMES, D).count() == 4
    assert DeliveryFolders(spark, scratch, lap_times_header=True).delivery(LAP_TIMES, D).count() == 2


def test_race_timestamp_null_for_missing_time(spark, scratch):
    write_text(f"{scratch}/{D}/races.csv",
               "raceId,year,round,circuitId,name,date,time,url\n"
               "1,2020,1,1,A,2020-05-01,\\N,u\n2,2020,2,1,B,2020-05-08,,u\n"
               "3,2020,3,1,C,2020-05-15,13:00:00,u\n")
    rows = processed_rows(DeliveryFolders(spark, scratch).delivery(RACES, D), RACES) \
        .orderBy("race_id").select(F.col("race_timestamp").cast("string")).collect()
    assert [r[0] for r in rows] == [None, None, "2020-05-15 13:00:00"]


def test_all_deliveries_take_file_date_from_the_folder(spark, scratch):
    for d in ("2021-03-21", "2021-03-28"):
        json_lines(f"{scratch}/{d}/constructors.json",
                   [{"constructorId": 1, "constructorRef": "a", "name": d, "url": "u"}])
    from paddock.sources.entities import CONSTRUCTORS
    rows = DeliveryFolders(spark, scratch).all(CONSTRUCTORS).orderBy("file_date").collect()
    assert [(r.name, r.file_date) for r in rows] == [("2021-03-21", "2021-03-21"),
                                                    ("2021-03-28", "2021-03-28")]


def test_raw_layer_answers_sql_over_files_left_in_place(spark, scratch):
    delivery(scratch, D, circuits="circuitId,circuitRef,name,location,country,lat,lng,alt,url\n"
             "1,a,A,L,C,1,2,3,u\n", races="raceId,year,round,circuitId,name,date,time,url\n",
             constructors=[], drivers=[], results=[],
             lap_files=["1,1,1,1,1:30.000,90000\n", "1,1,2,1,1:30.000,90000\n"])
    folders = DeliveryFolders(spark, scratch)
    register_raw_layer(spark, folders, D, database="raw_test")
    register_raw_layer(spark, folders, D, database="raw_test")
    counts = {r.table_name: r.row_count for r in raw_layer_counts(spark, "raw_test").collect()}
    assert counts["circuits"] == 1 and counts["lap_times"] == 2 and counts["results"] == 0
    assert spark.sql("SELECT lon FROM raw_test.circuits").first()[0] == 2.0
