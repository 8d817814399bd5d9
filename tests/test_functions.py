"""Column parsers: NULL for text they do not understand, never an error."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from paddock.functions import (
    concat_words,
    decimal_text,
    is_not_classified,
    is_podium,
    is_win,
    lap_time_ms,
    plain_decimal,
    position_number,
    race_day,
    race_timestamp,
    sunday_on_or_before,
)


def _one(spark, expr, *values, schema="a string"):
    rows = [(v,) for v in values]
    return [r[0] for r in spark.createDataFrame(rows, schema).select(expr).collect()]


def test_race_timestamp_reads_utc_and_rejects_other_forms(spark):
    df = spark.createDataFrame(
        [("2021-03-28", "15:00:00"), ("2021-03-28", "\\N"), ("2021-03-28", ""),
         ("2021-03-28", "15:00"), ("2021/03/28", "15:00:00"), (None, "15:00:00")],
        "date string, time string")
    got = [r[0] for r in df.select(race_timestamp("date", "time").cast("string")).collect()]
    assert got == ["2021-03-28 15:00:00", None, None, None, None, None]


def test_race_timestamp_ignores_session_time_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.createDataFrame([("2021-03-28", "15:00:00")], "date string, time string")
        epoch = df.select(F.unix_timestamp(race_timestamp("date", "time"))).first()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert epoch == int(dt.datetime(2021, 3, 28, 15, tzinfo=dt.timezone.utc).timestamp())


def test_race_day_reads_both_spellings(spark):
    got = _one(spark, race_day("a"), "2021-03-28", "1993/05/09", "28/03/2021", "\\N", None)
    assert got == [dt.date(2021, 3, 28), dt.date(1993, 5, 9), None, None, None]


def test_positions_and_predicates(spark):
    values = ["1", "2", "3", "11", "\\N", "R", "", None, "01"]
    assert _one(spark, position_number("a"), *values) == [1, 2, 3, 11, None, None, None, None, 1]
    assert _one(spark, is_win("a"), *values) == [True] + [False] * 7 + [True]
    assert _one(spark, is_podium("a"), *values) == [True, True, True] + [False] * 5 + [True]
    assert _one(spark, is_not_classified("a"), *values) == [False] * 4 + [True] + [False] * 4


def test_decimal_parsers(spark):
    assert _one(spark, plain_decimal("a", "double"), "21.5", " 21.783 ", "1:02.5", "\\N", None) \
        == [21.5, 21.783, None, None, None]
    assert _one(spark, decimal_text("a", "double"), " 213.874", "-1.5", "abc", "\\N", "1e5") \
        == [213.874, -1.5, None, None, None]


def test_lap_time_ms(spark):
    assert _one(spark, lap_time_ms("a"), "1:23.351", "0:59.001", "\\N", "", "83.351", None) \
        == [83351, 59001, None, None, None, None]


def test_concat_words_is_null_when_a_part_is_null(spark):
    df = spark.createDataFrame([("Ada", "Arden"), (None, "Brook"), ("Zoë", "Ōta")],
                               "f string, s string")
    assert [r[0] for r in df.select(concat_words("f", "s")).collect()] == \
        ["Ada Arden", None, "Zoë Ōta"]


def test_sunday_on_or_before(spark):
    got = _one(spark, sunday_on_or_before(F.col("a")), dt.date(2021, 3, 21),
               dt.date(2021, 3, 27), dt.date(2021, 3, 28), schema="a date")
    assert got == [dt.date(2021, 3, 21), dt.date(2021, 3, 21), dt.date(2021, 3, 28)]
