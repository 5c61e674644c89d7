"""Edge cases of the scalar functions, on small rows built here."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from starloom import functions as sf
from starloom.plans import arrivals as star
from starloom.schemas import ARRIVAL_RECORDS


def one(spark, expr, data, schema):
    return [r[0] for r in spark.createDataFrame(data, schema).select(expr).collect()]


def test_epoch_millis_keep_and_cut(spark):
    row = spark.createDataFrame([(1551766028912,)], "ts long").select(
        sf.epoch_millis_to_ts("ts").alias("ms"), sf.epoch_millis_to_second("ts").alias("s")
    ).first()
    assert row.ms == dt.datetime(2019, 3, 5, 6, 7, 8, 912000)
    assert row.s == dt.datetime(2019, 3, 5, 6, 7, 8)


def test_truncating_div_rounds_toward_zero(spark):
    got = one(spark, sf.truncating_div("v", 1000), [(1999,), (-1999,), (None,)], "v long")
    assert got == [1, -1, None]


def test_register_days(spark):
    got = one(spark, sf.register_days_to_date("d"), [(20545.0,), (None,), (20545.9,)],
              "d double")
    assert got == [dt.date(2016, 4, 1), None, dt.date(2016, 4, 1)]


def test_parse_date_is_strict(spark):
    got = one(spark, sf.parse_date("t"), [("20160430",), ("2016x",), (None,), ("20161340",)],
              "t string")
    assert got == [dt.date(2016, 4, 30), None, None, None]


def test_iso_week_and_weekday_conventions(spark):
    df = spark.createDataFrame([(dt.date(2016, 1, 1), dt.date(2018, 11, 4))], "a date, b date")
    row = df.select(F.weekofyear("a").alias("w"), F.year("a").alias("y"),
                    sf.weekday_sunday_one("b").alias("s1"), sf.weekday_monday_zero("b").alias("m0"),
                    sf.weekday_sunday_zero("b").alias("s0")).first()
    assert (row.w, row.y) == (53, 2016)
    assert (row.s1, row.m0, row.s0) == (1, 6, 0)


def test_strip_leading_zeros(spark):
    got = one(spark, sf.strip_leading_zeros("c"), [("0070",), ("000",), ("",), (None,)],
              "c string")
    assert got == ["70", "", "0", "0"]


def test_split_coordinates(spark):
    df = spark.createDataFrame([("1.5, -2.25",), ("none",), (None,), ("0, 0",), ("7",)],
                               "c string")
    a, b = sf.split_coordinates(F.col("c"))
    assert [tuple(r) for r in df.select(a, b).collect()] == [
        (1.5, -2.25), (None, None), (None, None), (0.0, 0.0), (7.0, None)]


def test_play_hash_key(spark):
    df = spark.createDataFrame([(139, dt.datetime(2019, 3, 5, 6, 7, 8)), (None, None)],
                               "s long, t timestamp")
    got = [r[0] for r in df.select(sf.play_hash_key("s", "t")).collect()]
    assert got == ["c2643c348881c93bf787144e17e40c26", None]


def test_whole_decimal_truncates_or_rounds(spark):
    data = [(100.75,), (-40.75,), (None,), (2.5,)]
    got = one(spark, sf.to_whole_decimal("v"), data, "v double")
    assert [None if g is None else int(g) for g in got] == [100, -40, None, 2]
    got = one(spark, sf.to_whole_decimal("v", rounding=True), data, "v double")
    assert [None if g is None else int(g) for g in got] == [101, -41, None, 3]


def test_time_of_day(spark):
    got = one(spark, sf.time_of_day(sf.epoch_millis_to_ts("ts")), [(1551766028912,)], "ts long")
    assert got == ["06:07:08.912"]


def test_digits_to_int(spark):
    got = one(spark, sf.digits_to_int("u"), [("10042",), ("",), ("u777",), (None,),
                                             ("99999999999",)], "u string")
    assert got == [10042, None, None, None, None]


def test_code_to_int(spark):
    got = one(spark, sf.code_to_int("c"), [(" 12 ",), ("1.5",), ("x",), (None,)], "c string")
    assert got == [12, None, None, None]


def test_marker_filter_drops_null_and_markers(spark):
    # Invented code-list rows for the test.
    df = spark.createDataFrame([("1", None), ("2", "invalid"), ("3", "INVALID: X"),
                                ("4", "No Country Code (4)"), ("5", "Collapsed (5)")],
                               "code string, name string")
    got = sorted(r.code for r in star.dim_country(df).collect())
    assert got == [2, 5]


def test_airline_filled_only_off_air(spark):
    # Invented admission records for the test.
    base = {f.name: None for f in ARRIVAL_RECORDS.fields}
    rows = []
    for i, mode in enumerate([1.0, 2.0, None]):
        r = dict(base, cicid=float(i), arrdate=20545.0, i94mode=mode, i94port="NYC",
                 i94visa=2.0, i94res=100.0, i94yr=2016.0, i94mon=4.0, visatype="B2")
        rows.append(tuple(r[f.name] for f in ARRIVAL_RECORDS.fields))
    df = spark.createDataFrame(rows, ARRIVAL_RECORDS)
    got = {r.cic_id: r.airline for r in star.clean_arrivals(df).collect()}
    assert got == {0: None, 1: "Not Applicable", 2: None}
