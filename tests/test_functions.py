"""Scalar expressions: epoch conversions, calendar parts, hashes, text cleaning."""

import datetime as dt

from pyspark.sql import functions as F

from starloom.functions.aggregates import group_concat
from starloom.functions.text import blank_to_null, capitalize, full_name, truncate_utf8
from starloom.functions.time import date_parts, epoch_millis, epoch_seconds, whole_days_between
from starloom.operators.keys import play_hash
from starloom.plans.events import user_id_int


def test_epoch_conversions_keep_or_drop_the_fraction(spark):
    df = spark.createDataFrame([(1541105830796,)], "ts bigint")
    r = df.select(epoch_millis("ts").alias("a"), epoch_seconds("ts").alias("b")).first()
    assert r.a == dt.datetime(2018, 11, 1, 20, 57, 10, 796000)
    assert r.b == dt.datetime(2018, 11, 1, 20, 57, 10)


def test_play_hash_matches_md5_of_session_and_second(spark):
    df = spark.createDataFrame([(38, 1541105830796)], "s int, ts bigint")
    assert df.select(play_hash("s", epoch_seconds("ts"))).first()[0] == "87f90d1c720fc951da3ad45570d70cf9"
    nulls = spark.createDataFrame([(None, 1541105830796)], "s int, ts bigint")
    assert nulls.select(play_hash("s", epoch_seconds("ts"))).first()[0] is None


def test_iso_week_and_three_weekday_numberings(spark):
    df = spark.createDataFrame([(dt.datetime(2018, 12, 31, 1, 0), dt.datetime(2018, 11, 4, 12, 0))], "a timestamp_ntz, b timestamp_ntz")
    r = df.select(*date_parts("a")).first()
    assert (r.week, r.year) == (1, 2018)
    days = [df.select(date_parts("b", w)[-1]).first()[0] for w in ("monday0", "sunday1", "sunday0")]
    assert days == [6, 1, 0]


def test_user_id_text_to_integer(spark):
    df = spark.createDataFrame([("39",), ("",), (" ",), ("x",), (None,)], "userId string")
    assert [r[0] for r in df.select(user_id_int()).collect()] == [39, None, None, None, None]


def test_blank_to_null_keeps_other_text_exactly(spark):
    df = spark.createDataFrame([("",), ("  ",), ("\t",), (" a ",), (None,)], "v string")
    assert [r[0] for r in df.select(blank_to_null("v")).collect()] == [None, None, None, " a ", None]


def test_truncate_to_utf8_width_on_character_boundary(spark):
    df = spark.createDataFrame([("ab€",), ("abcd",), ("a€",), ("€€",), (None,), ("",)], "v string")
    out = [r[0] for r in df.select(truncate_utf8("v", 4)).collect()]
    assert out == ["ab", "abcd", "a€", "€", None, ""]


def test_capitalize_and_run_names_together(spark):
    df = spark.createDataFrame([("MARY ANN", "LEE")], "f string, l string")
    assert df.select(F.concat(capitalize("f"), capitalize("l"))).first()[0] == "Mary annLee"
    assert df.select(full_name("f", "l")).first()[0] == "MARY ANN LEE"
    nulls = spark.createDataFrame([("A", None)], "f string, l string")
    assert nulls.select(full_name("f", "l")).first()[0] is None


def test_group_concat_orders_skips_nulls_and_gives_null_for_none(spark):
    df = spark.createDataFrame([(1, "b"), (1, "a"), (1, None), (1, "a"), (2, None)], "g int, v string")
    out = {r.g: (r.all, r.d) for r in df.groupBy("g").agg(group_concat("v").alias("all"), group_concat("v", distinct=True).alias("d")).collect()}
    assert out[1] == ("a, a, b", "a, b")
    assert out[2] == (None, None)


def test_whole_days_count_full_24_hour_periods(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 1, 1, 23, 0), dt.datetime(2024, 1, 3, 1, 0))], "a timestamp_ntz, b timestamp_ntz")
    assert df.select(whole_days_between("a", "b")).first()[0] == 1
