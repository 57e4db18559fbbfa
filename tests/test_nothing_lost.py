"""Every record delivered is either staged or rejected, and loads keep what they stored."""

import json

from starloom.jobs import music
from starloom.operators import loads
from starloom.sinks.files import load_replace, read_current
from starloom.sources.tables import read_table


def test_a_key_sent_twice_gives_one_row(spark):
    stored = spark.createDataFrame([(1, "old", "2020"), (2, "kept", "2020")], "id int, name string, seen string")
    batch = spark.createDataFrame([(1, "a", "x"), (1, "b", "x")], "id int, name string, seen string")
    rows = loads.upsert_touch(stored, batch, ["id"], "seen", "2025").orderBy("id").collect()
    assert [tuple(r) for r in rows] == [(1, "b", "2025"), (2, "kept", "2020")]


def test_half_written_version_is_not_read(spark, tmp_path):
    root = str(tmp_path / "table")
    load_replace(spark.range(3), root)
    spark.range(9).write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(f"{root}/version=2")
    assert read_current(spark, root).count() == 3
    load_replace(spark.range(5), root)
    assert read_current(spark, root).count() == 5


def test_row_load_keeps_the_time_of_unmatched_plays(spark, sf001, tmp_path):
    fact = music.row_star_load(spark, sf001, str(tmp_path / "star"))
    plays = read_table(spark, sf001, "listen_log").filter("page = 'NextSong'").count()
    assert read_current(spark, str(tmp_path / "star" / "time")).count() == plays > fact.count()
