"""The star loads write every table with the layout they promise."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from starloom.jobs import music
from starloom.sinks.files import current_path, load_replace, read_current, read_days
from tests.test_music import LOG, SONGS, play, song


def _folders(spark, root: Path, table: str) -> set[str]:
    return {p.name.split("=")[0] for p in Path(current_path(spark, str(root / table))).iterdir() if p.is_dir()}


def _rows(df) -> list[tuple]:
    return sorted(map(str, df.collect()))


def test_lake_load_writes_five_partitioned_tables(spark, sf001, tmp_path):
    out = tmp_path / "lake"
    fact = music.lake_star_load(spark, sf001, str(out))
    assert _folders(spark, out, "songs") == {"year"}
    year = next(Path(current_path(spark, str(out / "songs"))).glob("year=*"))
    assert {p.name.split("=")[0] for p in year.iterdir() if p.is_dir()} == {"artist_id"}
    assert _folders(spark, out, "songplays") == {"year"} and _folders(spark, out, "time") == {"year"}
    assert _folders(spark, out, "users") == _folders(spark, out, "artists") == set()
    assert fact.select("songplay_id").distinct().count() == fact.count() > 0


def test_hourly_load_writes_fact_dimensions_and_report(spark, sf001, tmp_path):
    out = str(tmp_path / "hourly")
    music.hourly_star_load(spark, sf001, out)
    for t in ("staging_events", "staging_songs", "songplays", "users", "songs", "artists", "time"):
        assert read_current(spark, f"{out}/{t}").count() > 0, t
    assert read_current(spark, f"{out}/quality_report").where("NOT passed").count() == 0


@pytest.mark.parametrize("preset", sorted(music.STAR_LOADS))
def test_a_rerun_replaces_the_tables_in_place(spark, sf001, tmp_path, preset):
    tables = ("songplays", "users", "songs", "artists", "time")
    state = lambda: {t: _rows(read_current(spark, f"{tmp_path}/{t}").drop("songplay_id")) for t in tables}
    music.STAR_LOADS[preset](spark, sf001, str(tmp_path))
    first = state()
    music.STAR_LOADS[preset](spark, sf001, str(tmp_path))
    assert state() == first


def test_one_month_read_back_by_partition(spark, sf001, tmp_path):
    whole = music.lake_star_load(spark, sf001, str(tmp_path), ("year",)).where("year = 2018 AND month = 11")
    month = music.partitioned_plays_read(spark, sf001, 2018, 11)
    assert _rows(month.drop("songplay_id")) == _rows(whole.drop("songplay_id")) != []


def test_warehouse_load_numbers_facts_densely_from_zero(spark, sf001, tmp_path):
    fact = music.warehouse_star_load(spark, sf001, str(tmp_path / "wh"))
    ids = sorted(r.songplay_id for r in fact.select("songplay_id").collect())
    assert ids == list(range(len(ids)))


def test_presets_report_row_counts(spark, sf001, tmp_path):
    counts = dict(music.music_star(spark, sf001, "row", str(tmp_path / "row")).collect())
    assert set(counts) == {"songplays", "users", "songs", "artists", "time"} and counts["songplays"] > 0


def test_reloading_a_day_replaces_that_day_alone(spark, tmp_path):
    """Made-up plays of two log files, of which the first is delivered again with one play more, then without any."""
    name = "log_data/2018/11/2018-11-0{}-events.json".format
    log = spark.createDataFrame([play("T", "A", 100.0, 1541030400000 + k, item=k, f=name(1 + k // 3)) for k in range(5)], LOG)
    songs, out = spark.createDataFrame([song("S1", "T", "A", 100.0), song("S2", "T", "A", 100.0)], SONGS), str(tmp_path)
    counts = lambda report: {r.file_date.day: (r.rows_before, r.rows_after, r.reloaded) for r in report.collect()}
    music.load_play_days(log.where("itemInSession > 0"), songs, out)
    assert counts(music.reload_play_day(log, songs, out, "2018-11-01")) == {1: (4, 6, True), 2: (4, 4, False)}
    assert counts(music.reload_play_day(log, songs, out, "2018-11-01")) == {1: (6, 6, True), 2: (4, 4, False)}
    silent = log.withColumn("page", F.lit("Home"))
    assert counts(music.reload_play_day(silent, songs, out, "2018-11-01")) == {1: (6, 0, True), 2: (4, 4, False)}
    assert read_days(spark, out, "file_date").count() == 4


def test_many_folders_hold_the_same_table_as_a_partitioned_write(spark, tmp_path):
    rows = spark.createDataFrame(
        [(i, 1990 + i % 3 if i % 7 else None, ("a/b", "50%", "x=y", "", None, "plain")[i % 6], i / 3) for i in range(200)],
        "n int, year int, artist string, length double",
    )
    plain = load_replace(rows, f"{tmp_path}/plain", partition_by=["year", "artist"])
    direct = load_replace(rows, f"{tmp_path}/direct", partition_by=["year", "artist"], many_folders=True)
    folders = lambda root: {str(p.relative_to(root)) for p in Path(root).glob("*/*") if p.is_dir()}
    assert folders(direct) == folders(plain) and not list(Path(direct).glob("*/*/.*.crc"))
    a, b = read_current(spark, f"{tmp_path}/plain"), read_current(spark, f"{tmp_path}/direct")
    assert a.schema == b.schema and _rows(a) == _rows(b)
