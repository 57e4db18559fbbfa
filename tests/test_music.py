"""Music star semantics on small hand-built logs and catalogs (names are made up for the tests)."""

import random

import pandas as pd
from pyspark.sql import functions as F

from starloom.jobs import music as music_jobs
from starloom.plans import music

LOG = (
    "artist string, auth string, firstName string, gender string, itemInSession int, lastName string, "
    "length double, level string, location string, method string, page string, registration double, "
    "sessionId int, song string, status int, ts bigint, userAgent string, userId string, source_file string"
)
SONGS = (
    "num_songs int, artist_id string, artist_latitude double, artist_longitude double, artist_location string, "
    "artist_name string, song_id string, title string, duration double, year int, source_file string"
)


def play(song, artist, length, ts, user="1", session=1, item=0, level="free", first="Ann", page="NextSong", f="log_data/2018/11/2018-11-01-events.json"):
    return (artist, "Logged In", first, "F", item, "Lee", length, level, "X, ST", "PUT", page, 1.0, session, song, 200, ts, "agent", user, f)


def song(song_id, title, artist, duration, artist_id="AR1"):
    return (1, artist_id, None, None, "", artist, song_id, title, duration, 0, "song_data/a.json")


def test_three_join_rules_on_two_matches_and_a_miss(spark):
    songs = spark.createDataFrame([song("S2", "T", "A", 100.2), song("S1", "T", "A", 100.4)], SONGS)
    log = spark.createDataFrame([play("T", "A", 100.4, 1541105830796), play("U", "A", 1.0, 1541105830797, item=1)], LOG)
    assert music.fact_lake(log, songs).count() == 2
    hourly = music.fact_hourly(log, songs)
    assert hourly.count() == 3 and hourly.where(F.col("songid").isNull()).count() == 1
    row = music.fact_row(log, songs).collect()
    assert len(row) == 1 and row[0].song_id == "S1"


def test_lookup_first_match_takes_the_lowest_song_id(spark):
    songs = spark.createDataFrame([song("S9", "T", "A", 10.0, "AR2"), song("S3", "T", "A", 10.0, "AR9"), song("S3", "T", "A", 10.0, "AR4")], SONGS)
    log = spark.createDataFrame([play("T", "A", 10.0, 1541105830796)], LOG)
    r = music.fact_row(log, songs).first()
    assert (r.song_id, r.artist_id, r.songplay_id) == ("S3", "AR4", 1)


def test_song_listeners_one_name_per_user_id(spark):
    log = spark.createDataFrame(
        [play("T", "A", 1.0, 1, user="5", first="Ann"), play("T", "A", 1.0, 2, user="5", first="Ann", item=1),
         play("T", "A", 1.0, 3, user="6", first="Ann", item=2)],
        LOG,
    )
    out = music.lookup_song_listeners(music.song_listeners(log), "T").collect()
    assert [r.user_id for r in out] == [5, 6]


def test_users_current_identity_first_level_last(spark):
    log = spark.createDataFrame(
        [play("T", "A", 1.0, 2, first="Anna", level="paid", item=1), play("T", "A", 1.0, 1, first="Ann", level="free")], LOG
    )
    r = music.dim_users_current(log).first()
    assert (r.user_id, r.first_name, r.level) == (1, "Ann", "paid")


def _brute_history(rows):
    df = pd.DataFrame(rows, columns=["user_id", "level", "ts", "sid", "item"]).drop_duplicates()
    df = df.sort_values(["user_id", "ts", "sid", "item", "level"])
    out = []
    for uid, g in df.groupby("user_id"):
        prev = None
        starts = []
        for r in g.itertuples():
            if prev is None or r.level != prev:
                starts.append((r.level, r.ts))
            prev = r.level
        for i, (lvl, ts) in enumerate(starts):
            nxt = starts[i + 1][1] if i + 1 < len(starts) else None
            out.append((uid, lvl, ts, nxt, nxt is None))
    return sorted(out)


def test_level_history_matches_brute_force_across_bucket_edges(spark):
    rnd = random.Random(7)
    rows = []
    for uid in (1, 2, 3):
        t = 0
        for i in range(120):
            t += rnd.randint(1, 50)
            rows.append((uid, rnd.choice(["free", "free", "paid"]), t, 1, i))
    rows += rows[:5]  # exact repeats count once
    log = spark.createDataFrame(
        [play("T", "A", 1.0, ts, user=str(u), session=s, item=i, level=lvl, page="Home") for u, lvl, ts, s, i in rows], LOG
    )
    got = music.user_level_history(log, bucket_ms=97).select(
        "user_id", "level", (F.unix_micros(F.col("valid_from").cast("timestamp")) / 1000).cast("long").alias("f"),
        (F.unix_micros(F.col("valid_to").cast("timestamp")) / 1000).cast("long").alias("t"), "is_current",
    )
    assert sorted(tuple(r) for r in got.collect()) == _brute_history(rows)


def test_quality_checks_fail_on_empty_tables_and_null_keys(spark):
    from starloom.operators import quality

    empty = spark.createDataFrame([], "k int")
    assert quality.check_not_empty(empty, "t").first().passed is False
    two_nulls = spark.createDataFrame([(None,), (None,)], "k int")
    assert quality.check_unique_key(two_nulls, "t", ["k"]).first().violations == 1
    child = spark.createDataFrame([(None,), (1,)], "k int")
    parent = spark.createDataFrame([(1,)], "k int")
    assert quality.check_foreign_key(child, "k", parent, "k", "c", "c.k").first().passed is True
    try:
        quality.raise_on_failure(quality.check_not_empty(empty, "t"))
        raise AssertionError("expected a failure")
    except quality.QualityCheckError:
        pass


def test_preview_gives_the_first_rows_of_each_table(spark, sf001):
    rows = music_jobs.star_preview(spark, sf001, 3).collect()
    assert {t: [r.position for r in rows if r.table_name == t] for t in music_jobs.STAR_KEYS} == {
        t: [1, 2, 3] for t in music_jobs.STAR_KEYS}
    users = sorted(r.user_id for r in music_jobs.dim_users_current(spark, sf001).collect())[:3]
    assert [int(r.row_key) for r in rows if r.table_name == "users"] == users
