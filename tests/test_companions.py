"""Songs played together, against every pair of every session (plays are made up)."""

import random
from collections import Counter, defaultdict

import pytest

from starloom.plans import companions

SCHEMA = "sessionId int, page string, song string, artist string"


def expected(rows, top):
    heard = defaultdict(set)
    for session, page, song, artist in rows:
        if page == "NextSong" and song is not None and artist is not None:
            heard[session].add((song.strip(" ").lower(), artist.strip(" ").lower()))
    pairs = defaultdict(Counter)
    for songs in heard.values():
        for a in songs:
            pairs[a].update(songs - {a})
    return {(*a, rank, *b, n) for a, found in pairs.items()
            for rank, (b, n) in enumerate(sorted(found.items(), key=lambda x: (-x[1], x[0]))[:top], 1)}


def made_up_plays():
    """Short sessions, one with every song, some with half of them, and plays that don't count."""
    rng = random.Random(11)
    songs = [(f"Song {k}", f"Artist {k % 7}") for k in range(60)]
    rows = [(1, "NextSong", *s) for s in songs] + [(1, "NextSong", *songs[0])] * 3
    for session in range(2, 6):
        rows += [(session, "NextSong", *s) for s in rng.sample(songs, 30)]
    for session in range(10, 60):
        rows += [(session, "NextSong", f" {t.upper()} ", a) for t, a in rng.choices(songs[:40], k=rng.randint(1, 6))]
    return rows + [(70, "NextSong", None, "x"), (70, "NextSong", "x", None), (70, "Home", "x", "y"), (71, "NextSong", "alone", "one")]


@pytest.mark.parametrize("crowd", [8, 35, 500])
def test_companions_equal_all_pairs(spark, crowd):
    rows = made_up_plays()
    got = [tuple(r) for r in companions.song_companions(spark.createDataFrame(rows, SCHEMA), 4, crowd).collect()]
    assert len(got) == len(set(got)) and set(got) == expected(rows, 4)


def test_a_crowded_session_gives_few_rows_for_each_song(spark):
    heard = spark.range(3000).selectExpr("1 session", "id")
    songs = companions._kinds(heard)
    assert companions.crowd_companions(songs, 10).count() == 10 * 3000 + 3000 - 11


def test_no_plays(spark):
    assert companions.song_companions(spark.createDataFrame([], SCHEMA)).collect() == []


def test_plays_without_a_session_count_as_one_session(spark):
    rows = [(None, "NextSong", f"song {k}", "x") for k in range(5)] + [(1, "NextSong", f"song {k}", "x") for k in (3, 4)]
    for crowd in (2, 500):
        got = companions.song_companions(spark.createDataFrame(rows, SCHEMA), 2, crowd).collect()
        assert {tuple(r) for r in got} == expected(rows, 2)


def test_more_pairs_are_made_in_more_tasks(spark, monkeypatch):
    monkeypatch.setattr(companions, "TASK_PAIRS", 10)
    rows = [(session, "NextSong", f"song {k}", "x") for session in range(12) for k in range(5)]
    assert companions.session_tasks(spark.createDataFrame([(s, 5) for s in range(12)], "session int, n bigint")) == 12
    plan = companions.song_companions(spark.createDataFrame(rows, SCHEMA))._jdf.queryExecution().toString()
    assert ", 12), REPARTITION_BY_NUM" in plan


def test_only_the_closest_pairs_are_merged_with_those_of_crowded_sessions(spark):
    found = companions.song_companions(spark.createDataFrame(made_up_plays(), SCHEMA))
    assert found._jdf.queryExecution().optimizedPlan().toString().count("WindowGroupLimit [a#") == 2
