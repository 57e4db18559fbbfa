"""Songs that are played in the same listening sessions.

Pairing all songs of a session is quadratic in its length, and a session that never ends (a shop's
radio, say) can hold the whole catalog. Only sessions of ordinary length are paired out. A crowded
session adds one to every pair of its songs, so what two songs gain from crowded sessions depends
only on the set of these that each was played in: songs with the same set are one kind, and of each
kind the first few in name order stand for all.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starloom.operators.keys import dense_ids
from starloom.plans.events import plays

#: Pairs that a task makes of its sessions, so that it can count them in little memory.
TASK_PAIRS = 500_000


def session_tasks(sizes: DataFrame, least: int = 8) -> int:
    """The number of tasks to pair the sessions of ``sizes(session, n)`` in: it grows with the pairs that they make."""
    pairs = sizes.agg(F.sum(F.col("n") * (F.col("n") - 1) / 2)).first()[0] or 0
    return max(least, math.ceil(pairs / TASK_PAIRS))


def paired_songs(heard: DataFrame) -> DataFrame:
    """``(a, b, sessions)`` with ``a < b`` for the songs of ``heard(session, id)``, paired session by session."""
    sets = heard.groupBy("session").agg(F.collect_list("id").alias("ids"))
    each = sets.select(F.explode("ids").alias("a"), "ids")
    pairs = each.select("a", F.explode(F.filter("ids", lambda b: b > F.col("a"))).alias("b"))
    return pairs.groupBy("a", "b").agg(F.count("*").alias("sessions"))


def _kinds(heard: DataFrame) -> DataFrame:
    """``(id, kind, places)``: the crowded sessions of each song, and the first song with the same ones."""
    sets = heard.groupBy("id").agg(F.sort_array(F.collect_list("session")).alias("places"))
    return sets.join(sets.groupBy("places").agg(F.min("id").alias("kind")), "places").select("id", "kind", "places")


def crowd_companions(songs: DataFrame, top: int) -> DataFrame:
    """``(a, b, sessions)``: for each song of crowded sessions, ``top`` others or more with the most of them in common.

    ``songs`` comes from :func:`_kinds`. No song left out has more in common than one listed, nor as
    much and a smaller id.
    """
    first = Window.partitionBy("kind").orderBy("id")
    heads = songs.withColumn("nth", F.row_number().over(first)).where(F.col("nth") <= top + 1).select("kind", "id")
    places = songs.where("id = kind").select("kind", F.explode("places").alias("place"))
    common = places.join(places.withColumnRenamed("kind", "other"), "place").groupBy("kind", "other").agg(F.count("*").alias("sessions"))
    best = Window.partitionBy("kind").orderBy(F.desc("sessions"), "b")
    heads = heads.select(F.col("kind").alias("other"), F.col("id").alias("b"))
    picked = common.join(heads, "other").withColumn("nth", F.row_number().over(best)).where(F.col("nth") <= top + 1)
    return songs.select(F.col("id").alias("a"), "kind").join(picked, "kind").where("a != b").select("a", "b", "sessions")


def _closest(pairs: DataFrame, top: int) -> DataFrame:
    """The ``top`` pairs of each song ``a`` with the most sessions, by ``rank``; ties go to the smaller ``b``."""
    order = Window.partitionBy("a").orderBy(F.desc("sessions"), "b")
    return pairs.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)


def song_companions(log: DataFrame, top: int = 10, crowd: int = 500) -> DataFrame:
    """For each song the ``top`` songs most often played in the same sessions.

    Songs are told apart by title and artist in lower case without outer spaces; plays that lack
    either are left out. ``sessions`` counts the sessions with both songs, exactly; ties go to the
    smaller title, then artist. A session with more than ``crowd`` different songs is not paired out.
    """
    played = plays(log).where("song is not null and artist is not null").select(
        F.col("sessionId").alias("session"), F.lower(F.trim("song")).alias("song"), F.lower(F.trim("artist")).alias("artist")).distinct()
    # Numbers in name order make ties and joins cheap.
    names = dense_ids(played.select("song", "artist").distinct(), "id", order_by=["song", "artist"])
    heard = played.join(names, ["song", "artist"]).select("session", "id").checkpoint()
    sizes = heard.groupBy("session").agg(F.count("*").alias("n")).checkpoint()
    crowded = sizes.where(F.col("n") > crowd).select("session")
    songs = _kinds(heard.join(crowded, "session", "left_semi")).checkpoint()

    # Few bytes of sessions make many pairs, so the pairs decide how many tasks share the sessions. Crowded ones
    # are left out first, as all songs of a session meet in one task.
    ordinary = heard.join(crowded, "session", "left_anti")
    near = paired_songs(ordinary.repartition(session_tasks(sizes.where(F.col("n") <= crowd)), "session"))
    for side in ("a", "b"):
        near = near.join(songs.select(F.col("id").alias(side), F.col("places").alias(f"in_{side}")), side, "left")
    shared = F.coalesce(F.size(F.array_intersect("in_a", "in_b")), F.lit(0))
    near = near.select("a", "b", (F.col("sessions") + F.when(F.col("in_a").isNull() | F.col("in_b").isNull(), 0).otherwise(shared)).alias("sessions"))
    both = near.unionByName(near.select(F.col("b").alias("a"), F.col("a").alias("b"), "sessions"))
    # A pair met in ordinary sessions too has its full number above, which is the greater one. One that is not
    # among the closest there cannot be among them here, so only the closest are merged.
    found = _closest(both, top).drop("rank").unionByName(crowd_companions(songs, top))
    ranked = _closest(found.groupBy("a", "b").agg(F.max("sessions").alias("sessions")), top)
    others = names.select(F.col("song").alias("companion_song"), F.col("artist").alias("companion_artist"), F.col("id").alias("b"))
    return ranked.join(names.withColumnRenamed("id", "a"), "a").join(others, "b").select(
        "song", "artist", "rank", "companion_song", "companion_artist", "sessions")
