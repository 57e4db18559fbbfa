"""What listeners do around a play or a change of level: reactions credited to the song that was
playing, and plays counted in a span of time before and after an event.

A record delivered in several files counts once. Sessions and users are cut into slices of
time (:mod:`starloom.operators.ordered`), so one that holds a large share of the log is spread
over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.functions.time import epoch_millis
from starloom.operators.ordered import with_earlier, with_neighbor
from starloom.plans.events import PLAY_PAGE, has_user, is_play, user_id_int
from starloom.session import checkpoint_root

#: Pages on which a listener judges the current song, by the name of their count.
REACTIONS = {"thumbs_up": "Thumbs Up", "thumbs_down": "Thumbs Down", "playlist_adds": "Add to Playlist"}

DAY_MS = 86_400_000


def _once(log: DataFrame) -> DataFrame:
    """Events that differ in more than the file that delivered them."""
    return log.drop("source_file").distinct()


def song_feedback(log: DataFrame, slice_ms: int = 3_600_000) -> DataFrame:
    """Plays, thumbs up, thumbs down and playlist additions per song and artist.

    A reaction names no song: it belongs to the last play before it in its session, by time and
    position. Without one it counts for no song. Of plays at the very same time and position, the
    greatest song and artist is taken.
    """
    played = F.when(is_play(), F.struct("song", "artist"))
    rows = _once(log.where(F.col("page").isin(PLAY_PAGE, *REACTIONS.values()))).select(
        "sessionId", "ts", "itemInSession", "page", is_play().alias("_is_play"), "song", "artist",
        played.alias("_played"), F.floor(F.col("ts") / F.lit(slice_ms)).alias("_slice"))
    # A play sorts after a reaction of the same time and position, so it is not before it.
    order = ["ts", "itemInSession", "_is_play", "song", "artist"]
    heard = with_earlier(rows, ["sessionId"], "_slice", order, "_played", "_last_played")
    on = F.when(F.col("_is_play"), F.col("_played")).otherwise(F.col("_last_played"))
    pages = {"plays": PLAY_PAGE} | REACTIONS
    return (
        heard.select("page", on.alias("on"))
        .where(F.col("on").isNotNull())
        .groupBy(F.col("on.song").alias("song"), F.col("on.artist").alias("artist"))
        .agg(*[F.count_if(F.col("page") == page).alias(name) for name, page in pages.items()])
    )


def level_change_effect(log: DataFrame, days: int = 14) -> DataFrame:
    """Plays in the ``days`` before and after each change of a user's level.

    The moment of the change belongs to the time after it. A count over a span is the difference
    of two running totals, so no play is paired with a change, however many of them overlap.
    """
    moments = (
        _once(log.where(has_user()))
        .groupBy(user_id_int().alias("user_id"), "ts")
        .agg(F.max_by("level", F.struct("sessionId", "itemInSession", "level")).alias("level"),
             F.count_if(is_play()).alias("plays"))
        .withColumn("_slice", F.floor(F.col("ts") / F.lit(DAY_MS)))
    )
    checkpoint_root(log.sparkSession)
    moments = moments.checkpoint()  # read for the changes and again for the totals
    changes = with_neighbor(moments, ["user_id"], "_slice", ["ts"], "level", "_was").where("_was != level")

    # The running total at each end of a span, with its sign in the two counts.
    ends = [(-days, -1, 0), (0, 1, -1), (days, 0, 1)]
    end = F.explode(F.array(*[
        F.struct((F.col("ts") + F.lit(shift * DAY_MS)).alias("at"), F.lit(b).alias("before"), F.lit(a).alias("after"))
        for shift, b, a in ends]))
    asked = changes.select("user_id", F.col("ts").alias("changed"), "level", end.alias("end")).select(
        "user_id", "changed", "level", "end.*", F.lit(0).cast("long").alias("plays"))
    heard = moments.where("plays > 0").select("user_id", F.col("ts").alias("at"), "plays")
    both = asked.unionByName(heard, allowMissingColumns=True).withColumns({
        "_slice": F.floor(F.col("at") / F.lit(DAY_MS)), "_heard": F.col("changed").isNull()})
    totals = with_earlier(both, ["user_id"], "_slice", ["at", "_heard"], "plays", "_total", "sum")
    return totals.where("changed IS NOT NULL").groupBy("user_id", "changed", "level").agg(
        F.sum(F.col("before") * F.col("_total")).alias("before"), F.sum(F.col("after") * F.col("_total")).alias("after")
    ).select("user_id", epoch_millis("changed").alias("changed_at"), F.col("level").alias("new_level"),
             F.col("before").alias("plays_before"), F.col("after").alias("plays_after"))
