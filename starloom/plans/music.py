"""Music star schema: dimensions, four play-fact variants and listening analytics.

Inputs are the song catalog (one record per song file) and the app's event log. The
star has a play fact (``songplays``) and users, songs, artists and time dimensions. Four
load styles are supported because they legitimately give different answers:

* ``lake``: plays matched to songs on title and artist, every match kept, sparse ids,
  start time with milliseconds, written as partitioned Parquet.
* ``warehouse``: as ``lake`` but whole-second start times, distinct fact rows and dense
  ids from 0; the time dimension covers every event.
* ``hourly``: plays left-joined to songs on title, artist and whole-number duration, so
  unmatched plays stay with NULL ids; ids are content hashes.
* ``row``: one catalog song per play (lowest id among exact title, artist and duration
  matches), unmatched plays dropped, dense ids from 1.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starloom.functions.time import date_parts, epoch_date, epoch_millis, epoch_seconds, month_start
from starloom.functions.text import truncate_utf8
from starloom.operators.keys import dense_ids, play_hash, sparse_ids
from starloom.operators.relational import join_in_blocks
from starloom.operators.layout import bucket_count
from starloom.operators.ordered import with_neighbor
from starloom.session import checkpoint_root
from starloom.plans.events import file_date, has_artist, has_user, is_play, plays, user_id_int

FACT_COLUMNS = ["start_time", "user_id", "level", "song_id", "artist_id", "session_id", "location", "user_agent"]


# ---------------------------------------------------------------- dimensions


def dim_songs(songs: DataFrame) -> DataFrame:
    """One row per distinct song record with a song id; a song id with two records gives two rows."""
    return (
        songs.where(F.col("song_id").isNotNull())
        .select("song_id", "title", "artist_id", "year", "duration")
        .distinct()
    )


def dim_artists(songs: DataFrame) -> DataFrame:
    """One row per distinct artist record with an artist id."""
    return (
        songs.where(F.col("artist_id").isNotNull())
        .select(
            "artist_id",
            F.col("artist_name").alias("name"),
            F.col("artist_location").alias("location"),
            F.col("artist_latitude").alias("latitude"),
            F.col("artist_longitude").alias("longitude"),
        )
        .distinct()
    )


def user_snapshots(log: DataFrame, *keep: str) -> DataFrame:
    """User fields of every play with a user, with the columns that order them and those in ``keep``."""
    return plays(log).where(has_user()).select(
        user_id_int().alias("user_id"),
        F.col("firstName").alias("first_name"),
        F.col("lastName").alias("last_name"),
        "gender",
        "level",
        "ts",
        "sessionId",
        "itemInSession",
        *keep,
    )


def dim_users_distinct(log: DataFrame) -> DataFrame:
    """Distinct user snapshots among plays; a user who changed level appears once per level."""
    return user_snapshots(log).select("user_id", "first_name", "last_name", "gender", "level").distinct()


def dim_users_current(log: DataFrame) -> DataFrame:
    """One row per user: identity from the earliest play, level from the latest play.

    A keyed aggregation (min_by / max_by) rather than a window, so each task combines its
    own rows before the shuffle and a user with a huge share of plays costs no more than
    one partial row per task.
    """
    order = F.struct("ts", "sessionId", "itemInSession")
    return (
        user_snapshots(log)
        .groupBy("user_id")
        .agg(
            F.min_by(F.struct("first_name", "last_name", "gender"), order).alias("who"),
            F.max_by(F.col("level"), order).alias("level"),
        )
        .select("user_id", "who.first_name", "who.last_name", "who.gender", "level")
    )


def dim_time(log: DataFrame, weekday: str = "sunday0") -> DataFrame:
    """Calendar parts of every distinct event second of the log (all pages)."""
    t = (
        log.where(F.col("ts").isNotNull())
        .select(epoch_seconds("ts").alias("start_time"))
        .distinct()
    )
    return t.select("start_time", *date_parts("start_time", weekday))


def time_rows(fact: DataFrame, weekday: str) -> DataFrame:
    """Time rows for each row with a start time, repeats kept."""
    return fact.where(F.col("start_time").isNotNull()).select("start_time", *date_parts("start_time", weekday))


# ---------------------------------------------------------------- facts


def _play_columns(p: DataFrame, start_time) -> DataFrame:
    return p.select(
        start_time.alias("start_time"),
        user_id_int().alias("user_id"),
        "level",
        F.col("sessionId").alias("session_id"),
        "location",
        F.col("userAgent").alias("user_agent"),
        "song",
        "artist",
        "length",
        "ts",
    )


def hourly_plays(log: DataFrame, *keep: str) -> DataFrame:
    """Plays as the hourly fact has them, with the title, artist and whole seconds to match a song by."""
    p = plays(log).select(
        epoch_seconds("ts").alias("start_time"),
        user_id_int().alias("userid"),
        "level",
        F.col("sessionId").alias("sessionid"),
        "location",
        F.col("userAgent").alias("user_agent"),
        "song",
        "artist",
        F.round("length", 0).alias("seconds"),
        *keep,
    )
    return p.select(play_hash("sessionid", "start_time").alias("playid"), "*")


def fact_hourly(log: DataFrame, songs: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Plays left-joined to every catalog row with equal title, artist and rounded duration.

    Durations are compared rounded half-up to whole seconds. Unmatched plays keep one row
    with NULL song and artist ids; k matches give k rows. ``playid`` is a content hash of
    session and start second, so it repeats for plays in the same session-second. Columns of
    the log named in ``keep`` are carried along.
    """
    catalog = songs.select(
        F.col("title").alias("_title"),
        F.col("artist_name").alias("_artist"),
        F.round("duration", 0).alias("_dur"),
        F.col("song_id").alias("songid"),
        F.col("artist_id").alias("artistid"),
    )
    p = hourly_plays(log, *keep)
    cond = (
        (p["song"] == catalog["_title"])
        & (p["artist"] == catalog["_artist"])
        & (p["seconds"] == catalog["_dur"])
    )
    return p.join(catalog, cond, "left").select(
        "playid", "start_time", "userid", "level", "songid", "artistid", "sessionid", "location", "user_agent", *keep
    )


def fact_lake(log: DataFrame, songs: DataFrame) -> DataFrame:
    """Plays inner-joined to catalog rows on exact title and artist; every pair kept.

    Ids are unique sparse 64-bit values; start time keeps milliseconds; year and month of
    the start time are added for partitioning.
    """
    catalog = songs.select(
        F.col("title").alias("_title"), F.col("artist_name").alias("_artist"), "song_id", "artist_id"
    )
    p = _play_columns(plays(log), epoch_millis("ts"))
    joined = p.join(catalog, (p["song"] == catalog["_title"]) & (p["artist"] == catalog["_artist"]), "inner")
    fact = joined.select(
        *FACT_COLUMNS,
        F.year("start_time").alias("year"),
        F.month("start_time").alias("month"),
    )
    fact = sparse_ids(fact, "songplay_id")
    return fact.select("songplay_id", *FACT_COLUMNS, "year", "month")


def fact_warehouse(log: DataFrame, songs: DataFrame) -> DataFrame:
    """Distinct (start second, user, level, song, artist, session, location, agent) pairs of
    plays and exact title-and-artist catalog matches, numbered densely from 0."""
    catalog = songs.select(
        F.col("title").alias("_title"), F.col("artist_name").alias("_artist"), "song_id", "artist_id"
    )
    p = _play_columns(plays(log), epoch_seconds("ts"))
    joined = p.join(catalog, (p["song"] == catalog["_title"]) & (p["artist"] == catalog["_artist"]), "inner")
    distinct = joined.select(*FACT_COLUMNS).distinct()
    return dense_ids(distinct, "songplay_id", start=0).select("songplay_id", *FACT_COLUMNS)


def song_lookup(songs: DataFrame) -> DataFrame:
    """One catalog answer per (title, artist name, duration as decimal(18,5)).

    The lowest song id among the candidates, and the lowest artist id among candidates
    with that song id: the row a keyed lookup of the first match returns.
    """
    keyed = songs.select(
        "title",
        "artist_name",
        F.col("duration").cast("decimal(18,5)").alias("duration"),
        "song_id",
        "artist_id",
    )
    per_song = keyed.groupBy("title", "artist_name", "duration", "song_id").agg(F.min("artist_id").alias("artist_id"))
    return per_song.groupBy("title", "artist_name", "duration").agg(
        F.min_by(F.struct("song_id", "artist_id"), F.col("song_id")).alias("hit")
    ).select("title", "artist_name", "duration", "hit.song_id", "hit.artist_id")


def fact_row(log: DataFrame, songs: DataFrame) -> DataFrame:
    """One row per play that has an exact (title, artist, duration) catalog match; ids 1..n."""
    lookup = song_lookup(songs)
    p = _play_columns(plays(log), epoch_millis("ts")).withColumn("_dur", F.col("length").cast("decimal(18,5)"))
    cond = (
        (p["song"] == lookup["title"])
        & (p["artist"] == lookup["artist_name"])
        & (p["_dur"] == lookup["duration"])
    )
    joined = p.join(lookup, cond, "inner").select(*FACT_COLUMNS)
    return dense_ids(joined, "songplay_id", start=1).select("songplay_id", *FACT_COLUMNS)


def first_per_key(df: DataFrame, key: list[str], order) -> DataFrame:
    """The first row per key in ``order`` (a keyed min_by, combined before the shuffle).

    Rows tied on ``order`` are told apart by their own values, so the pick is the same
    however rows are split over tasks.
    """
    others = [c for c in df.columns if c not in key]
    return (
        df.groupBy(*key)
        .agg(F.min_by(F.struct(*others), F.struct(order, F.struct(*others))).alias("_r"))
        .select(*key, *[F.col(f"_r.{c}").alias(c) for c in others])
    )


def last_per_key(df: DataFrame, key: list[str], order) -> DataFrame:
    """The last row per key in ``order``; ties go to the greatest row values."""
    others = [c for c in df.columns if c not in key]
    return (
        df.groupBy(*key)
        .agg(F.max_by(F.struct(*others), F.struct(order, F.struct(*others))).alias("_r"))
        .select(*key, *[F.col(f"_r.{c}").alias(c) for c in others])
    )


# ---------------------------------------------------------------- analytics


def exact_sum(c):
    """Sum of seconds as a decimal, returned as a double.

    Adding doubles gives last-digit differences depending on how rows are split over
    tasks; play lengths carry a few decimals, so a decimal sum is exact and the result
    is the same for any partitioning.
    """
    return F.sum(c.cast("decimal(30,10)")).cast("double")


def plays_by_song_level(fact: DataFrame) -> DataFrame:
    """Which songs are users listening to: fact rows per (song, level); NULL song groups misses."""
    return fact.groupBy(F.col("songid").alias("song_id"), "level").agg(F.count(F.lit(1)).alias("plays"))


def top_songs_per_month(fact: DataFrame, k: int = 10) -> DataFrame:
    """The k most played songs of each month, ties at the cut kept (rank <= k)."""
    counts = (
        fact.where(F.col("songid").isNotNull())
        .groupBy(month_start("start_time").alias("month"), F.col("songid").alias("song_id"))
        .agg(F.count(F.lit(1)).alias("plays"))
    )
    w = Window.partitionBy("month").orderBy(F.col("plays").desc())
    return counts.withColumn("rank", F.rank().over(w)).where(F.col("rank") <= k)


def play_hash_key_repeats(log: DataFrame) -> DataFrame:
    """Content-hash play ids shared by more than one play."""
    ids = plays(log).select(play_hash("sessionId", epoch_seconds("ts")).alias("playid"))
    return ids.groupBy("playid").agg(F.count(F.lit(1)).alias("occurrences")).where(F.col("occurrences") > 1)


def song_match_rate(log: DataFrame, songs: DataFrame) -> DataFrame:
    """Plays and plays resolved to a catalog song, per month and matching rule.

    The catalog is reduced to one row per (title, artist) holding the set of its
    durations, so a single join answers all three rules without fanning out.
    """
    catalog = songs.groupBy(F.col("title").alias("_title"), F.col("artist_name").alias("_artist")).agg(
        F.collect_set("duration").alias("_durs")
    )
    p = plays(log).select(month_start(epoch_date("ts")).alias("month"), "song", "artist", "length")
    j = p.join(catalog, (p["song"] == catalog["_title"]) & (p["artist"] == catalog["_artist"]), "left")
    by_title = j["_durs"].isNotNull()
    by_duration = F.coalesce(F.array_contains("_durs", F.col("length")), F.lit(False))
    by_rounded = F.coalesce(
        F.exists("_durs", lambda d: F.round(d, 0) == F.round(F.col("length"), 0)), F.lit(False)
    )
    monthly = j.groupBy("month").agg(
        F.count(F.lit(1)).alias("plays"),
        F.count_if(by_title).alias("m1"),
        F.count_if(by_duration).alias("m2"),
        F.count_if(by_rounded).alias("m3"),
    )
    return monthly.select(
        "month",
        F.expr(
            "stack(3, 'title_artist', plays, m1, 'title_artist_duration', plays, m2, "
            "'title_artist_rounded', plays, m3) as (rule, plays, matched)"
        ),
    )


def session_summary(log: DataFrame) -> DataFrame:
    """Owner, span, events, plays, distinct songs and seconds played per session.

    Exact repeated rows count once. The owner is the session's integer user id when all
    its non-blank ids agree, else NULL.
    """
    rows = log.distinct()
    uid = user_id_int()
    play = is_play()
    agg = rows.groupBy(F.col("sessionId").alias("session_id")).agg(
        F.min(uid).alias("_umin"),
        F.max(uid).alias("_umax"),
        F.count(F.lit(1)).alias("events"),
        F.count_if(play).alias("plays"),
        F.count_distinct(F.when(play, F.struct("song", "artist"))).alias("distinct_songs"),
        F.min("ts").alias("_tmin"),
        F.max("ts").alias("_tmax"),
        F.coalesce(exact_sum(F.when(play, F.col("length"))), F.lit(0.0)).alias("seconds_played"),
    )
    return agg.select(
        "session_id",
        F.when(F.col("_umin") == F.col("_umax"), F.col("_umin")).alias("user_id"),
        "events",
        "plays",
        "distinct_songs",
        epoch_millis("_tmin").alias("started_at"),
        epoch_millis("_tmax").alias("ended_at"),
        "seconds_played",
    )


def daily_listening_by_level(log: DataFrame) -> DataFrame:
    """Plays, distinct listeners and minutes played per UTC day and level."""
    return (
        plays(log)
        .groupBy(epoch_date("ts").alias("day"), "level")
        .agg(
            F.count(F.lit(1)).alias("plays"),
            F.count_distinct(F.when(has_user(), F.col("userId"))).alias("listeners"),
            (exact_sum(F.col("length")) / F.lit(60.0)).alias("minutes"),
        )
    )


def approx_play_length_quantiles(log: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 95th percentile of play length per month and level.

    ``percentile_approx`` keeps a bounded sketch per group, so the cost does not grow with
    the group; rank error is at most 1/accuracy of the group size.
    """
    p = plays(log).where(F.col("length").isNotNull())
    q = p.groupBy(month_start(epoch_date("ts")).alias("month"), "level").agg(
        F.count(F.lit(1)).alias("plays"),
        F.percentile_approx("length", [0.5, 0.95], accuracy).alias("_q"),
    )
    return q.select("month", "level", "plays", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p95"))


def approx_song_listeners(log: DataFrame, rsd: float = 0.02) -> DataFrame:
    """Exact plays and HyperLogLog++ estimated distinct listeners per (song, artist).

    With a relative standard deviation of 2% about 95% of estimates fall within 4% of the
    true count, and each group's sketch stays near 3 KB however many plays it has. Plays are
    counted per listener first and then dealt by song to as many tasks as the log's size asks for,
    so a task has the sketches of its own songs only.
    """
    p = plays(log).where(has_user()).groupBy("song", "artist", "userId").agg(F.count(F.lit(1)).alias("plays"))
    return p.repartition(bucket_count(log), "song", "artist").groupBy("song", "artist").agg(
        F.sum("plays").alias("plays"),
        F.approx_count_distinct("userId", rsd).alias("listeners"),
    )


def late_event_audit(log: DataFrame) -> DataFrame:
    """Per log file: rows, rows delivered after their event day, and the largest delay in days."""
    f = log.select("source_file", file_date().alias("file_date"), epoch_date("ts").alias("event_date"))
    late = F.col("file_date") > F.col("event_date")
    return f.groupBy("source_file", "file_date").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(late).alias("late_rows"),
        F.coalesce(F.max(F.when(late, F.datediff("file_date", "event_date"))), F.lit(0)).alias("max_days_late"),
    )


def dedupe_records(log: DataFrame, file_col: str = "source_file") -> DataFrame:
    """One row per distinct record (all columns but the file), with its first file and copy count."""
    cols = [c for c in log.columns if c != file_col]
    return log.groupBy(*cols).agg(F.min(file_col).alias("first_file"), F.count(F.lit(1)).alias("copies"))


def event_log_dedupe(log: DataFrame) -> DataFrame:
    d = dedupe_records(log)
    return d.select(
        "ts",
        F.col("sessionId").alias("session_id"),
        F.col("itemInSession").alias("item_in_session"),
        F.col("userId").alias("user_id"),
        "page",
        "song",
        "artist",
        "first_file",
        "copies",
    )


def key_sparse(log: DataFrame) -> DataFrame:
    """Every play with a unique, non-consecutive 64-bit id."""
    p = plays(log).select("ts", F.col("sessionId").alias("session_id"))
    return sparse_ids(p, "songplay_id").select("songplay_id", "ts", "session_id")


# Declared widths, in UTF-8 bytes, of the staged event text columns.
EVENT_TEXT_WIDTHS = {"song": 256, "artist": 256, "location": 64, "user_agent": 128}


def truncate_to_width(log: DataFrame, widths: dict[str, int] = EVENT_TEXT_WIDTHS) -> DataFrame:
    src = {"song": "song", "artist": "artist", "location": "location", "user_agent": "userAgent"}
    return log.select(
        "ts",
        F.col("sessionId").alias("session_id"),
        F.col("itemInSession").alias("item_in_session"),
        *[truncate_utf8(src[c], w).alias(c) for c, w in widths.items()],
    )


def user_level_history(log: DataFrame, bucket_ms: int = 3_600_000) -> DataFrame:
    """Validity intervals of each user's subscription level.

    A stretch starts at a row whose level differs from the user's previous row and ends
    where the next stretch starts. Both neighbour lookups run per (user, time bucket) with
    a small per-bucket carry (:func:`starloom.operators.ordered.with_neighbor`), so a user
    with a huge share of events never lands in one task. The log rows are shuffled once;
    the change points are checkpointed before the second lookup.
    """
    rows = log.where(has_user()).select(
        user_id_int().alias("user_id"),
        "level",
        "ts",
        "sessionId",
        "itemInSession",
        F.floor(F.col("ts") / F.lit(bucket_ms)).alias("_b"),
    )
    order = ["ts", "sessionId", "itemInSession", "level"]
    marked = with_neighbor(rows, ["user_id"], "_b", order, "level", "_prev", "previous")
    starts = marked.where(F.col("_prev").isNull() | (F.col("_prev") != F.col("level"))).drop("_prev")
    # the change points feed both sides of the next lookup; checkpointing them (a small
    # table) to the shared folder keeps the log rows from being shuffled a second time
    checkpoint_root(log.sparkSession)
    starts = starts.checkpoint(eager=True)
    closed = with_neighbor(starts, ["user_id"], "_b", order, "ts", "_next_ts", "next")
    return closed.select(
        "user_id",
        "level",
        epoch_millis("ts").alias("valid_from"),
        epoch_millis("_next_ts").alias("valid_to"),
        F.col("_next_ts").isNull().alias("is_current"),
    )


# ---------------------------------------------------------------- event extract and lookups

EXTRACT_COLUMNS = [
    "artist",
    "firstName",
    "gender",
    "itemInSession",
    "lastName",
    "length",
    "level",
    "location",
    "sessionId",
    "song",
    "userId",
]


def event_extract(log: DataFrame, with_order: bool = False) -> DataFrame:
    """Events that name an artist, reduced to the eleven columns the lookups use."""
    cols = EXTRACT_COLUMNS + (["ts", "source_file"] if with_order else [])
    return log.where(has_artist()).select(*cols)


def _latest_events(log: DataFrame, key: dict, columns: dict) -> DataFrame:
    """One event per ``key``: the latest by time and file, ties going to the greatest values."""
    latest = F.struct("ts", "source_file", "artist", "song", "length", "firstName", "lastName")
    named = [c.alias(n) for n, c in (key | columns).items()]
    e = event_extract(log, with_order=True).select(*named, latest.alias("_latest"))
    return last_per_key(e, list(key), F.col("_latest")).drop("_latest")


def session_items(log: DataFrame) -> DataFrame:
    """Query-first table keyed by (session_id, item_in_session); the latest delivery wins."""
    return _latest_events(
        log,
        {"session_id": F.col("sessionId"), "item_in_session": F.col("itemInSession")},
        {"artist": F.col("artist"), "song_title": F.col("song"), "song_length": F.col("length").cast("float")},
    )


def user_sessions(log: DataFrame) -> DataFrame:
    """Query-first table keyed by (user_id, session_id, item_in_session); latest delivery wins."""
    return _latest_events(
        log,
        {"user_id": user_id_int(), "session_id": F.col("sessionId"), "item_in_session": F.col("itemInSession")},
        {"artist_name": F.col("artist"), "song_title": F.col("song"),
         "user_first_name": F.col("firstName"), "user_last_name": F.col("lastName")},
    )


def song_listeners(log: DataFrame) -> DataFrame:
    """Query-first table keyed by (song_title, user_id); latest delivery wins."""
    return _latest_events(
        log,
        {"song_title": F.col("song"), "user_id": user_id_int()},
        {"user_first_name": F.col("firstName"), "user_last_name": F.col("lastName")},
    )


HISTORY_ANSWER = """
    asked_by int, question int, item_in_session int, user_id int, artist string, song_title string,
    song_length float, user_first_name string, user_last_name string"""


def history_requests(events: DataFrame) -> DataFrame:
    """Each listener asks about the session, position and title of their first titled event."""
    first = F.min_by(
        F.struct(F.col("sessionId").alias("session_id"), F.col("itemInSession").alias("item_in_session"),
                 F.col("song").alias("song_title")),
        F.struct("ts", "sessionId", "itemInSession", "song"),
    )
    asked = events.where(F.col("song").isNotNull() & user_id_int().isNotNull())
    return asked.groupBy(user_id_int().alias("asked_by")).agg(first.alias("_r")).select("asked_by", "_r.*")


def history_answers(requests: DataFrame, items: DataFrame, sessions: DataFrame, listeners: DataFrame) -> DataFrame:
    """Answer all requests at once, each question from its own query-first table.

    1: the play at that session position; 2: the listener's whole session; 3: everyone who heard
    that title. Columns that a question does not ask for are NULL.
    """
    at = requests.select("asked_by", "session_id", "item_in_session")
    one = at.join(items, ["session_id", "item_in_session"]).withColumn("question", F.lit(1))
    own = requests.select("asked_by", "session_id", F.col("asked_by").alias("user_id"))
    two = own.join(sessions, ["user_id", "session_id"]).withColumn("question", F.lit(2))
    two = two.withColumnRenamed("artist_name", "artist").drop("user_id")
    # Many ask about a popular title, and each gets all its listeners.
    heard = join_in_blocks(requests.select("asked_by", "song_title"), listeners.where(F.col("user_id").isNotNull()), "song_title")
    three = heard.withColumn("question", F.lit(3)).drop("song_title")
    columns = [c.split() for c in HISTORY_ANSWER.split(",")]

    def answer(df: DataFrame) -> DataFrame:
        return df.select(*[(F.col(n) if n in df.columns else F.lit(None)).cast(t).alias(n) for n, t in columns])

    return answer(one).unionByName(answer(two)).unionByName(answer(three))


def lookup_session_item(items: DataFrame, session_id: int, item_in_session: int) -> DataFrame:
    """Artist, title and length of the play at one session position (at most one row)."""
    return items.where(
        (F.col("session_id") == F.lit(session_id)) & (F.col("item_in_session") == F.lit(item_in_session))
    ).select("artist", "song_title", "song_length")


def lookup_session_playlist(sessions: DataFrame, user_id: int, session_id: int) -> DataFrame:
    """One user's session in play order, with the listener's name."""
    return (
        sessions.where((F.col("user_id") == F.lit(user_id)) & (F.col("session_id") == F.lit(session_id)))
        .select("item_in_session", "artist_name", "song_title", "user_first_name", "user_last_name")
        .orderBy("item_in_session")
    )


def lookup_song_listeners(listeners: DataFrame, song_title: str) -> DataFrame:
    """Every user who played a title, one name per user id, by user id."""
    return (
        listeners.where((F.col("song_title") == F.lit(song_title)) & F.col("user_id").isNotNull())
        .select("user_id", "user_first_name", "user_last_name")
        .orderBy("user_id")
    )


def plays_by_hour_weekday(fact: DataFrame) -> DataFrame:
    """Plays and distinct listeners per hour of day and weekday (Sunday=0) over the play fact."""
    return fact.groupBy(
        F.hour("start_time").alias("hour"), (F.dayofweek("start_time") - 1).alias("weekday")
    ).agg(F.count(F.lit(1)).alias("plays"), F.count_distinct("userid").alias("listeners"))


def artist_reach(fact: DataFrame) -> DataFrame:
    """Per matched artist: plays, distinct listeners, distinct songs and the paid share of plays."""
    return (
        fact.where(F.col("artistid").isNotNull())
        .groupBy(F.col("artistid").alias("artist_id"))
        .agg(
            F.count(F.lit(1)).alias("plays"),
            F.count_distinct("userid").alias("listeners"),
            F.count_distinct("songid").alias("songs"),
            (F.count_if(F.col("level") == "paid") / F.count(F.lit(1))).alias("paid_share"),
        )
    )


def listener_retention(log: DataFrame) -> DataFrame:
    """Per week in which listeners first played: how many of them play in each later week."""
    week = F.to_date(F.date_trunc("week", epoch_millis("ts")))
    active = plays(log).where(has_user()).select(user_id_int().alias("user_id"), week.alias("week")).distinct()
    # one row per user and week, so both windows stay small
    first = F.min("week").over(Window.partitionBy("user_id"))
    counts = (
        active.withColumn("cohort_week", first)
        .groupBy("cohort_week", (F.datediff("week", "cohort_week") / 7).cast("int").alias("weeks_after"))
        .agg(F.count(F.lit(1)).alias("listeners"))
    )
    return counts.withColumn("cohort_size", F.max("listeners").over(Window.partitionBy("cohort_week")))


def unmatched_play_candidates(log: DataFrame, songs: DataFrame) -> DataFrame:
    """The catalog song nearest in length for each song played that the hourly fact leaves unmatched.

    Titles and artists are compared without surrounding spaces and case. Plays are counted per
    song before the joins, so a song played by everyone is one row in them.
    """
    played = ["song", "artist", "length"]
    counts = plays(log).groupBy(*played).agg(F.count(F.lit(1)).alias("plays"))
    named = songs.where(F.col("song_id").isNotNull())
    exact = named.select(
        F.col("title").alias("song"), F.col("artist_name").alias("artist"), F.round("duration", 0).alias("_seconds")
    )
    same = [counts["song"] == exact["song"], counts["artist"] == exact["artist"], F.round("length", 0) == exact["_seconds"]]
    missed = counts.join(exact, same, "left_anti")
    loose = lambda c: F.lower(F.trim(F.col(c)))
    near = named.select(loose("title").alias("_title"), loose("artist_name").alias("_artist"), "duration", "song_id")
    pairs = missed.join(near, (loose("song") == near["_title"]) & (loose("artist") == near["_artist"]), "left")
    gap = F.round(F.abs(F.col("duration") - F.col("length")), 5)
    best = F.min_by(F.struct("song_id", gap.alias("length_gap")), F.struct(gap.isNull(), gap, F.col("song_id")))
    return pairs.groupBy(*played, "plays").agg(best.alias("_best")).select(*played, "plays", "_best.*")
