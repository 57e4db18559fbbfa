"""Music jobs: read the raw song catalog and event log, build and check the star, answer queries.

Each job takes ``(spark, tables_dir)``, where ``tables_dir`` holds ``song_records`` and
``listen_log`` as Parquet, and returns a DataFrame. Jobs that load tables write them under
the session's shared checkpoint folder and return what they read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from starloom.functions.time import date_parts, epoch_millis
from starloom.operators import quality
from starloom.operators.relational import sql_over
from starloom.plans import companions, listening, music
from starloom.plans.events import file_date
from starloom.session import prepare, scratch_path
from starloom.sinks.files import (
    current_path,
    load_days,
    load_replace,
    read_csv_quoted,
    read_current,
    read_days,
    read_parquet,
    write_csv_quoted,
)
from starloom.sources.staging import stage_event_frame, stage_song_frame
from starloom.sources.tables import read_table

LOG_COLUMNS = [
    "artist", "auth", "firstName", "gender", "itemInSession", "lastName", "length", "level", "location",
    "method", "page", "registration", "sessionId", "song", "status", "ts", "userAgent", "userId", "source_file",
]


def _log(spark: SparkSession, d: str) -> DataFrame:
    return read_table(spark, d, "listen_log")


def _songs(spark: SparkSession, d: str) -> DataFrame:
    return read_table(spark, d, "song_records")


# ------------------------------------------------------------ dimensions and facts


def dim_songs(spark, d):
    """Songs dimension: each distinct song record with a song id (a re-delivered file adds nothing)."""
    prepare(spark)
    return music.dim_songs(_songs(spark, d))


def dim_artists(spark, d):
    """Artists dimension: each distinct artist record with an artist id, as name, location, coordinates."""
    prepare(spark)
    return music.dim_artists(_songs(spark, d))


def dim_users_distinct(spark, d):
    """Users dimension as distinct snapshots among plays; a user who changed level appears per level."""
    prepare(spark)
    return music.dim_users_distinct(_log(spark, d))


def dim_users_current(spark, d):
    """Users dimension, one row per user: identity from the first play, level from the latest."""
    prepare(spark)
    return music.dim_users_current(_log(spark, d))


def dim_time(spark, d):
    """Time dimension: calendar parts of every distinct event second (all pages), weekday Sunday=0."""
    prepare(spark)
    return music.dim_time(_log(spark, d), weekday="sunday0")


def hourly_fact(spark, d):
    """The hourly load's play fact, computed without writing."""
    prepare(spark)
    return music.fact_hourly(_log(spark, d), _songs(spark, d))


def plays_by_song_level(spark, d):
    """Which songs are users listening to, by subscription level."""
    return music.plays_by_song_level(hourly_fact(spark, d))


def top_songs_per_month(spark, d):
    """The ten most played matched songs of each month, ties at the cut kept."""
    return music.top_songs_per_month(hourly_fact(spark, d), 10)


def plays_by_hour_weekday(spark, d):
    """When do people listen: plays and listeners per hour of day and weekday."""
    return music.plays_by_hour_weekday(hourly_fact(spark, d))


def artist_reach(spark, d):
    """How far each artist reaches: plays, listeners, songs and the paid share."""
    return music.artist_reach(hourly_fact(spark, d))


def listener_retention(spark, d):
    """How many listeners of each starting week still play in the weeks that follow."""
    prepare(spark)
    return music.listener_retention(_log(spark, d))


def song_feedback(spark, d):
    """How listeners judge each song, reactions credited to the song that was playing."""
    prepare(spark)
    return listening.song_feedback(_log(spark, d))


def level_change_effect(spark, d):
    """How much a user listens before and after each move between the free and the paid level."""
    prepare(spark)
    return listening.level_change_effect(_log(spark, d))


def unmatched_play_candidates(spark, d):
    """The nearest catalog song for each play that the exact match leaves without one."""
    prepare(spark)
    return music.unmatched_play_candidates(_log(spark, d), _songs(spark, d))


#: The key that orders each star table.
STAR_KEYS = {"songplays": "playid", "users": "user_id", "songs": "song_id", "artists": "artist_id", "time": "start_time"}


def star_preview(spark: SparkSession, d: str, rows: int = 5) -> DataFrame:
    """The first rows of each star table by its key, as text, from SQL over the tables by name."""
    prepare(spark)
    log, songs = _log(spark, d), _songs(spark, d)
    tables = {
        "songplays": music.fact_hourly(log, songs),
        "users": music.dim_users_current(log),
        "songs": music.dim_songs(songs),
        "artists": music.dim_artists(songs),
        "time": music.dim_time(log, weekday="sunday0"),
    }
    statement = """
        SELECT '{table}' AS table_name, CAST(row_number() OVER (ORDER BY {key} NULLS LAST) AS INT) AS position,
               CAST({key} AS STRING) AS row_key, to_json(struct(*), map('ignoreNullFields', 'false')) AS row_json
        FROM (SELECT * FROM {table} ORDER BY {key} NULLS LAST LIMIT :rows)"""
    parts = [sql_over(spark, statement.format(table=t, key=k), tables, {"rows": rows}) for t, k in STAR_KEYS.items()]
    return quality.union_reports(parts)


def song_companions(spark, d):
    """For each song the ten songs most often played in the same sessions, to recommend from."""
    prepare(spark)
    return companions.song_companions(_log(spark, d))


def play_hash_key_repeats(spark, d):
    """Content-hash play ids shared by several plays, which a key check must catch."""
    prepare(spark)
    return music.play_hash_key_repeats(_log(spark, d))


def song_match_rate(spark, d):
    """Plays resolved to a catalog song per month under three matching rules."""
    prepare(spark)
    return music.song_match_rate(_log(spark, d), _songs(spark, d))


def session_summary(spark, d):
    """Per session: owner, span, events, plays, distinct songs and seconds played."""
    prepare(spark)
    return music.session_summary(_log(spark, d))


def daily_listening_by_level(spark, d):
    """Daily plays, distinct listeners and minutes played, split by free and paid level."""
    prepare(spark)
    return music.daily_listening_by_level(_log(spark, d))


def approx_play_length_quantiles(spark, d):
    """Approximate median and 95th percentile of play length per month and level."""
    prepare(spark)
    return music.approx_play_length_quantiles(_log(spark, d))


def approx_song_listeners(spark, d):
    """Exact plays and estimated distinct listeners per song, for logs too large to count exactly."""
    prepare(spark)
    return music.approx_song_listeners(_log(spark, d))


def late_event_audit(spark, d):
    """Per log file: rows, rows delivered after their event day and the largest delay in days."""
    prepare(spark)
    return music.late_event_audit(_log(spark, d))


def event_log_dedupe(spark, d):
    """One row per distinct event record with its first file and number of copies."""
    prepare(spark)
    return music.event_log_dedupe(_log(spark, d))


def key_sparse(spark, d):
    """Every play with a unique, non-consecutive 64-bit id assigned without a shuffle."""
    prepare(spark)
    return music.key_sparse(_log(spark, d))


def truncate_to_width(spark, d):
    """Event text cut to the staged column widths in UTF-8 bytes on character boundaries."""
    prepare(spark)
    return music.truncate_to_width(_log(spark, d))


def user_level_history(spark, d):
    """Each user's subscription level as validity intervals, one row per unchanged stretch."""
    prepare(spark)
    return music.user_level_history(_log(spark, d))


def check_not_null(spark, d):
    """NULL count of every raw event-log column, one pass."""
    prepare(spark)
    return quality.check_not_null(_log(spark, d), "listen_log")


# ------------------------------------------------------------ loads that write tables

SONGPLAYS_SCHEMA = StructType(
    [
        StructField("songplay_id", LongType()),
        StructField("start_time", TimestampNTZType()),
        StructField("user_id", IntegerType()),
        StructField("level", StringType()),
        StructField("song_id", StringType()),
        StructField("artist_id", StringType()),
        StructField("session_id", IntegerType()),
        StructField("location", StringType()),
        StructField("user_agent", StringType()),
        StructField("year", IntegerType()),
        StructField("month", IntegerType()),
    ]
)


def lake_star_load(
    spark: SparkSession, d: str, out: str | None = None, songs_partition_by: tuple[str, ...] = ("year", "artist_id")
) -> DataFrame:
    """Build the five-table star from the raw inputs and write it as partitioned Parquet.

    songs by ``songs_partition_by`` (year and artist by default), time and songplays by
    (year, month); users and artists plain. A rerun with the same ``out`` replaces every table
    and never appends. Returns the songplays table as written.

    Partitioning songs by artist makes one small file per artist and year; for a large
    catalog pass ``songs_partition_by=("year",)``.
    """
    prepare(spark)
    out = out or scratch_path(spark, "lake-star")
    log, songs = _log(spark, d), _songs(spark, d)
    load_replace(
        songs.where(F.col("song_id").isNotNull()).select("song_id", "title", "artist_id", "year", "duration"),
        f"{out}/songs",
        partition_by=list(songs_partition_by),
        many_folders=True,
    )
    load_replace(music.dim_artists(songs), f"{out}/artists")
    load_replace(music.dim_users_distinct(log).where(F.col("user_id").isNotNull()), f"{out}/users")
    _store_songplays(log, songs, out)
    plays_time = music.plays(log).select(epoch_millis("ts").alias("start_time"))
    load_replace(plays_time.select("start_time", *date_parts("start_time", "sunday1")), f"{out}/time", partition_by=["year", "month"])
    return read_songplays(spark, f"{out}/songplays")


def _store_songplays(log: DataFrame, songs: DataFrame, out: str) -> None:
    load_replace(music.fact_lake(log, songs), f"{out}/songplays", partition_by=["year", "month"])


def read_songplays(spark: SparkSession, root: str, year: int | None = None, month: int | None = None) -> DataFrame:
    """Read the stored year/month partitioned songplays table; partition filters prune folders."""
    df = read_parquet(spark, current_path(spark, root), SONGPLAYS_SCHEMA).select(*SONGPLAYS_SCHEMA.fieldNames())
    if year is not None:
        df = df.where(F.col("year") == F.lit(year))
    if month is not None:
        df = df.where(F.col("month") == F.lit(month))
    return df


def partitioned_plays_read(spark: SparkSession, d: str, year: int = 2018, month: int = 11) -> DataFrame:
    """Write the lake songplays table, then read back one month of it by partition."""
    prepare(spark)
    out = scratch_path(spark, "lake-star")
    _store_songplays(_log(spark, d), _songs(spark, d), out)
    return read_songplays(spark, f"{out}/songplays", year, month)


def warehouse_star_load(spark: SparkSession, d: str, out: str | None = None) -> DataFrame:
    """Stage events and songs into typed tables, then build the star set-based.

    The staged tables are written once and every dimension and the fact read them, so the
    raw input is parsed once. Returns the fact with dense ids from 0.
    """
    prepare(spark)
    out = out or scratch_path(spark, "warehouse-star")
    events, event_rejects = stage_event_frame(_log(spark, d))
    staged_songs, song_rejects = stage_song_frame(_songs(spark, d))
    load_replace(event_rejects, f"{out}/rejected_events")
    load_replace(song_rejects, f"{out}/rejected_songs")
    load_replace(events, f"{out}/staging_events")
    load_replace(staged_songs, f"{out}/staging_songs")
    ev = read_current(spark, f"{out}/staging_events")
    so = read_current(spark, f"{out}/staging_songs")
    # the music plans work on raw field names; present the staged columns under them
    log = ev.select(
        "artist",
        F.col("first_name").alias("firstName"),
        F.col("last_name").alias("lastName"),
        "gender",
        F.col("item_in_session").alias("itemInSession"),
        "length",
        "level",
        "location",
        "page",
        F.col("session_id").alias("sessionId"),
        "song",
        "ts",
        F.col("user_agent").alias("userAgent"),
        F.col("user_id").cast("string").alias("userId"),
    )
    songs = so.select(
        "song_id",
        "title",
        "artist_id",
        "year",
        F.col("duration").cast("double").alias("duration"),
        "artist_name",
        "artist_location",
        F.col("artist_latitude").cast("double").alias("artist_latitude"),
        F.col("artist_longitude").cast("double").alias("artist_longitude"),
    )
    fact = music.fact_warehouse(log, songs)
    load_replace(fact, f"{out}/songplays")
    load_replace(music.dim_users_distinct(log).where(F.col("user_id").isNotNull()), f"{out}/users")
    load_replace(music.dim_songs(songs), f"{out}/songs")
    load_replace(music.dim_artists(songs), f"{out}/artists")
    load_replace(music.dim_time(log, "sunday0"), f"{out}/time")
    return read_current(spark, f"{out}/songplays")


def hourly_star_load(spark: SparkSession, d: str, out: str | None = None) -> DataFrame:
    """The scheduled load: stage, load the fact first, replace the dimensions, check all.

    Every table is replaced, so a rerun over the same files adds no rows. The run
    fails (after the report is written) when any table is empty.
    """
    prepare(spark)
    out = out or scratch_path(spark, "hourly-star")
    log, songs = _log(spark, d), _songs(spark, d)
    load_replace(log.select(*LOG_COLUMNS), f"{out}/staging_events")
    load_replace(songs, f"{out}/staging_songs")
    log = read_current(spark, f"{out}/staging_events")
    songs = read_current(spark, f"{out}/staging_songs")
    load_replace(music.fact_hourly(log, songs), f"{out}/songplays")
    fact = read_current(spark, f"{out}/songplays")
    load_replace(music.dim_users_distinct(log), f"{out}/users")
    load_replace(music.dim_songs(songs), f"{out}/songs")
    load_replace(music.dim_artists(songs), f"{out}/artists")
    load_replace(music.time_rows(fact, "sunday0"), f"{out}/time")
    tables = ["songplays", "users", "songs", "artists", "time"]
    report = quality.union_reports(
        [quality.check_not_empty(read_current(spark, f"{out}/{t}"), t) for t in tables]
    )
    load_replace(report, f"{out}/quality_report")
    quality.raise_on_failure(read_current(spark, f"{out}/quality_report"))
    return fact


def load_play_days(log: DataFrame, songs: DataFrame, out: str) -> None:
    """Load the hourly play fact of every log file in ``log``, kept at ``out`` under its file's date.

    The dates that ``log`` covers are replaced. Late plays belong to the date of their file.
    """
    log = log.withColumn("file_date", file_date())
    load_days(music.fact_hourly(log, songs, ("file_date",)), out, "file_date", log.select("file_date"))


def reload_play_day(log: DataFrame, songs: DataFrame, out: str, day: str) -> DataFrame:
    """Load one file date again from ``log``, after its file was delivered anew.

    Returns each file date's number of fact rows before and after, 0 where it has none.
    """
    spark = log.sparkSession
    before = read_days(spark, out, "file_date")
    load_play_days(log.where(file_date() == F.lit(day).cast("date")), songs, out)
    after = read_days(spark, out, "file_date")
    both = before.select("file_date", F.lit(1).alias("old"), F.lit(0).alias("new")).unionAll(
        after.select("file_date", F.lit(0), F.lit(1))
    )
    return both.groupBy("file_date").agg(F.sum("old").alias("rows_before"), F.sum("new").alias("rows_after")).withColumn(
        "reloaded", F.col("file_date").eqNullSafe(F.lit(day).cast("date"))
    )


def row_star_load(spark: SparkSession, d: str, out: str | None = None) -> DataFrame:
    """Per-play song lookup and per-user upserts, rewritten as joins and keyed aggregations."""
    prepare(spark)
    out = out or scratch_path(spark, "row-star")
    log, songs = _log(spark, d), _songs(spark, d)
    order = F.struct("source_file")
    first_song = music.first_per_key(
        songs.where(F.col("song_id").isNotNull()).select("song_id", "title", "artist_id", "year", "duration", "source_file"),
        ["song_id"],
        order,
    ).drop("source_file")
    first_artist = music.first_per_key(
        songs.where(F.col("artist_id").isNotNull()).select(
            "artist_id",
            F.col("artist_name").alias("name"),
            F.col("artist_location").alias("location"),
            F.col("artist_latitude").alias("latitude"),
            F.col("artist_longitude").alias("longitude"),
            "source_file",
        ),
        ["artist_id"],
        order,
    ).drop("source_file")
    load_replace(first_song, f"{out}/songs")
    load_replace(first_artist, f"{out}/artists")
    load_replace(music.dim_users_current(log), f"{out}/users")
    fact = music.fact_row(log, songs)
    load_replace(fact, f"{out}/songplays")
    played = music.plays(log).select(epoch_millis("ts").alias("start_time"))
    load_replace(music.time_rows(played, "monday0"), f"{out}/time")
    return read_current(spark, f"{out}/songplays")


def table_quality_report(spark: SparkSession, d: str, fail: bool = False) -> DataFrame:
    """Every quality check over the hourly music star, all tables reported together.

    With ``fail=True`` the run raises after the report is written when any check failed.
    """
    prepare(spark)
    log, songs = _log(spark, d), _songs(spark, d)
    out = scratch_path(spark, "music-quality")
    load_replace(music.fact_hourly(log, songs), f"{out}/songplays")
    fact = read_current(spark, f"{out}/songplays")
    tables = {
        "songplays": (fact, ["playid"]),
        "users": (music.dim_users_distinct(log), ["user_id"]),
        "songs": (music.dim_songs(songs), ["song_id"]),
        "artists": (music.dim_artists(songs), ["artist_id"]),
        "time": (music.time_rows(fact, "sunday0"), ["start_time"]),
    }
    parts = [quality.check_keyed_table(df, name, key) for name, (df, key) in tables.items()]
    load_replace(quality.union_reports(parts), f"{out}/report")
    report = read_current(spark, f"{out}/report")
    return quality.raise_on_failure(report) if fail else report


# ------------------------------------------------------------ event extract and query-first tables

EXTRACT_SCHEMA = StructType(
    [
        StructField("artist", StringType()),
        StructField("firstName", StringType()),
        StructField("gender", StringType()),
        StructField("itemInSession", IntegerType()),
        StructField("lastName", StringType()),
        StructField("length", DoubleType()),
        StructField("level", StringType()),
        StructField("location", StringType()),
        StructField("sessionId", IntegerType()),
        StructField("song", StringType()),
        StructField("userId", StringType()),
    ]
)


def event_csv_extract(spark: SparkSession, d: str, out: str | None = None) -> DataFrame:
    """Events naming an artist, eleven columns, written as fully quoted CSV with a header.

    Returns the rows read back from the written CSV.
    """
    prepare(spark)
    out = out or scratch_path(spark, "event-extract")
    write_csv_quoted(music.event_extract(_log(spark, d)), out)
    return read_csv_quoted(spark, out, EXTRACT_SCHEMA)


#: Per query-first table: how it is built, its partition key and its clustering key.
QUERY_FIRST = {
    "session_items": (music.session_items, ["session_id"], ["item_in_session"]),
    "user_sessions": (music.user_sessions, ["user_id", "session_id"], ["item_in_session"]),
    "song_listeners": (music.song_listeners, ["song_title"], ["user_id"]),
}


def store_query_first(log: DataFrame, name: str, out: str) -> DataFrame:
    """Replace one query-first table under ``out`` and return it as stored.

    Rows are rebalanced on the partition key (rows of a key stay together unless one key is
    large enough to be split across tasks) and sorted on partition and clustering keys within
    files, and the partition key has Bloom filters, so a lookup reads few row groups and none
    for an absent key.
    """
    build, part, clust = QUERY_FIRST[name]
    rows = build(log).hint("rebalance", *part).sortWithinPartitions(*part, *clust)
    load_replace(rows, f"{out}/{name}", lookup_keys=part)
    return read_current(log.sparkSession, f"{out}/{name}")


def query_first_tables_load(spark: SparkSession, d: str, out: str | None = None) -> DataFrame:
    """Write one key-unique table per access path, clustered for its lookup.

    session_items by (session_id, item_in_session); user_sessions by (user_id,
    session_id, item_in_session); song_listeners by (song_title, user_id). Returns the row
    count of each table.
    """
    prepare(spark)
    out = out or scratch_path(spark, "query-first")
    log = _log(spark, d)
    return quality.union_reports(
        [
            store_query_first(log, name, out).agg(F.count(F.lit(1)).alias("rows")).select(
                F.lit(name).alias("table_name"), "rows"
            )
            for name in QUERY_FIRST
        ]
    )


def event_history_answers(spark: SparkSession, d: str, out: str | None = None) -> DataFrame:
    """Store the event extract and its query-first tables, then answer every listener's questions from them."""
    prepare(spark)
    out = out or scratch_path(spark, "event-history")
    load_replace(music.event_extract(_log(spark, d), with_order=True), f"{out}/events")
    events = read_current(spark, f"{out}/events")
    tables = [store_query_first(events, name, out) for name in ("session_items", "user_sessions", "song_listeners")]
    load_replace(music.history_requests(events), f"{out}/requests")
    return music.history_answers(read_current(spark, f"{out}/requests"), *tables)


STAR_LOADS = {
    "lake": lake_star_load,
    "warehouse": warehouse_star_load,
    "hourly": hourly_star_load,
    "row": row_star_load,
}


def music_star(spark: SparkSession, d: str, preset: str = "hourly", out: str | None = None) -> DataFrame:
    """Load the music star in one of the four styles and report each written table's rows.

    Presets: ``lake`` (partitioned Parquet, every title-and-artist match), ``warehouse``
    (staged, distinct fact, dense ids from 0), ``hourly`` (unmatched plays kept, content
    hash ids, checked), ``row`` (one catalog song per play, dense ids from 1).
    """
    if preset not in STAR_LOADS:
        raise ValueError(f"unknown preset {preset!r}; choose one of {sorted(STAR_LOADS)}")
    prepare(spark)
    out = out or scratch_path(spark, f"{preset}-star")
    STAR_LOADS[preset](spark, d, out)
    counts = [
        read_current(spark, f"{out}/{t}").agg(F.count(F.lit(1)).alias("rows")).select(F.lit(t).alias("table_name"), "rows")
        for t in ("songplays", "users", "songs", "artists", "time")
    ]
    return quality.union_reports(counts)
