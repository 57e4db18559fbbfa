"""Shared derivations over the raw event log (camelCase fields as delivered)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.functions.text import blank_to_null

PLAY_PAGE = "NextSong"


def is_play() -> Column:
    return F.col("page") == F.lit(PLAY_PAGE)


def plays(log: DataFrame) -> DataFrame:
    """Rows that are song plays."""
    return log.where(is_play())


def user_id_int(c="userId") -> Column:
    """userId text as an integer; blank gives NULL."""
    col = F.col(c) if isinstance(c, str) else c
    return blank_to_null(col).try_cast("int")


def has_user() -> Column:
    """userId is present and not blank."""
    return blank_to_null(F.col("userId")).isNotNull()


def has_artist() -> Column:
    """artist is neither NULL nor the empty string (white space alone still counts)."""
    return F.col("artist").isNotNull() & (F.col("artist") != F.lit(""))


def file_date(c="source_file") -> Column:
    """The YYYY-MM-DD date in a log file's name."""
    col = F.col(c) if isinstance(c, str) else c
    return F.to_date(F.regexp_extract(col, r"(\d{4}-\d{2}-\d{2})", 1))
