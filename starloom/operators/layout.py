"""Physical layouts: bucketed tables for shuffle-free joins, range-sorted files for skipping,
and namespaces of declared tables."""

from __future__ import annotations

import math
import uuid
from functools import reduce

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.operators.broadcast import estimated_bytes
from starloom.session import scratch_path

LAYOUT_DB = "starloom_layout"

#: Size of the stored rows that one bucket gets, so that a task can sort it in little memory.
BUCKET_BYTES = 16 * 1024 * 1024


def bucket_count(stored: DataFrame, least: int = 8) -> int:
    """The number of buckets for the rows of ``stored``, a table as read from its files: it grows with their size."""
    return max(least, math.ceil((estimated_bytes(stored) or 0) / BUCKET_BYTES))


def _ensure_db(spark: SparkSession, db: str) -> None:
    if not spark.catalog.databaseExists(db):
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {db} LOCATION '{scratch_path(spark, db)}'")


def write_bucketed(
    df: DataFrame, name: str, key: str, buckets: int, db: str = LAYOUT_DB, sort_by: str | None = None
) -> DataFrame:
    """Write ``df`` as a catalog table hash-bucketed and sorted on ``key``.

    Two tables bucketed on the join key with the same bucket count join bucket by bucket:
    the plan has no exchange, so no row moves between tasks. The bucket count is the
    number of join tasks; size it so one bucket of the larger table fits a task (see
    :func:`bucket_count`). Rows are
    dealt to tasks by bucket before the write, so a bucket is one file. They are
    sorted within each bucket on ``sort_by`` (the key by default). Each run writes a new
    table under a unique name.
    """
    spark = df.sparkSession
    _ensure_db(spark, db)
    table = f"{db}.{name}_{uuid.uuid4().hex[:10]}"
    path = scratch_path(spark, f"bucketed-{name}")
    (
        df.repartition(buckets, key)
        .write.mode("errorifexists")
        .format("parquet")
        .bucketBy(buckets, key)
        .sortBy(sort_by or key)
        .option("path", path)
        .saveAsTable(table)
    )
    return spark.table(table)


def write_range_sorted(df: DataFrame, path: str, key: str, files: int | None = None) -> None:
    """Write ``df`` range-partitioned on ``key`` and sorted within each file.

    Partition boundaries come from a sample of the key, so files hold disjoint key ranges
    (ties may share a boundary value) and their min/max statistics let a range filter
    skip whole files and row groups.
    """
    spark = df.sparkSession
    n = files or int(spark.conf.get("spark.sql.shuffle.partitions"))
    df.repartitionByRange(n, F.col(key)).sortWithinPartitions(key).write.mode("errorifexists").parquet(path)


def _as_number(df: DataFrame, c: str) -> Column:
    kind = dict(df.dtypes)[c]
    if kind in ("timestamp", "timestamp_ntz", "date"):
        return F.col(c).cast("timestamp").cast("double")
    if kind == "string":
        raise ValueError(f"{c} is text; rows are clustered by numbers, dates and times")
    return F.col(c).cast("double")


def along_curve(df: DataFrame, keys: list[str], name: str, bits: int = 8) -> DataFrame:
    """Add ``name``: each row's place on a curve through all ``keys``, on which near places are alike in every key.

    A key's values are cut into up to ``2 ** bits`` slices of about equal size, found in one pass, and
    the slice numbers' bits are interleaved, the highest first. NULL counts as the greatest value.
    """
    bits = min(bits, 62 // len(keys))
    numbers = [f"_{name}_{i}" for i in range(len(keys))]
    df = df.withColumns({n: _as_number(df, c) for n, c in zip(numbers, keys)})
    cuts = df.approxQuantile(numbers, [k / 2**bits for k in range(1, 2**bits)], 2.0**-bits / 4)
    place = F.lit(0).cast("long")
    for i, (number, inner) in enumerate(zip(numbers, cuts)):
        splits = [-math.inf, *sorted(set(inner) or {0.0}), math.inf]
        cut = Bucketizer(splits=splits, inputCol=number, outputCol=f"{number}_slice", handleInvalid="keep")
        df = cut.transform(df.withColumn(number, F.coalesce(number, F.lit(math.nan)))).drop(number)
        # Keys with few values have few slices, which are spread over the whole range.
        part = F.floor(F.col(f"{number}_slice") * F.lit(2**bits) / F.lit(len(splits)))
        for bit in range(bits):
            place = place + F.shiftleft(F.shiftright(part, bit).bitwiseAND(F.lit(1)).cast("long"), bit * len(keys) + len(keys) - 1 - i)
    return df.withColumn(name, place).drop(*[f"{n}_slice" for n in numbers])


def write_clustered(df: DataFrame, path: str, keys: list[str], files: int | None = None) -> None:
    """Write ``df`` so that filters on any of ``keys``, or on several, skip most files.

    Sorting by one key serves only filters on that key. Here a file holds a narrow range of every
    key (see :func:`along_curve`), at the price of a wider range of the first.
    """
    n = files or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    placed = along_curve(df, keys, "_place").repartitionByRange(n, "_place").sortWithinPartitions("_place")
    placed.drop("_place").write.mode("errorifexists").parquet(path)


def reset_namespace(spark: SparkSession, db: str, tables: list[str], source, afresh: bool = True) -> DataFrame:
    """Create database ``db`` and its tables, each loaded from ``source`` (attribute per table).

    Tables already there stay as they are, or with ``afresh`` are created anew. Their files lie
    outside the catalog, so dropping a table removes its entry and never its data; a table whose
    data the catalog owns is not touched and raises an error. Returns each table's name and row count.
    """
    _ensure_db(spark, db)
    counts = []
    for name in tables:
        table = f"{db}.{name}"
        if afresh and spark.catalog.tableExists(table):
            if spark.catalog.getTable(table).tableType != "EXTERNAL":
                raise ValueError(f"{table} holds its own data and is not replaced")
            spark.sql(f"DROP TABLE {table}")
        if not spark.catalog.tableExists(table):
            getattr(source, name).write.option("path", scratch_path(spark, f"{db}-{name}")).saveAsTable(table)
        counts.append(
            spark.table(table).agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("table_name"), "rows")
        )
    return reduce(DataFrame.unionByName, counts)
