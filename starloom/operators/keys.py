"""Surrogate keys: dense sequences, sparse unique ids and content hashes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starloom.session import checkpoint_root

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the row index in its low 33 bits


def sparse_ids(df: DataFrame, name: str = "id") -> DataFrame:
    """Unique, non-consecutive 64-bit ids; no shuffle, values depend on partitioning."""
    return df.withColumn(name, F.monotonically_increasing_id())


def dense_ids(df: DataFrame, name: str, start: int = 1, order_by: list | None = None) -> DataFrame:
    """Number the rows ``start, start+1, ...`` without sending them through one task.

    With ``order_by`` the rows are range-partitioned and sorted on those columns, so the
    numbers follow that order; a row id taken at the scan breaks ties, so many rows with
    one order value (NULL names, say) still spread over several range partitions. Each
    partition numbers its own rows; a table of per-partition counts (one row per
    partition) gives every partition its offset. The partitioned rows are checkpointed to
    the shared checkpoint folder first, so the counts and the numbering see the same rows
    even if a task is retried elsewhere, and the lineage is cut.
    """
    checkpoint_root(df.sparkSession)
    if order_by:
        staged = df.withColumn("_tie", F.monotonically_increasing_id()).orderBy(*order_by, "_tie").drop("_tie")
    else:
        staged = df
    staged = staged.withColumns({"_pid": F.spark_partition_id(), "_mid": F.monotonically_increasing_id()})
    staged = staged.checkpoint(eager=True)
    counts = staged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    # one row per partition: a running total over it is tiny and safe in one task
    offsets = counts.select(
        "_pid",
        (F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1))).alias("_off"),
    ).fillna(0, ["_off"])
    local = F.col("_mid").bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1))
    out = staged.join(F.broadcast(offsets), "_pid").withColumn(name, F.lit(start) + F.col("_off") + local)
    return out.drop("_pid", "_mid", "_off")


def continue_sequence(df: DataFrame, name: str, stored_max: int, order_by: list | None = None) -> DataFrame:
    """Dense ids that continue after a stored maximum; stored rows are never renumbered."""
    return dense_ids(df, name, start=stored_max + 1, order_by=order_by)


def play_hash(session_id, start_time) -> Column:
    """32-hex md5 of the session id as text followed by the start time 'yyyy-MM-dd HH:mm:ss'.

    NULL when either part is NULL. Two plays in one session-second share the value.
    """
    s = F.col(session_id) if isinstance(session_id, str) else session_id
    t = F.col(start_time) if isinstance(start_time, str) else start_time
    return F.md5(F.concat(s.cast("string"), F.date_format(t, "yyyy-MM-dd HH:mm:ss")))
