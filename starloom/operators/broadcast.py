"""Broadcast a join side only when its size is known to be small."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest estimated size, in bytes, that is hinted for broadcast.
BROADCAST_LIMIT = 64 * 1024 * 1024


def estimated_bytes(df: DataFrame) -> int | None:
    """The optimizer's size estimate of ``df`` (after filters and column pruning), if known."""
    try:
        size = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
        return int(size if isinstance(size, int) else size.toString())
    except Exception:
        return None


def small_side(df: DataFrame, limit: int = BROADCAST_LIMIT) -> DataFrame:
    """Hint ``df`` for broadcast when its estimated size is at most ``limit`` bytes.

    Otherwise the frame is returned unchanged and the join is planned as usual: adaptive
    execution still broadcasts it if it turns out small at run time, and splits skewed
    partitions of a sort-merge join if not. Used for dimensions whose size is bounded by
    nature (film catalog, stores, the county dictionary, a calendar) so that a catalog
    that grows past the limit degrades to a shuffle join instead of failing executors.
    """
    size = estimated_bytes(df)
    return F.broadcast(df) if size is not None and size <= limit else df
