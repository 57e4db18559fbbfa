"""Neighbouring rows within a key, without putting a large key in one task.

``lag`` / ``lead`` over ``Window.partitionBy(key)`` sends every row of a key to one task;
a key holding a third of the data makes that task the whole job. Here rows are windowed
per (key, bucket) instead, where the bucket is a coarse slice of the order column (a
time range, say). Only the first (or last) row of a bucket needs a neighbour from
outside it, and that comes from a per-bucket summary with one row per (key, bucket),
which is small enough to window per key. Running totals and the last value known at a row
(an as-of lookup) work the same way.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _flat_keys(df: DataFrame, key: list[str]) -> tuple[DataFrame, list[str]]:
    """``df`` with key columns free of NULL, and their names.

    NULL keys form a group of their own, as in a window. Each key column becomes a NULL
    flag plus a NULL-free value, so the window and the join to the carry table share
    plain equality keys and the window's partitioning serves the join without a shuffle.
    """
    types = dict(df.dtypes)
    flat = []
    for i, c in enumerate(key):
        default = F.lit("") if types[c] == "string" else F.lit(0).cast(types[c])
        df = df.withColumns({f"_kn{i}": F.col(c).isNull(), f"_kv{i}": F.coalesce(F.col(c), default)})
        flat += [f"_kn{i}", f"_kv{i}"]
    return df, flat


def with_neighbor(
    df: DataFrame,
    key: list[str],
    bucket: str,
    order: list[str],
    value: str,
    name: str,
    direction: str = "previous",
) -> DataFrame:
    """Add ``name``: ``value`` of the previous (or next) row of the same key in ``order``.

    ``bucket`` must be a column that never decreases along ``order`` within a key (for
    example ``floor(ts / 3600000)`` when ``order`` starts with ``ts``). The row with no
    neighbour gets NULL.
    """
    if direction not in ("previous", "next"):
        raise ValueError("direction is 'previous' or 'next'")
    prev = direction == "previous"
    staged, flat = _flat_keys(df, key)
    ordering = F.struct(*order)
    edge = (F.max_by if prev else F.min_by)(F.col(value), ordering).alias("_edge")
    summary = staged.groupBy(*flat, bucket).agg(edge)
    wb = Window.partitionBy(*flat).orderBy(bucket)
    carry = summary.select(*flat, bucket, (F.lag("_edge") if prev else F.lead("_edge")).over(wb).alias("_carry"))
    inner_order = [F.col(c) for c in order] if prev else [F.col(c).desc() for c in order]
    wr = Window.partitionBy(*flat, bucket).orderBy(*inner_order)
    marked = staged.withColumns({"_inner": F.lag(value).over(wr), "_n": F.row_number().over(wr)})
    out = marked.join(carry, [*flat, bucket])
    return out.withColumn(name, F.when(F.col("_n") == 1, F.col("_carry")).otherwise(F.col("_inner"))).drop(
        "_inner", "_n", "_carry", *flat
    )


def with_earlier(
    df: DataFrame, key: list[str], bucket: str, order: list[str], value: str, name: str, how: str = "last"
) -> DataFrame:
    """Add ``name``: what all earlier rows of the same key in ``order`` say about ``value``.

    ``how`` is ``last`` for the latest value that is not NULL (NULL without one) or ``sum`` for
    the total (0 without one). The row itself does not count. To look values up as of a moment,
    add the moments as rows whose ``value`` is NULL. ``bucket`` is as in :func:`with_neighbor`.
    """
    if how not in ("last", "sum"):
        raise ValueError("how is 'last' or 'sum'")
    fold = F.sum if how == "sum" else lambda c: F.last(c, ignorenulls=True)
    staged, flat = _flat_keys(df, key)
    latest = F.max_by(F.col(value), F.when(F.col(value).isNotNull(), F.struct(*order)))
    summary = staged.groupBy(*flat, bucket).agg((F.sum(value) if how == "sum" else latest).alias("_part"))
    before = lambda *by: Window.partitionBy(*by).rowsBetween(Window.unboundedPreceding, -1)
    carry = summary.select(*flat, bucket, fold("_part").over(before(*flat).orderBy(bucket)).alias("_carry"))
    out = staged.withColumn("_inner", fold(value).over(before(*flat, bucket).orderBy(*order))).join(carry, [*flat, bucket])
    zero = F.lit(0)
    total = F.coalesce("_inner", zero) + F.coalesce("_carry", zero) if how == "sum" else F.coalesce("_inner", "_carry")
    return out.withColumn(name, total).drop("_inner", "_carry", *flat)
