"""Load policies: each computes a table's new state from its stored rows and a batch.

Parquet files cannot be updated in place, so a policy returns the new table and the
caller writes it to a new location. :mod:`starloom.sinks.buckets` applies a policy to just
the buckets of a stored table that hold the batch's keys. Ties are settled by an explicit ``order`` column
expression (stored rows rank before the batch), never by arrival order of files.

Every policy that keeps one row per key uses a keyed ``min_by``/``max_by`` aggregation,
which combines rows inside each task before the shuffle, so a hot key does not gather
all of its rows in one task.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.operators.keys import continue_sequence

_RANK = "_load_rank"


def append(target: DataFrame, batch: DataFrame) -> DataFrame:
    """Bag union; duplicates are kept."""
    return target.unionByName(batch)


def _pick(df: DataFrame, key: list[str], order: Column, last: bool) -> DataFrame:
    """One row per key, first or last in (rank, order); rows tied on both are told apart by
    their own values, so the choice never depends on how rows were split over tasks."""
    others = [c for c in df.columns if c not in key]
    values = [c for c in others if c != _RANK]
    ordering = F.struct(F.col(_RANK), order, F.struct(*values))
    agg = F.max_by if last else F.min_by
    return (
        df.groupBy(*key)
        .agg(agg(F.struct(*others), ordering).alias("_r"))
        .select(*key, *[F.col(f"_r.{c}").alias(c) for c in others])
    )


def _ranked(target: DataFrame, batch: DataFrame) -> DataFrame:
    return target.withColumn(_RANK, F.lit(0)).unionByName(batch.withColumn(_RANK, F.lit(1)))


def insert_ignore(target: DataFrame, batch: DataFrame, key: list[str], order: Column) -> DataFrame:
    """First row per key wins; stored rows never change.

    The batch is reduced to its first row per key, keys already stored are removed with a
    left anti join, and the rest is appended.
    """
    first = _pick(batch.withColumn(_RANK, F.lit(1)), key, order, last=False).drop(_RANK)
    new = first.join(target.select(*key), key, "left_anti")
    return target.unionByName(new.select(*target.columns))


def upsert_rows(target: DataFrame, batch: DataFrame, key: list[str], order: Column) -> DataFrame:
    """Last row per key wins, whole row."""
    return _pick(_ranked(target, batch), key, order, last=True).drop(_RANK).select(*target.columns)


def upsert_columns(
    target: DataFrame, batch: DataFrame, key: list[str], updated: list[str], order: Column
) -> DataFrame:
    """Listed columns take the last value per key (even NULL); the others keep the first."""
    both = _ranked(target, batch)
    kept = [c for c in target.columns if c not in key and c not in updated]
    ordering = F.struct(F.col(_RANK), order)
    out = both.groupBy(*key).agg(
        F.min_by(F.struct(*kept), ordering).alias("_first"),
        F.max_by(F.struct(*updated), ordering).alias("_last"),
    )
    cols = {c: F.col(f"_first.{c}") for c in kept} | {c: F.col(f"_last.{c}") for c in updated}
    return out.select(*[F.col(c) if c in key else cols[c].alias(c) for c in target.columns])


def insert_missing(
    target: DataFrame, batch: DataFrame, key: str | list[str], id_col: str, stored_max: int | None = None
) -> DataFrame:
    """Add unseen natural keys with fresh dense ids after the stored maximum.

    Stored rows and their ids are kept. Of several batch rows with one key, the one with the
    smallest other values counts. A key with a NULL never matches a stored one, so every such
    batch row is added with its own id.
    """
    key = [key] if isinstance(key, str) else key
    if stored_max is None:
        stored_max = target.agg(F.coalesce(F.max(id_col), F.lit(0))).first()[0]
    others = [c for c in target.columns if c != id_col and c not in key]
    rows = batch.select(*key, *others)
    known = reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in key])
    fresh = rows.where(known).join(target.select(*key), key, "left_anti")
    if others:
        fresh = fresh.groupBy(*key).agg(F.min(F.struct(*others)).alias("_row")).select(*key, "_row.*")
    else:
        fresh = fresh.distinct()
    new = fresh.unionByName(rows.where(~known))
    new = continue_sequence(new, id_col, stored_max, order_by=[F.col(k).asc_nulls_last() for k in key])
    return target.unionByName(new.select(*target.columns))


def fill_defaults(batch: DataFrame, columns: list[tuple[str, str, object]]) -> DataFrame:
    """Add absent columns at their declared defaults; given columns (and their NULLs) stay.

    ``columns`` lists ``(name, type, default)`` in the table's order.
    """
    present = set(batch.columns)
    return batch.select(
        *[
            F.col(n).cast(t).alias(n) if n in present else F.lit(d).cast(t).alias(n)
            for n, t, d in columns
        ]
    )


def upsert_touch(
    target: DataFrame, batch: DataFrame, key: list[str], stamp_col: str, as_of
) -> DataFrame:
    """Batch rows replace stored rows and are stamped ``as_of`` whether or not a value changed.

    Of several batch rows with one key, the one with the greatest values, compared column by
    column, counts, so the result does not depend on their order.
    """
    rest = [c for c in batch.columns if c not in key]
    batch = batch.groupBy(*key).agg(F.max(F.struct(*rest)).alias("_row")).select(*key, "_row.*")
    stamped = batch.withColumn(stamp_col, F.lit(as_of).cast(target.schema[stamp_col].dataType))
    kept = target.join(batch.select(*key), key, "left_anti")
    return kept.unionByName(stamped.select(*target.columns))


def cascade_rekey(table: DataFrame, column: str, key_map: DataFrame, old: str = "old_id", new: str = "new_id") -> DataFrame:
    """Replace references to changed keys with their new values; others stay."""
    m = key_map.select(F.col(old).alias("_old"), F.col(new).alias("_new"))
    j = table.join(m, table[column] == m["_old"], "left")
    return j.select(*[F.coalesce("_new", table[column]).alias(c) if c == column else table[c] for c in table.columns])


def cascade_rekey_tables(tables: dict[str, tuple[DataFrame, str]], key_map: DataFrame, out: str) -> dict[str, DataFrame]:
    """Rekey a parent and every child referring to it, writing each table anew under ``out``.

    ``tables`` maps a name to ``(frame, key column)``; the parent is one of them. Returns
    the tables read back from their new location.
    """
    spark = key_map.sparkSession
    for name, (df, column) in tables.items():
        cascade_rekey(df, column, key_map).write.mode("errorifexists").parquet(f"{out}/{name}")
    return {name: spark.read.parquet(f"{out}/{name}") for name in tables}


def delete_blockers(parent_keys: DataFrame, child: DataFrame, key: str, child_col: str) -> DataFrame:
    """The requested parent keys with a ``blocked`` flag: true when a child refers to them."""
    refs = child.select(F.col(child_col).alias(key)).where(F.col(key).isNotNull()).distinct()
    flagged = refs.withColumn("_ref", F.lit(True))
    return parent_keys.select(key).distinct().join(flagged, key, "left").select(
        key, F.coalesce("_ref", F.lit(False)).alias("blocked")
    )


def delete_restrict(
    parent: DataFrame, request: DataFrame, child: DataFrame, key: str, child_col: str, out_path: str
) -> DataFrame:
    """Delete the requested parent rows only if no child refers to any of them.

    All or nothing: when some requested key is referenced, nothing is written and every
    row reports ``deleted`` false; otherwise the parent without the requested keys is
    written to ``out_path``. Returns one row per requested key with ``blocked`` and
    ``deleted``.
    """
    flags = delete_blockers(request, child, key, child_col)
    blocked = flags.where(F.col("blocked")).limit(1).count() > 0
    if not blocked:
        parent.join(request.select(key), key, "left_anti").write.mode("errorifexists").parquet(out_path)
    return flags.withColumn("deleted", F.lit(not blocked))
