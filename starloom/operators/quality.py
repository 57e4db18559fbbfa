"""Data-quality checks.

Every check returns rows ``(table_name, check_name, violations, passed)`` so several can be
unioned into one report; :func:`raise_on_failure` turns a report into a hard gate after
it has been written. Each check is one aggregation pass over its table.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.functions.text import blank_to_null

REPORT_COLUMNS = ["table_name", "check_name", "violations", "passed"]


class QualityCheckError(ValueError):
    """Raised when a quality report holds a failed check."""


def _report(df: DataFrame) -> DataFrame:
    return df.select(
        F.col("table_name").cast("string"),
        F.col("check_name").cast("string"),
        F.col("violations").cast("bigint"),
        (F.col("violations").cast("bigint") == 0).alias("passed"),
    )


def union_reports(reports: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, reports)


def _counts_to_rows(agg: DataFrame, table_name: str, names: list[str]) -> DataFrame:
    """Turn a one-row frame of named counts into one report row per count."""
    pairs = ", ".join(f"'{n}', `{n}`" for n in names)
    rows = agg.select(F.expr(f"stack({len(names)}, {pairs}) as (check_name, violations)"))
    return _report(rows.withColumn("table_name", F.lit(table_name)))


def check_not_empty(df: DataFrame, table_name: str) -> DataFrame:
    """violations 1 when the table has no rows."""
    agg = df.agg(F.when(F.count(F.lit(1)) == 0, 1).otherwise(0).alias("not_empty"))
    return _counts_to_rows(agg, table_name, ["not_empty"])


def check_unique_key(df: DataFrame, table_name: str, key: list[str], check_name: str = "unique_key") -> DataFrame:
    """Number of key values held by more than one row; NULL keys form one value."""
    repeated = df.groupBy(*key).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1)
    agg = repeated.agg(F.count(F.lit(1)).alias(check_name))
    return _counts_to_rows(agg, table_name, [check_name])


def check_not_null(df: DataFrame, table_name: str, columns: list[str] | None = None) -> DataFrame:
    """NULL count of every listed column (all columns by default), one pass over the table."""
    columns = columns or df.columns
    agg = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
    return _counts_to_rows(agg, table_name, columns)


def check_keyed_table(df: DataFrame, table_name: str, key: list[str]) -> DataFrame:
    """Not empty, unique key and no NULL key, answered by one count of rows per key value."""
    missing = reduce(lambda a, b: a | b, [F.col(k).isNull() for k in key])
    counts = df.groupBy(*key).agg(F.count(F.lit(1)).alias("_n"))
    agg = counts.agg(
        F.when(F.count(F.lit(1)) == 0, 1).otherwise(0).cast("bigint").alias("not_empty"),
        F.count_if(F.col("_n") > 1).alias("unique_key"),
        F.coalesce(F.sum(F.when(missing, F.col("_n"))), F.lit(0)).alias("not_null_key"),
    )
    return _counts_to_rows(agg, table_name, ["not_empty", "unique_key", "not_null_key"])


def check_foreign_key(
    child: DataFrame, child_col: str, parent: DataFrame, parent_col: str, table_name: str, check_name: str
) -> DataFrame:
    """Child rows (repeats counted) whose non-NULL reference has no parent row."""
    keys = parent.select(F.col(parent_col).alias("_k")).distinct()
    orphans = child.select(F.col(child_col).alias("_k")).where(F.col("_k").isNotNull()).join(keys, "_k", "left_anti")
    return _counts_to_rows(orphans.agg(F.count(F.lit(1)).alias(check_name)), table_name, [check_name])


def check_domain(df: DataFrame, table_name: str, rules: dict[str, Column]) -> DataFrame:
    """Rows violating each rule; a rule is a predicate that is true for a bad value.

    Predicates evaluating to NULL (a NULL value) pass.
    """
    agg = df.agg(*[F.count_if(F.coalesce(pred, F.lit(False))).alias(name) for name, pred in rules.items()])
    return _counts_to_rows(agg, table_name, list(rules))


def check_types(df: DataFrame, table_prefix: str, columns: dict[str, str], check_name: str = "type_decimal") -> DataFrame:
    """Rows whose non-blank text does not convert to the declared type after trimming spaces."""
    def bad(c: str, t: str) -> Column:
        return blank_to_null(F.col(c)).isNotNull() & F.trim(c).try_cast(t).isNull()

    agg = df.agg(*[F.count_if(bad(c, t)).alias(c) for c, t in columns.items()])
    rows = _counts_to_rows(agg, table_prefix, list(columns))
    return rows.select(
        F.concat_ws(".", "table_name", "check_name").alias("table_name"),
        F.lit(check_name).alias("check_name"), "violations", "passed",
    )


def raise_on_failure(report: DataFrame) -> DataFrame:
    """Raise :class:`QualityCheckError` listing failed checks; return the report otherwise.

    The report is small (one row per check), so reading the failures back is cheap.
    """
    failed = report.where(~F.col("passed")).select("table_name", "check_name", "violations").collect()
    if failed:
        detail = ", ".join(f"{r.table_name}.{r.check_name}={r.violations}" for r in failed)
        raise QualityCheckError(f"quality checks failed: {detail}")
    return report
