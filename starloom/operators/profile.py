"""Profile the columns of a table before declaring its types: gaps, distinct values and text width."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, FloatType, MapType, StringType, StructField, StructType


def _as_text(field: StructField):
    """The value as text that differs exactly where values differ."""
    c = F.col(f"`{field.name}`")
    if isinstance(field.dataType, (ArrayType, MapType, StructType)):
        return F.when(c.isNotNull(), F.to_json(F.struct(c), {"ignoreNullFields": "false"}))
    if isinstance(field.dataType, (DoubleType, FloatType)):
        c = F.when(c == 0, F.lit(0.0)).otherwise(c)  # -0.0 equals 0.0
    return c.cast("string")


def profile_columns(df: DataFrame, table_name: str) -> DataFrame:
    """Rows, NULLs, blanks, distinct values and longest text (in UTF-8 bytes) of every column.

    The table is read once. Each row becomes one (column, value) pair per column, and pairs are
    counted inside the tasks before they are shuffled, so a value that fills a column moves as one
    row per task. What is left per column then combines the same way. Blanks are texts that are empty
    or hold only white space. A table without rows still gives a row per column.
    """
    fields = df.schema.fields
    pairs = df.select(F.posexplode(F.array(*[_as_text(f) for f in fields])).alias("column", "value"))
    counted = pairs.groupBy("column", "value").agg(F.count(F.lit(1)).alias("n"))
    every = df.sparkSession.range(len(fields), numPartitions=1).select(
        F.col("id").cast("int").alias("column"), F.lit(None).cast("string").alias("value"), F.lit(0).cast("long").alias("n"))
    text = F.array(*[F.lit(isinstance(f.dataType, StringType)) for f in fields])[F.col("column")]
    names = F.array(*[F.lit(f.name) for f in fields])[F.col("column")]
    known, total = F.col("value").isNotNull(), lambda which: F.coalesce(F.sum(F.when(which, F.col("n"))), F.lit(0))
    return (
        counted.unionByName(every)
        .withColumn("_text", text)
        .groupBy("column")
        .agg(
            F.sum("n").alias("rows"),
            total(~known).alias("nulls"),
            total(F.col("_text") & known & ~F.col("value").rlike(r"\S")).alias("blanks"),
            F.count("value").alias("distinct_values"),
            F.max(F.when(F.col("_text"), F.octet_length("value"))).alias("max_bytes"),
        )
        .select(F.lit(table_name).alias("table_name"), names.alias("column_name"),
                "rows", "nulls", "blanks", "distinct_values", "max_bytes")
    )
