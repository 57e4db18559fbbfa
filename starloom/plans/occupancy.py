"""How many copies of a film were out at once, by sweeping over the moments at which copies come and go.

Every step aggregates per moment before it orders anything, and running totals are kept per month
(:func:`starloom.operators.ordered.with_earlier`), so neither a popular film nor a single copy with very
many rentals has all its rows in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.operators.ordered import with_earlier


def _running(steps: DataFrame, key: list[str]) -> DataFrame:
    """``steps(key, at, step)`` summed per moment, with the level ``before`` it and from it on (``level``)."""
    month = F.year("at") * 12 + F.month("at")
    moments = steps.groupBy(*key, "at").agg(F.sum("step").alias("step")).where("step != 0").withColumn("_month", month)
    levels = with_earlier(moments, key, "_month", ["at"], "step", "before", "sum")
    return levels.withColumn("level", F.col("before") + F.col("step")).drop("_month")


def film_peak_demand(inventory: DataFrame, rentals: DataFrame) -> DataFrame:
    """Per film and store: copies held, the most that were ever out at once and since when.

    A copy is out from its rental up to its return, that moment excluded, or for good if it never
    came back. It counts once while several of its rentals overlap.
    """
    lasted = rentals.where("return_date IS NULL OR return_date > rental_date").select(
        "inventory_id",
        F.explode(F.array(F.struct(F.col("rental_date").alias("at"), F.lit(1).alias("step")),
                          F.struct(F.col("return_date").alias("at"), F.lit(-1).alias("step")))).alias("edge"),
    ).select("inventory_id", "edge.*").where("at IS NOT NULL")
    # A copy leaves the shelf when its open rentals rise from none, and is back when they fall to none.
    turns = _running(lasted, ["inventory_id"]).select(
        "inventory_id", "at", ((F.col("level") > 0).cast("int") - (F.col("before") > 0).cast("int")).alias("step"))
    place = ["film_id", "store_id"]
    out = _running(turns.where("step != 0").join(inventory.select("inventory_id", *place), "inventory_id"), place)
    peaks = out.groupBy(*place).agg(
        F.max("level").alias("peak"), F.min_by("at", F.struct(-F.col("level"), F.col("at"))).alias("peak_from"))
    held = inventory.groupBy(*place).agg(F.count(F.lit(1)).alias("copies"))
    return held.join(peaks, place, "left").select(
        *place, "copies", F.coalesce("peak", F.lit(0)).cast("long").alias("peak_out"), "peak_from")
