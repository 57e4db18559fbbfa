"""The bucketed neighbour lookup equals a plain window over the whole key."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from starloom.operators.ordered import with_earlier, with_neighbor


@pytest.mark.parametrize("direction", ["previous", "next"])
def test_bucketed_neighbor_equals_plain_window(spark, direction):
    rnd = random.Random(11)
    rows = [(rnd.choice([1, 2, 2, 2, None]), rnd.randint(0, 500), i, rnd.choice("abc")) for i in range(400)]
    df = spark.createDataFrame(rows, "k int, t int, i int, v string").withColumn("b", F.floor(F.col("t") / 37))
    got = with_neighbor(df, ["k"], "b", ["t", "i"], "v", "n", direction)
    w = Window.partitionBy("k").orderBy("t", "i")
    want = df.withColumn("n", (F.lag if direction == "previous" else F.lead)("v").over(w))
    assert sorted(((r.k, r.t, r.i, r.n) for r in got.collect()), key=str) == sorted(
        ((r.k, r.t, r.i, r.n) for r in want.collect()), key=str
    )


def test_direction_is_checked(spark):
    with pytest.raises(ValueError):
        with_neighbor(spark.range(1), ["id"], "id", ["id"], "id", "n", "sideways")


@pytest.mark.parametrize("how", ["last", "sum"])
def test_sliced_running_value_equals_plain_window(spark, how):
    """Most rows have one key, many values are NULL and some slices hold no value at all."""
    rnd = random.Random(5)
    rows = [(rnd.choice([1, 2, 2, 2, None]), rnd.randint(0, 500), i, rnd.choice([None, None, 3, 8])) for i in range(400)]
    df = spark.createDataFrame(rows, "k int, t int, i int, v int").withColumn("b", F.floor(F.col("t") / 7))
    got = with_earlier(df, ["k"], "b", ["t", "i"], "v", "n", how)
    w = Window.partitionBy("k").orderBy("t", "i").rowsBetween(Window.unboundedPreceding, -1)
    plain = F.last("v", ignorenulls=True).over(w) if how == "last" else F.coalesce(F.sum("v").over(w), F.lit(0))
    assert sorted(((r.i, r.n) for r in got.collect())) == sorted(((r.i, r.n) for r in df.withColumn("n", plain).collect()))
