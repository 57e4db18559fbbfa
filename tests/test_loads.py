"""Load policies and surrogate keys on small hand-built batches."""

from pyspark.sql import functions as F

from starloom.operators import loads
from starloom.operators.keys import dense_ids

USERS = "user_id int, first_name string, level string, o int"


def test_upsert_insert_ignore_and_replace_on_one_key(spark):
    stored = spark.createDataFrame([(1, "Ann", "free", 1)], USERS)
    batch = spark.createDataFrame([(1, "Anna", "paid", 2)], USERS)
    cols = loads.upsert_columns(stored, batch, ["user_id"], ["level"], F.col("o")).select("user_id", "first_name", "level")
    assert [tuple(r) for r in cols.collect()] == [(1, "Ann", "paid")]
    ignore = loads.insert_ignore(stored, batch, ["user_id"], F.col("o")).select("user_id", "first_name", "level")
    assert [tuple(r) for r in ignore.collect()] == [(1, "Ann", "free")]
    rows = loads.upsert_rows(stored, batch, ["user_id"], F.col("o")).select("user_id", "first_name", "level")
    assert [tuple(r) for r in rows.collect()] == [(1, "Anna", "paid")]


def test_upsert_columns_takes_last_value_even_null(spark):
    stored = spark.createDataFrame([(1, "Ann", "free", 1)], USERS)
    batch = spark.createDataFrame([(1, "Anna", None, 2), (2, "Bo", "paid", 3), (2, "Bob", "free", 4)], USERS)
    out = sorted(tuple(r) for r in loads.upsert_columns(stored, batch, ["user_id"], ["level"], F.col("o")).select("user_id", "first_name", "level").collect())
    assert out == [(1, "Ann", None), (2, "Bo", "free")]


def test_policies_are_idempotent_and_two_batches_equal_one(spark):
    stored = spark.createDataFrame([(1, "Ann", "free", 1)], USERS)
    b1 = spark.createDataFrame([(1, "Anna", "paid", 2), (3, "Cy", "free", 3)], USERS)
    b2 = spark.createDataFrame([(3, "Cyd", "paid", 4)], USERS)
    for policy in (
        lambda t, b: loads.upsert_rows(t, b, ["user_id"], F.col("o")),
        lambda t, b: loads.insert_ignore(t, b, ["user_id"], F.col("o")),
        lambda t, b: loads.upsert_columns(t, b, ["user_id"], ["level"], F.col("o")),
    ):
        once = policy(stored, b1)
        twice = policy(once, b1)
        assert sorted(map(tuple, once.collect())) == sorted(map(tuple, twice.collect()))
        split = policy(policy(stored, b1), b2)
        whole = policy(stored, b1.unionByName(b2))
        assert sorted(map(tuple, split.collect())) == sorted(map(tuple, whole.collect()))


def test_insert_missing_keeps_stored_ids_and_adds_each_null(spark):
    stored = spark.createDataFrame([(1, "A"), (2, "B")], "id bigint, name string")
    batch = spark.createDataFrame([("B",), ("C",), ("C",), (None,), (None,)], "name string")
    out = sorted(loads.insert_missing(stored, batch, "name", "id").collect(), key=lambda r: r.id)
    assert [(r.id, r.name) for r in out[:3]] == [(1, "A"), (2, "B"), (3, "C")]
    assert [r.name for r in out[3:]] == [None, None] and {r.id for r in out[3:]} == {4, 5}


def test_dense_ids_are_consecutive_and_follow_the_order(spark):
    df = spark.range(0, 5000, numPartitions=7).select((F.col("id") * 7919 % 5000).alias("v"))
    out = dense_ids(df, "k", start=1001, order_by=["v"]).collect()
    assert sorted(r.k for r in out) == list(range(1001, 6001))
    assert all(r.k == 1001 + r.v for r in out)


def test_fill_defaults_only_for_absent_columns(spark):
    batch = spark.createDataFrame([(1, None)], "film_id bigint, length smallint")
    out = loads.fill_defaults(batch, [("film_id", "bigint", None), ("length", "smallint", None), ("rating", "string", "G")]).first()
    assert (out.film_id, out.length, out.rating) == (1, None, "G")


def test_cascade_rekey_and_delete_restrict(spark, tmp_path):
    parent = spark.createDataFrame([(1,), (2,), (3,)], "id bigint")
    child = spark.createDataFrame([(10, 1), (11, None)], "cid bigint, id bigint")
    key_map = spark.createDataFrame([(1, 100)], "old_id bigint, new_id bigint")
    assert sorted(tuple(r) for r in loads.cascade_rekey(child, "id", key_map).collect()) == [(10, 100), (11, None)]
    blocked = loads.delete_restrict(parent, parent.where("id in (1, 2)"), child, "id", "id", str(tmp_path / "a"))
    assert sorted(tuple(r) for r in blocked.collect()) == [(1, True, False), (2, False, False)]
    assert not (tmp_path / "a").exists()
    free = loads.delete_restrict(parent, parent.where("id = 2"), child, "id", "id", str(tmp_path / "b"))
    assert [tuple(r) for r in free.collect()] == [(2, False, True)]
    assert sorted(r.id for r in spark.read.parquet(str(tmp_path / "b")).collect()) == [1, 3]
