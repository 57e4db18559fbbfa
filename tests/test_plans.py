"""Physical plans: pushdown, pruning, co-located joins, broadcasts, no Python evaluation."""

import pytest

from starloom.jobs import music, rental, usage
from starloom.plans import music as music_plans
from starloom.sources.tables import read_table


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_bucketed_join_moves_no_rows(spark, sf001):
    df = rental.bucketed_layout_write(spark, sf001, buckets=4)
    p = plan(df)
    assert "SortMergeJoin" in p
    assert "Exchange" not in p
    assert len(spark.read.parquet(df.inputFiles()[0].rsplit("/", 1)[0]).inputFiles()) <= 4


def test_partitioned_read_touches_one_month(spark, sf001):
    df = music.partitioned_plays_read(spark, sf001, 2018, 11)
    p = plan(df)
    assert "PartitionFilters: [isnotnull(year" in p and "(month" in p
    assert df._jdf.queryExecution().executedPlan().toString().count("FileScan parquet") == 1


def test_play_filter_and_columns_reach_the_scan(spark, sf001):
    df = music_plans.daily_listening_by_level(read_table(spark, sf001, "listen_log"))
    p = plan(df)
    assert "PushedFilters: [IsNotNull(page), EqualTo(page,NextSong)]" in p
    scan = [line for line in p.splitlines() if "FileScan parquet" in line][0]
    assert "registration" not in scan and "userAgent" not in scan


@pytest.mark.parametrize(
    "job",
    [music.hourly_fact, music.session_summary, music.user_level_history, rental.customer_balance,
     rental.report_actor_films, usage.usage_by_state_year],
)
def test_no_python_evaluation(spark, sf001, job):
    p = plan(job(spark, sf001))
    assert "EvalPython" not in p and "PythonUDF" not in p and "MapInPandas" not in p


def test_fixed_size_catalog_is_broadcast(spark, sf001):
    p = plan(rental.film_stock_counts(spark, sf001))
    assert "BroadcastHashJoin" in p


def test_broadcast_only_below_the_size_limit(spark, sf001):
    from starloom.operators.broadcast import estimated_bytes, small_side
    from starloom.sources.tables import read_table

    films = read_table(spark, sf001, "films")
    assert 0 < estimated_bytes(films) < 64 * 1024 * 1024
    assert "ResolvedHint" in small_side(films)._jdf.queryExecution().analyzed().toString()
    assert "ResolvedHint" not in small_side(films, limit=10)._jdf.queryExecution().analyzed().toString()


def test_colocated_fact_joins_parts_without_exchange(spark):
    from pyspark.sql import functions as F

    from starloom.plans import ssb

    lo = spark.range(0, 2000).select(
        F.col("id").alias("lo_orderkey"), F.lit(1).alias("lo_linenumber"), F.lit(0).cast("bigint").alias("lo_custkey"),
        (F.col("id") % 50).alias("lo_partkey"), F.lit(0).cast("bigint").alias("lo_suppkey"),
        (F.lit(19970101) + F.col("id") % 28).cast("int").alias("lo_orderdate"), F.lit(1.0).alias("lo_quantity"),
        F.col("id").alias("lo_extendedprice"), F.lit(2).alias("lo_discount"), F.col("id").alias("lo_revenue"),
    )
    part = spark.range(0, 50).select(F.col("id").alias("p_partkey"), F.lit("n").alias("p_name"),
                                     F.lit("PROMO").alias("p_category"), F.lit("B").alias("p_brand1"))
    fact, p = ssb.store_colocated(lo, part, 4)
    plan_text = plan(ssb.daily_revenue(fact, p, colocated=True))
    assert "SortMergeJoin" in plan_text and "BroadcastExchange" not in plan_text
    assert "Exchange hashpartitioning(lo_partkey" not in plan_text
    assert "Exchange hashpartitioning(p_partkey" not in plan_text
    dates = ssb.date_dimension(spark.createDataFrame([("1997-01-05",)], "date string"))
    assert "BroadcastHashJoin" in plan(ssb.discount_revenue(fact, dates))


def test_stored_calendar_stays_small_however_many_orders(spark, tmp_path):
    from pyspark.sql import functions as F

    from starloom.operators.broadcast import estimated_bytes
    from starloom.plans import ssb

    orders = spark.range(300_000).select(F.date_add(F.lit("1997-01-01").cast("date"), (F.col("id") % 365).cast("int")).alias("date"))
    assert estimated_bytes(ssb.store_calendar(orders, str(tmp_path))) < 100_000 < estimated_bytes(orders)
