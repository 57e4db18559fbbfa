"""Benchmark queries over a fact stored by month read only the months that the calendar filter leaves."""

from pyspark.sql import functions as F

from starloom.plans import ssb


def scan_of_fact(df):
    """Files read by the scan that has a run-time partition filter."""
    df.collect()
    leaves = df._jdf.queryExecution().executedPlan().collectLeaves()
    scans = [leaves.apply(i) for i in range(leaves.size())]
    pruned = [s for s in scans if "dynamicpruning" in s.toString().lower()]
    assert len(pruned) == 1
    return pruned[0].metrics().apply("numPartitions").value()


def test_only_wanted_months_are_read(spark, tmp_path):
    """Three years of made-up orders, one a day, and one without a date."""
    day = F.expr("date_add(DATE'1996-01-01', cast(id AS int))")
    days = spark.range(1096).select("id", F.when(F.col("id") < 1095, day).alias("date"))
    fact = days.select(
        F.date_format("date", "yyyyMMdd").cast("int").alias("lo_orderdate"), (F.col("id") % 5).alias("lo_custkey"),
        (F.col("id") % 3).alias("lo_suppkey"), F.lit(10.0).alias("lo_quantity"), F.lit(2).alias("lo_discount"),
        (F.col("id") + 1).alias("lo_extendedprice"), (F.col("id") + 7).alias("lo_revenue"))
    calendar = ssb.store_calendar(days, str(tmp_path / "calendar"))
    monthly = ssb.store_by_month(fact, str(tmp_path / "fact"))
    customer = spark.range(5).select(F.col("id").alias("c_custkey"), F.lit("A").alias("c_city"))
    supplier = spark.range(3).select(F.col("id").alias("s_suppkey"), F.lit("A").alias("s_city"))
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")  # so that the plan shows its scans directly
    try:
        year = lambda lo: ssb.discount_revenue(lo, calendar)
        month = lambda lo: ssb.city_drilldown(lo, calendar, customer, supplier, ["A"], "Dec1997")
        for query, folders in ((year, 12), (month, 1)):
            assert query(monthly).collect() == query(fact).collect() != []
            assert scan_of_fact(query(monthly)) == folders
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)
