"""Star-schema benchmark: load the lineorder fact and its dimensions, run its queries.

The fact is stored bucketed on ``lo_partkey`` (rows of one part land in one bucket of
both the fact and the part table, so their join needs no exchange) and sorted by
``lo_orderdate`` within buckets. Dimension tables are joined after their filters; a
filtered dimension is small, and adaptive execution broadcasts it once measured. The
date dimension has one row per calendar day and is stored as its own table, so its size
estimate is that of the calendar, however large the orders it came from; it is
broadcast after a size check.

A fact stored by month (:func:`store_by_month`) is also joined to the calendar on the month, so the
months that a calendar filter leaves decide at run time which folders are read.
"""

from __future__ import annotations

import time

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.operators.broadcast import small_side
from starloom.operators.layout import bucket_count, write_bucketed
from starloom.session import scratch_path
from starloom.sinks.files import load_replace, read_current
from starloom.sources.files import load_delimited_gzip

#: Partition column of a fact stored by month.
ORDER_MONTH = "lo_ordermonth"

#: The benchmark's files hold these columns, in this order, without a header.
TABLE_SCHEMAS = {
    "lineorder": """
        lo_orderkey bigint, lo_linenumber int, lo_custkey bigint, lo_partkey bigint, lo_suppkey bigint,
        lo_orderdate int, lo_orderpriority string, lo_shippriority string, lo_quantity double,
        lo_extendedprice bigint, lo_ordertotalprice bigint, lo_discount int, lo_revenue bigint,
        lo_supplycost bigint, lo_tax int, lo_commitdate int, lo_shipmode string""",
    "part": """
        p_partkey bigint, p_name string, p_mfgr string, p_category string, p_brand1 string, p_color string,
        p_type string, p_size int, p_container string""",
    "supplier": """
        s_suppkey bigint, s_name string, s_address string, s_city string, s_nation string, s_region string,
        s_phone string""",
    "customer": """
        c_custkey bigint, c_name string, c_address string, c_city string, c_nation string, c_region string,
        c_phone string, c_mktsegment string""",
    "dwdate": """
        d_datekey int, d_date string, d_dayofweek string, d_month string, d_year int, d_yearmonthnum int,
        d_yearmonth string, d_daynuminweek int, d_daynuminmonth int, d_daynuminyear int, d_monthnuminyear int,
        d_weeknuminyear int, d_sellingseason string, d_lastdayinweekfl string, d_lastdayinmonthfl string,
        d_holidayfl string, d_weekdayfl string""",
}


def date_dimension(dates: DataFrame, col: str = "date") -> DataFrame:
    """Calendar attributes of each distinct date: key yyyyMMdd, year, 'Dec1997' month label."""
    d = dates.select(F.to_date(col).alias("_d")).where(F.col("_d").isNotNull()).distinct()
    return d.select(
        F.date_format("_d", "yyyyMMdd").cast("int").alias("d_datekey"),
        F.date_format("_d", "yyyy-MM-dd").alias("d_date"),
        F.year("_d").alias("d_year"),
        (F.year("_d") * 100 + F.month("_d")).alias("d_yearmonthnum"),
        F.date_format("_d", "MMMyyyy").alias("d_yearmonth"),
        F.month("_d").alias("d_monthnuminyear"),
        F.dayofmonth("_d").alias("d_daynuminmonth"),
    )


def store_calendar(dates: DataFrame, root: str, col: str = "date") -> DataFrame:
    """Store the date dimension of ``dates`` as its own table and return it as stored."""
    load_replace(date_dimension(dates, col), root)
    return read_current(dates.sparkSession, root)


def store_by_month(lineorder: DataFrame, root: str) -> DataFrame:
    """Store the fact with a folder per order month (yyyyMM) and return it as stored."""
    month = F.floor(F.col("lo_orderdate") / 100).cast("int")
    load_replace(lineorder.withColumn(ORDER_MONTH, month), root, partition_by=[ORDER_MONTH])
    return read_current(lineorder.sparkSession, root)


def _dates(dwdate: DataFrame) -> DataFrame:
    return small_side(dwdate)


def _month(lineorder: DataFrame) -> list[str]:
    """The month column of a fact stored by month."""
    return [ORDER_MONTH] if ORDER_MONTH in lineorder.columns else []


def _on_date(lo: DataFrame, d: DataFrame) -> Column:
    same = lo["lo_orderdate"] == d["d_datekey"]
    return same & (lo[ORDER_MONTH] == d["d_yearmonthnum"]) if _month(lo) else same


def discount_revenue(
    lineorder: DataFrame, dwdate: DataFrame, year: int = 1997, discount: tuple[int, int] = (1, 3), max_quantity: int = 24
) -> DataFrame:
    """Revenue gained from discounts: one row, NULL when nothing qualifies."""
    lo = lineorder.where(
        F.col("lo_discount").between(*discount) & (F.col("lo_quantity") < max_quantity)
    ).select("lo_orderdate", "lo_extendedprice", "lo_discount", *_month(lineorder))
    d = _dates(dwdate.where(F.col("d_year") == year).select("d_datekey", "d_yearmonthnum"))
    j = lo.join(d, _on_date(lo, d))
    return j.agg(F.sum(F.col("lo_extendedprice") * F.col("lo_discount")).cast("bigint").alias("revenue"))


def brand_revenue(
    lineorder: DataFrame, dwdate: DataFrame, part: DataFrame, supplier: DataFrame, category: str, region: str
) -> DataFrame:
    """Revenue by year and brand for one part category and one supplier region.

    Fact rows without an order date still count, under a NULL year.
    """
    p = part.where(F.col("p_category") == category).select("p_partkey", "p_brand1")
    s = supplier.where(F.col("s_region") == region).select("s_suppkey")
    lo = lineorder.select("lo_partkey", "lo_suppkey", "lo_orderdate", "lo_revenue")
    j = (
        lo.join(p, lo["lo_partkey"] == p["p_partkey"])
        .join(s, lo["lo_suppkey"] == s["s_suppkey"])
        .join(_dates(dwdate.select("d_datekey", "d_year")), lo["lo_orderdate"] == F.col("d_datekey"), "left")
    )
    return j.groupBy("d_year", "p_brand1").agg(F.sum("lo_revenue").cast("bigint").alias("revenue")).select(
        "revenue", "d_year", "p_brand1"
    )


def city_drilldown(
    lineorder: DataFrame, dwdate: DataFrame, customer: DataFrame, supplier: DataFrame, cities: list[str], yearmonth: str
) -> DataFrame:
    """Revenue by customer city, supplier city and year for given cities in one month."""
    c = customer.where(F.col("c_city").isin(cities)).select("c_custkey", "c_city")
    s = supplier.where(F.col("s_city").isin(cities)).select("s_suppkey", "s_city")
    d = _dates(dwdate.where(F.col("d_yearmonth") == yearmonth).select("d_datekey", "d_year", "d_yearmonthnum"))
    lo = lineorder.select("lo_custkey", "lo_suppkey", "lo_orderdate", "lo_revenue", *_month(lineorder))
    j = (
        lo.join(d, _on_date(lo, d))
        .join(c, lo["lo_custkey"] == c["c_custkey"])
        .join(s, lo["lo_suppkey"] == s["s_suppkey"])
    )
    return (
        j.groupBy("c_city", "s_city", "d_year")
        .agg(F.sum("lo_revenue").cast("bigint").alias("revenue"))
        .orderBy(F.col("d_year").asc(), F.col("revenue").desc())
    )


def daily_revenue(lineorder: DataFrame, part: DataFrame, colocated: bool = False) -> DataFrame:
    """Discount revenue per order date over fact rows that have a part, in date order.

    With both tables ``colocated`` (bucketed on the part key) the join runs bucket by bucket.
    """
    keys = part.select("p_partkey")
    j = lineorder.select("lo_partkey", "lo_orderdate", "lo_extendedprice", "lo_discount").join(
        keys.hint("merge") if colocated else keys, F.col("lo_partkey") == F.col("p_partkey")
    )
    return (
        j.groupBy("lo_orderdate")
        .agg(F.sum(F.col("lo_extendedprice") * F.col("lo_discount")).cast("bigint").alias("revenue"))
        .orderBy("lo_orderdate")
    )


def profit_by_nation(
    lineorder: DataFrame, dwdate: DataFrame, part: DataFrame, customer: DataFrame, supplier: DataFrame, region: str
) -> DataFrame:
    """Profit in cents per order year and customer nation, for trade within one region."""
    lo = lineorder.where(F.col("lo_revenue").isNotNull() & F.col("lo_supplycost").isNotNull()).select(
        "lo_custkey", "lo_partkey", "lo_suppkey", "lo_orderdate", "lo_revenue", "lo_supplycost"
    )
    c = customer.where(F.col("c_region") == region).select("c_custkey", "c_nation")
    s = supplier.where(F.col("s_region") == region).select("s_suppkey")
    d = _dates(dwdate.select("d_datekey", "d_year"))
    j = (
        lo.join(d, lo["lo_orderdate"] == d["d_datekey"])
        .join(s, lo["lo_suppkey"] == s["s_suppkey"])
        .join(c, lo["lo_custkey"] == c["c_custkey"])
        .join(part.select("p_partkey"), lo["lo_partkey"] == F.col("p_partkey"))
    )
    profit = F.sum(F.col("lo_revenue") - F.col("lo_supplycost")).cast("bigint")
    return j.groupBy("d_year", "c_nation").agg(profit.alias("profit"))


def store_colocated(lineorder: DataFrame, part: DataFrame, buckets: int) -> tuple[DataFrame, DataFrame]:
    """Store the fact and the part table bucketed on part key, the fact sorted by date per bucket."""
    fact = write_bucketed(lineorder, "lineorder", "lo_partkey", buckets, sort_by="lo_orderdate")
    return fact, write_bucketed(part, "part", "p_partkey", buckets)


def load_tables(spark: SparkSession, raw_root: str, out: str, buckets: int | None = None) -> dict[str, DataFrame]:
    """Bulk-load the five tables from '|'-delimited gzip files under ``raw_root/<table>``.

    Fact and parts are stored twice, plain and co-located (bucketed on part key, the fact sorted by
    date per bucket). Their text is unpacked and parsed once, for the plain tables, which then fill the
    co-located ones. ``out/load_times`` has the seconds that each layout took from the text files on,
    so those of the co-located one include the plain one. By default the number of ``buckets`` follows
    from the size of the fact's files. The other dimensions are stored once, small enough for every
    task to get a copy. Returns the stored tables, the plain layout as ``lineorder_plain`` and ``part_plain``.
    """
    raw = {name: load_delimited_gzip(spark, f"{raw_root}/{name}", schema, "|") for name, schema in TABLE_SCHEMAS.items()}
    buckets = buckets or bucket_count(raw["lineorder"])

    def store(name: str) -> DataFrame:
        load_replace(raw[name], f"{out}/{name}")
        return read_current(spark, f"{out}/{name}")

    tables = {name: store(name) for name in ("supplier", "customer", "dwdate")}
    timings = {}
    (tables["lineorder_plain"], tables["part_plain"]), timings["plain"] = timed(lambda: (store("lineorder"), store("part")))
    (tables["lineorder"], tables["part"]), seconds = timed(
        store_colocated, tables["lineorder_plain"], tables["part_plain"], buckets
    )
    timings["colocated"] = timings["plain"] + seconds
    load_replace(spark.createDataFrame(list(timings.items()), "layout string, seconds double"), f"{out}/load_times")
    return tables


def compare_layouts(tables: dict[str, DataFrame], category: str, region: str, cities: list[str], yearmonth: str) -> DataFrame:
    """Time four queries over the plain and the co-located layout of :func:`load_tables`.

    Every result is written in full, and both layouts must give the same rows. Returns seconds per
    layout, the gain in percent, and the number of rows and total revenue of each result.
    """
    spark = tables["lineorder"].sparkSession
    dwdate, supplier, customer = tables["dwdate"], tables["supplier"], tables["customer"]
    queries = {
        "oneDim": lambda lo, part, colocated: discount_revenue(lo, dwdate),
        "twoDim": lambda lo, part, colocated: brand_revenue(lo, dwdate, part, supplier, category, region),
        "drill": lambda lo, part, colocated: city_drilldown(lo, dwdate, customer, supplier, cities, yearmonth),
        "oneDimSameDist": daily_revenue,
    }
    out = scratch_path(spark, "layout-results")
    rows = []
    for name, query in queries.items():
        plain = lambda: load_replace(query(tables["lineorder_plain"], tables["part_plain"], False), f"{out}/{name}/plain")
        colocated = lambda: load_replace(query(tables["lineorder"], tables["part"], True), f"{out}/{name}/colocated")
        (_, plain_seconds), (_, colocated_seconds) = timed(plain), timed(colocated)
        a, b = read_current(spark, f"{out}/{name}/plain"), read_current(spark, f"{out}/{name}/colocated")
        if not (a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()):
            raise ValueError(f"the two layouts give different results for {name}")
        count, revenue = a.agg(F.count(F.lit(1)), F.sum("revenue")).first()
        gain = 100 * (plain_seconds - colocated_seconds) / plain_seconds
        rows.append((name, plain_seconds, colocated_seconds, gain, count, revenue))
    return spark.createDataFrame(
        rows, "query string, plain_seconds double, colocated_seconds double, gain_pct double, result_rows bigint, revenue bigint"
    )


def timed(fn, *args, **kwargs):
    """Run ``fn`` and return (result, seconds)."""
    t = time.perf_counter()
    out = fn(*args, **kwargs)
    return out, time.perf_counter() - t
