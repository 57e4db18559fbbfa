"""Physical layouts: files of a sorted table, and tables created anew or only where absent."""

from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from starloom.operators import layout
from starloom.plans import ssb
from starloom.sinks.files import read_current


def test_sorted_files_hold_disjoint_ranges_in_order(spark, tmp_path):
    layout.write_range_sorted(spark.range(5000).select((F.col("id") * 7919 % 5000).alias("v")), str(tmp_path / "t"), "v", 4)
    ranges = []
    for file in sorted((tmp_path / "t").glob("*.parquet")):
        values = [r.v for r in spark.read.parquet(str(file)).collect()]
        assert values == sorted(values)
        ranges.append((values[0], values[-1]))
    ranges.sort()
    assert len(ranges) == 4 and all(a[1] < b[0] for a, b in zip(ranges, ranges[1:]))


def test_clustered_files_are_skipped_by_any_key(spark, tmp_path):
    """A benchmark query's filters on a month, 1 of 10 customers and 1 of 10 suppliers, on made-up orders."""
    orders = spark.range(64_000).select(
        F.expr("date_add(DATE'1996-01-01', cast(id % 1000 AS int))").alias("day"),
        *[F.pmod(F.xxhash64("id", F.lit(k)), F.lit(100)).alias(k) for k in ("customer", "supplier")])
    layout.write_range_sorted(orders, str(tmp_path / "sorted"), "day", 512)
    layout.write_clustered(orders, str(tmp_path / "clustered"), ["day", "customer", "supplier"], 512)
    def files_left(name, wanted):
        """Files whose least and greatest values leave room for a wanted row."""
        stored = spark.read.parquet(str(tmp_path / name))
        ranges = stored.groupBy(F.input_file_name()).agg(*[f(c).alias(f"{c}_{f.__name__}") for c in wanted for f in (F.min, F.max)])
        for c, (low, high) in wanted.items():
            ranges = ranges.where((F.col(f"{c}_min") <= F.lit(high)) & (F.col(f"{c}_max") >= F.lit(low)))
        return ranges.count()

    people = {"customer": (20, 29), "supplier": (60, 69)}
    month = {"day": ("1997-12-01", "1997-12-31")}
    left = [files_left(name, wanted) for wanted in (people, people | month) for name in ("sorted", "clustered")]
    assert left[0] > 4 * left[1] and left[2] > left[3], left
    assert spark.read.parquet(str(tmp_path / "clustered")).exceptAll(orders).isEmpty()


def test_curve_over_missing_and_few_values(spark):
    df = spark.createDataFrame([(1, None), (1, 2.0), (2, 2.0), (None, None)], "a int, b double")
    places = {(r.a, r.b): r.p for r in layout.along_curve(df, ["a", "b"], "p").collect()}
    assert len(set(places.values())) == 4 and max(places, key=places.get) == (None, None)
    assert layout.along_curve(df.limit(0), ["a"], "p").count() == 0
    with pytest.raises(ValueError):
        layout.along_curve(df.withColumn("c", F.lit("x")), ["c"], "p")


def test_tables_are_created_where_absent_or_all_afresh(spark):
    db = "layout_test"
    load = lambda n, **how: layout.reset_namespace(spark, db, ["items"], SimpleNamespace(items=spark.range(n)), **how).first().rows
    assert [load(3, afresh=False), load(5, afresh=False), load(5)] == [3, 3, 5]
    spark.range(2).write.saveAsTable(f"{db}.owned")
    with pytest.raises(ValueError):
        layout.reset_namespace(spark, db, ["owned"], SimpleNamespace(owned=spark.range(1)))


def test_the_number_of_buckets_grows_with_the_stored_table(spark, tmp_path, monkeypatch):
    spark.range(20_000).write.parquet(f"{tmp_path}/small")
    spark.range(200_000).write.parquet(f"{tmp_path}/large")
    small, large = spark.read.parquet(f"{tmp_path}/small"), spark.read.parquet(f"{tmp_path}/large")
    assert layout.bucket_count(large) == 8
    monkeypatch.setattr(layout, "BUCKET_BYTES", 5_000)
    assert 8 < layout.bucket_count(small) < layout.bucket_count(large) / 5


def benchmark_files(spark, root, lines):
    """Text files of the benchmark's tables, filled with made-up numbers."""
    for name, schema in ssb.TABLE_SCHEMAS.items():
        columns = [F.col("id").cast(f.dataType).alias(f.name) for f in spark.createDataFrame([], schema).schema]
        rows = spark.range(lines if name == "lineorder" else 5).select(*columns)
        rows.write.options(sep="|", compression="gzip", header="false").csv(f"{root}/{name}")


def test_benchmark_files_load_into_more_buckets_the_larger_they_are(spark, tmp_path, monkeypatch):
    benchmark_files(spark, f"{tmp_path}/raw", 5000)
    monkeypatch.setattr(layout, "BUCKET_BYTES", 2_000)
    tables = ssb.load_tables(spark, f"{tmp_path}/raw", f"{tmp_path}/tables")
    assert len(tables["lineorder"].inputFiles()) > 8 and tables["lineorder"].count() == 5000


def test_benchmark_text_is_parsed_once_for_both_layouts(spark, tmp_path, monkeypatch):
    benchmark_files(spark, f"{tmp_path}/raw", 20)
    odd = spark.createDataFrame([(None, 7), (None, 7), (3, None)], "lo_partkey bigint, lo_orderdate int")
    declared = spark.createDataFrame([], ssb.TABLE_SCHEMAS["lineorder"])
    declared.unionByName(odd, allowMissingColumns=True).write.mode("append").options(
        sep="|", compression="gzip", header="false").csv(f"{tmp_path}/raw/lineorder")
    read_from, store = [], ssb.store_colocated

    def noted(fact, part, buckets):
        read_from.extend(fact.inputFiles() + part.inputFiles())
        return store(fact, part, buckets)

    monkeypatch.setattr(ssb, "store_colocated", noted)
    tables = ssb.load_tables(spark, f"{tmp_path}/raw", f"{tmp_path}/tables")
    assert read_from and all(file.endswith(".parquet") for file in read_from)
    for name in ("lineorder", "part"):
        plain, colocated = ([tuple(r) for r in tables[t].collect()] for t in (f"{name}_plain", name))
        assert sorted(plain, key=str) == sorted(colocated, key=str)
    found = [(r.lo_partkey, r.lo_orderdate) for r in tables["lineorder"].where("lo_orderkey is null").collect()]
    assert sorted(found, key=str) == [(3, None), (None, 7), (None, 7)]
    assert {r.layout for r in read_current(spark, f"{tmp_path}/tables/load_times").collect()} == {"plain", "colocated"}
