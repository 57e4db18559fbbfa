"""Lookups of single keys skip row groups by the Bloom filters stored with them."""

import glob

from pyspark.sql import functions as F

from starloom.jobs.music import store_query_first
from starloom.sinks.files import load_replace


def filter_offsets(spark, folder: str, column: str) -> list[int]:
    """Where each row group's filter for ``column`` starts, from the file footers; -1 without one."""
    jvm = spark.sparkContext._jvm
    found = []
    for path in glob.glob(f"{folder}/*.parquet"):
        file = jvm.org.apache.parquet.hadoop.util.HadoopInputFile.fromPath(
            jvm.org.apache.hadoop.fs.Path(path), spark.sparkContext._jsc.hadoopConfiguration())
        reader = jvm.org.apache.parquet.hadoop.ParquetFileReader.open(file)
        for block in reader.getFooter().getBlocks():
            found += [c.getBloomFilterOffset() for c in block.getColumns() if c.getPath().toDotString() == column]
        reader.close()
    return found


def scanned_rows(df) -> int:
    """Rows that the scan hands on: those of the row groups it could not skip."""
    df.collect()
    plan = df._jdf.queryExecution().executedPlan()
    return plan.collectLeaves().head().metrics().apply("numOutputRows").value()


def test_absent_key_reads_no_row_group(spark, tmp_path):
    """Keys are scattered over all files, so the least and greatest of a file exclude nothing."""
    rows = spark.range(400_000).select((F.col("id") * 2).alias("k"), F.xxhash64("id").alias("v")).repartition(4, "v")
    plain, filtered = load_replace(rows, str(tmp_path / "a")), load_replace(rows, str(tmp_path / "b"), lookup_keys=["k"])
    assert set(filter_offsets(spark, plain, "k")) == {-1}
    offsets = filter_offsets(spark, filtered, "k")
    assert len(offsets) == 4 and min(offsets) > 0
    absent = [40_001, 300_007, 500_009]
    read = {path: sum(scanned_rows(spark.read.parquet(path).where(F.col("k") == k)) for k in absent) for path in (plain, filtered)}
    assert read[plain] >= 200_000 and read[filtered] <= read[plain] / 10  # a filter errs for one key in a hundred
    assert spark.read.parquet(filtered).where("k = 40000").count() == 1


def test_absent_session_is_not_read(spark, sf01, tmp_path):
    log = spark.read.parquet(f"{sf01}/listen_log.parquet")
    items = store_query_first(log.where("sessionId % 2 = 0"), "session_items", str(tmp_path))
    low, high = items.agg(F.min("session_id"), F.max("session_id")).first()
    assert low < 101 < high
    assert scanned_rows(items.where("session_id = 101")) == 0
