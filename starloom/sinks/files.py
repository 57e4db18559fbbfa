"""File sinks. A stored table keeps its versions side by side: loads replace or extend the current one."""

from __future__ import annotations

import re
import uuid

from pyarrow import fs, parquet
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starloom.operators.broadcast import small_side


def table_versions(spark: SparkSession, root: str, complete: bool = True) -> list[int]:
    """Version numbers of a versioned table: its ``version=<n>`` folders, ascending.

    A folder without ``_SUCCESS`` was left by a load that failed; ``complete=False`` counts it too.
    """
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(root)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(p):
        return []
    names = [st.getPath().getName() for st in fs.listStatus(p) if st.isDirectory()
             and (not complete or fs.exists(jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS")))]
    return sorted(int(n.split("=", 1)[1]) for n in names if n.startswith("version=") and n.split("=", 1)[1].isdigit())


def key_filters(keys: list[str]) -> dict[str, str]:
    """Parquet options that store a Bloom filter per row group for each column of ``keys``.

    A lookup of one key then skips row groups that don't hold it, also where the keys lie scattered
    over all files. Parquet leaves a filter out where a dictionary of all values answers the same, and
    sizes each by the number of its values.
    """
    return {f"parquet.bloom.filter.enabled#{k}": "true" for k in keys} | {"parquet.bloom.filter.adaptive.enabled": "true"}


#: Characters that Spark writes as %XX in the name of a partition's folder.
_ESCAPED = re.compile(r"""[\x01-\x1f"#%'*/:=?\\\x7f{\[\]^]""")


def _folder_name(column: str, value: str | None) -> str:
    text = _ESCAPED.sub(lambda c: f"%{ord(c[0]):02X}", value) if value else "__HIVE_DEFAULT_PARTITION__"
    return f"{column}={text}"


def _write_folders(df: DataFrame, target: str, partition_by: list[str]) -> None:
    """Write a partitioned Parquet table of very many small folders on a local or mounted disk.

    There Hadoop starts a process for each file and folder to set its permissions, and the driver moves
    the files one by one. Here the tasks write them in place, under names that a repeated task uses again,
    and ``_SUCCESS`` comes last.
    """
    names = [f"_folder_{i}" for i in range(len(partition_by))]
    # '' and NULL share a folder, so they must be one key here
    keys = {n: F.nullif(F.col(c).cast("string"), F.lit("")) for n, c in zip(names, partition_by)}
    rows = df.hint("rebalance", *partition_by).withColumns(keys)
    rows = rows.drop(*partition_by).sortWithinPartitions(*names)
    top, run = re.sub("^file:/+", "/", target), uuid.uuid4().hex[:12]

    def write(batches):
        store, file = fs.LocalFileSystem(), f"part-{TaskContext.get().partitionId():05d}-{run}.snappy.parquet"
        current = writer = None
        for batch in batches:
            keys = list(zip(*(batch.column(n).to_pylist() for n in names)))
            kept = batch.select([c for c in batch.schema.names if c not in names])
            starts = [i for i, key in enumerate(keys) if i == 0 or key != keys[i - 1]]
            for start, end in zip(starts, [*starts[1:], len(keys)]):
                if writer is None or keys[start] != current:
                    if writer:
                        writer.close()
                    current = keys[start]
                    folder = "/".join([top, *map(_folder_name, partition_by, current)])
                    store.create_dir(folder)
                    writer = parquet.ParquetWriter(f"{folder}/{file}", kept.schema, filesystem=store)
                writer.write_batch(kept.slice(start, end - start))
        if writer:
            writer.close()
        yield from ()

    rows.mapInArrow(write, "written int").write.format("noop").mode("overwrite").save()
    done = df.sparkSession.sparkContext._jvm.org.apache.hadoop.fs.Path(target, "_SUCCESS")
    done.getFileSystem(df.sparkSession.sparkContext._jsc.hadoopConfiguration()).create(done).close()


def _on_local_disk(spark: SparkSession, path: str) -> bool:
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getScheme() == "file"


def load_replace(
    df: DataFrame, root: str, replace: bool = True, partition_by: list[str] | None = None, lookup_keys: list[str] | None = None,
    many_folders: bool = False,
) -> str:
    """Load a stored table at ``root``: replace its rows, or append to them.

    Replacing writes the rows as a new version folder; appending adds them to the
    current version. Earlier versions are left in place (nothing is deleted), and
    :func:`read_current` reads the latest complete one. Returns the folder written.

    With ``partition_by`` there is one folder per value, and rows are first rebalanced on those
    columns, so files come out at a sensible size instead of one tiny file per task and folder.
    Tables read by single keys name them in ``lookup_keys`` (see :func:`key_filters`). With
    ``many_folders`` a local disk gets the folders straight from the tasks, which is much faster for
    thousands of them.
    """
    spark = df.sparkSession
    versions = table_versions(spark, root)
    if replace or not versions:
        used = table_versions(spark, root, complete=False)
        target = f"{root.rstrip('/')}/version={(used[-1] + 1) if used else 1}"
        mode = "errorifexists"
    else:
        target = f"{root.rstrip('/')}/version={versions[-1]}"
        mode = "append"
    options = key_filters(lookup_keys) if lookup_keys else {}
    if partition_by and many_folders and not lookup_keys and _on_local_disk(spark, target):
        _write_folders(df, target, partition_by)
    elif partition_by:
        df.hint("rebalance", *partition_by).write.mode(mode).options(**options).partitionBy(*partition_by).parquet(target)
    else:
        df.write.mode(mode).options(**options).parquet(target)
    return target


def current_path(spark: SparkSession, root: str) -> str:
    """The folder of the latest complete version of a table written by :func:`load_replace`."""
    versions = table_versions(spark, root)
    if not versions:
        raise FileNotFoundError(f"no version of a table under {root}")
    return f"{root.rstrip('/')}/version={versions[-1]}"


def read_current(spark: SparkSession, root: str) -> DataFrame:
    """The latest complete version of a table written by :func:`load_replace`."""
    return spark.read.parquet(current_path(spark, root))


def load_days(rows: DataFrame, root: str, day: str, days: DataFrame) -> None:
    """Replace what the table at ``root`` holds for ``days`` by ``rows``; other days stay as they are.

    ``day`` names the date column of both frames. The rows go to a new version, and the days it
    stands for are noted last, so a load that fails changes nothing. A day without rows becomes empty.
    """
    version = int(load_replace(rows, f"{root}/rows", partition_by=[day]).rsplit("=", 1)[1])
    noted = days.select(day).distinct().withColumn("loaded", F.lit(version))
    noted.write.mode("errorifexists").parquet(f"{root}/days/version={version}")


def read_days(spark: SparkSession, root: str, day: str) -> DataFrame:
    """The rows of a table written by :func:`load_days`, each day as last loaded."""
    noted = spark.read.parquet(*[f"{root}/days/version={v}" for v in table_versions(spark, f"{root}/days")])
    latest = noted.groupBy(F.col(day).alias("_day")).agg(F.max("loaded").alias("_loaded"))
    rows = spark.read.parquet(f"{root}/rows")
    current = F.col(day).eqNullSafe(F.col("_day")) & (F.col("version") == F.col("_loaded"))
    return rows.join(small_side(latest), current, "left_semi").drop("version")


def read_parquet(spark: SparkSession, path: str, schema: StructType | None = None, columns: list[str] | None = None) -> DataFrame:
    """Read a Parquet table; a schema recovers partition columns with their declared types."""
    r = spark.read
    if schema is not None:
        r = r.schema(schema)
    df = r.parquet(path)
    return df.select(*columns) if columns else df


# Marker written for NULL so that it reads back as NULL while "" reads back as ''.
CSV_NULL = "\\N"

# CSV options that write every field quoted, double embedded quotes and keep spaces.
QUOTED_CSV = {
    "header": "true",
    "quoteAll": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
    "nullValue": CSV_NULL,
    "emptyValue": "",
}


def write_csv_quoted(df: DataFrame, path: str) -> None:
    """UTF-8 CSV with a header, every field quoted and embedded quotes doubled.

    NULL is written as ``\\N`` so it stays distinct from the empty string. Written in
    parallel as a folder of part files, each with its own header; readers treat the
    folder as one CSV table.
    """
    df.write.mode("errorifexists").options(**QUOTED_CSV).csv(path)


def read_csv_quoted(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read back what :func:`write_csv_quoted` wrote, by column name from the header."""
    return (
        spark.read.schema(schema)
        .options(
            header="true",
            quote='"',
            escape='"',
            ignoreLeadingWhiteSpace="false",
            ignoreTrailingWhiteSpace="false",
            encoding="UTF-8",
            multiLine="true",
            enforceSchema="false",
            nullValue=CSV_NULL,
            emptyValue="",
        )
        .csv(path)
    )
