"""Session settings and the shared scratch area jobs write intermediate tables to."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def prepare(spark: SparkSession) -> SparkSession:
    """Apply the settings every job relies on.

    Event times are epoch values interpreted in UTC, so the session time zone is UTC.
    Adaptive execution re-plans joins at run time from measured sizes (so a small side
    becomes a broadcast only after its size is known) and splits skewed partitions.
    Raw inputs come as very many small files. Opening one takes about as long as reading
    256 KB, so a task gets hundreds of them, not 32. A stream's new files are looked up again one by
    one; 64 tasks share that, where Spark would start one for each file.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.adaptive.enabled", "true")
    spark.conf.set("spark.sql.adaptive.skewJoin.enabled", "true")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    spark.conf.set("spark.sql.files.openCostInBytes", "256k")
    spark.conf.set("spark.sql.sources.parallelPartitionDiscovery.parallelism", "64")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this must be set to storage every executor can reach. Only a local
    session without the setting gets a fresh folder of its own.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
        root = jdir.get() if jdir.isDefined() else None
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder shared by the cluster")
        root = tempfile.mkdtemp(prefix="starloom-")
        spark.conf.set("spark.checkpoint.dir", root)
    spark.sparkContext.setCheckpointDir(root)
    return root


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unused path under the shared checkpoint folder for one run's output."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/starloom/{name}-{uuid.uuid4().hex[:12]}"
