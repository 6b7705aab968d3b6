"""Spark session settings and the shared working folder.

Jobs that materialise intermediate tables (read-back checks, streaming sinks,
lineage cuts) write under the cluster's shared checkpoint folder,
``spark.checkpoint.dir``. The folder is read from the session and never
invented on a cluster: only a local-mode session without one gets a fresh
folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every job relies on; a cluster's own values for other keys stay.
JOB_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "static",
    # Streaming state (payload de-duplication, windowed counts) lives in RocksDB
    # on local disk rather than on the JVM heap, so it can grow past memory.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}

# Settings fixed when a session is first built by these jobs: no web UI.
BUILD_CONF = {"spark.ui.enabled": "false"}


def build_session(app_name: str = "staylens", master: str | None = None, conf: dict | None = None) -> SparkSession:
    """Create or reuse a session with the job settings applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for k, v in {**BUILD_CONF, **JOB_CONF, **(conf or {})}.items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    for k, v in JOB_CONF.items():
        spark.conf.set(k, v)
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    Taken from ``spark.checkpoint.dir`` or the context's checkpoint folder.
    A local-mode session with neither gets a new folder; any other session
    must name one, since executors need a folder they all share.
    """
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        base = spark.sparkContext.getCheckpointDir()
    if not base:
        master = spark.sparkContext.master or ""
        if not master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
        base = tempfile.mkdtemp(prefix="staylens-")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(base)
    return base


def shared_folder(spark: SparkSession, name: str) -> str:
    """A new, unique folder path under the shared checkpoint folder; Spark's writers create it."""
    return f"{checkpoint_dir(spark).rstrip('/')}/staylens/{name}-{uuid.uuid4().hex[:12]}"


def saved_table(df: DataFrame, name: str) -> DataFrame:
    """The rows of ``df``, written to the shared folder and read back.

    Cuts the lineage at a table that survives lost executors, so later steps
    neither repeat the work nor see a different outcome of it.
    """
    path = shared_folder(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists in its file system (local, HDFS or object store)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)
