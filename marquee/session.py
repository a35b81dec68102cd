"""Session settings and the shared folders the jobs write to.

Jobs that write tables (loads, upserts, quarantines, exports, streaming sinks)
write below one shared root.  That root is ``marquee.output.dir`` when the
session sets it, else a ``marquee`` folder inside the cluster's checkpoint
folder (``spark.checkpoint.dir``), which every executor can reach.  Nothing is
ever written to a machine-local temporary folder unless the caller chose it.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

OUTPUT_DIR_CONF = "marquee.output.dir"

# Settings a catalogue job wants from its session: adaptive execution with
# partition coalescing and skew-join splitting (the known-for lists and the
# crew lists each carry one very hot id), UTC timestamps, Arrow batches for the
# few vectorized Python helpers, and a disk-backed streaming state store.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # Let Spark remove round checkpoints of iterative jobs once unreferenced.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Streaming deduplication keeps every line key it has seen; RocksDB keeps
    # that state on local disk instead of executor memory.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(
    master: str | None = None,
    app_name: str = "marquee",
    shuffle_partitions: int | None = None,
    conf: dict[str, str] | None = None,
) -> SparkSession:
    """Create (or reuse) a session with the recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = dict(RECOMMENDED_CONF)
    settings["spark.ui.enabled"] = "false"
    settings["spark.ui.showConsoleProgress"] = "false"
    if shuffle_partitions:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(conf or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, stable across applications.

    Taken from ``spark.checkpoint.dir``, else from the folder given to
    ``SparkContext.setCheckpointDir`` (without the per-application folder
    Spark adds below it).  When neither is set, a ``marquee-checkpoints``
    folder inside the session's warehouse folder (``spark.sql.warehouse.dir``,
    shared storage on a cluster) is used and registered with the context.
    """
    sc = spark.sparkContext
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    current = sc.getCheckpointDir()
    if configured:
        root = configured
    elif current:
        root = current.rstrip("/").rsplit("/", 1)[0]
    else:
        root = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/marquee-checkpoints"
        if not sc.master.startswith("local") and root.startswith(("file:", "/")):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    if not current:
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def output_root(spark: SparkSession) -> str:
    """Root folder for the tables the jobs write."""
    configured = spark.conf.get(OUTPUT_DIR_CONF, None)
    if configured:
        return configured.rstrip("/")
    return checkpoint_root(spark) + "/marquee"


def output_path(spark: SparkSession, *parts: str) -> str:
    return "/".join([output_root(spark), *parts])


def folder_tag(root: str) -> str:
    """A short stable tag for a catalogue folder, keeping outputs of different folders apart."""
    return hashlib.sha1(root.rstrip("/").encode()).hexdigest()[:12]


def scratch_path(spark: SparkSession, label: str) -> str:
    """A fresh, unique folder inside the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/marquee-scratch/{label}-{uuid.uuid4().hex}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialize ``df`` in the shared checkpoint folder and drop its lineage.

    Used by iterative jobs so that plans stay short and a lost executor only
    costs recomputation back to the last checkpoint.  The rows are cached
    while the checkpoint is written, so they are computed once rather than
    once for the count and again for the write.
    """
    checkpoint_root(df.sparkSession)
    cached = df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return cached.checkpoint(eager=True)
    finally:
        cached.unpersist()


def stored(df: DataFrame, label: str) -> DataFrame:
    """``df`` written to a new table in the shared checkpoint folder, and read from there.

    Like a checkpoint, but compressed by column and with sizes that the planner knows.
    """
    path = scratch_path(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


class Steps:
    """Tables that only the next steps of one job read; ``clear`` removes them once its result is stored."""

    def __init__(self, spark: SparkSession) -> None:
        self.spark = spark
        self.paths: list[str] = []

    def store(self, df: DataFrame, label: str) -> DataFrame:
        """Write ``df`` as a new table in the shared checkpoint folder and return it as read from there."""
        self.paths.append(scratch_path(self.spark, label))
        df.write.parquet(self.paths[-1])
        return self.spark.read.schema(df.schema).parquet(self.paths[-1])

    def clear(self) -> None:
        sc = self.spark.sparkContext
        while self.paths:
            path = sc._jvm.org.apache.hadoop.fs.Path(self.paths.pop())
            path.getFileSystem(sc._jsc.hadoopConfiguration()).delete(path, True)
