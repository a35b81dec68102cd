"""Reading and writing the catalogue's Parquet tables.

A catalogue folder holds one Parquet dataset per table, named
``<table>.parquet``.  Reads always pass the declared schema, so a missing or
renamed column fails at analysis time instead of deep inside a query, and only
the columns a query selects are decoded (Parquet column pruning).
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession

from marquee.schemas import CATALOGUE_SCHEMAS
from marquee.session import cut_lineage


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read catalogue table ``name`` from folder ``root`` with its declared schema."""
    schema = CATALOGUE_SCHEMAS[name]
    return spark.read.schema(schema).parquet(table_path(root, name))


def title_basics(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "title_basics")


def title_ratings(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "title_ratings")


def title_crew(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "title_crew")


def name_basics(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "name_basics")


def title_episode(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "title_episode")


def dump_lines(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "dump_lines")


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its file system (local, HDFS, object store)."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hadoop_path)


def file_version(spark: SparkSession, path: str) -> str:
    """Time and length of a single file, which change when it is replaced; empty for a folder."""
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    status = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getFileStatus(hadoop_path)
    return f"@{status.getModificationTime()}-{status.getLen()}" if status.isFile() else ""


def _reads_from(df: DataFrame, path: str) -> bool:
    """Whether any file ``df`` reads lies below ``path``."""
    prefix = path.rstrip("/") + "/"
    bare = prefix.split(":", 1)[-1].lstrip("/")
    return any(f.split(":", 1)[-1].lstrip("/").startswith(bare) for f in df.inputFiles())


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as a Parquet table at ``path``, replacing what was there.

    When ``df`` reads from the table it replaces (an in-place rewrite), its
    rows are first checkpointed to the shared checkpoint folder so that the
    write never reads the folder it deletes.  Returns the table as read back.
    """
    spark = df.sparkSession
    source = cut_lineage(df) if _reads_from(df, path) else df
    writer = source.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    written = spark.read.parquet(path)
    return written.select(*df.columns)


def _complete_versions(spark: SparkSession, path: str) -> list[str]:
    """Folders of the complete versions below ``path``, oldest first."""
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs
    pattern = hadoop.Path(f"{path}/version-*/_SUCCESS")
    found = pattern.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(pattern) or []
    return sorted(status.getPath().getParent().toString() for status in found)


def read_last_version(spark: SparkSession, path: str) -> DataFrame | None:
    """The last complete version of a versioned table, or None if there is none."""
    versions = _complete_versions(spark, path)
    return spark.read.parquet(versions[-1]) if versions else None


def write_version(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as a new version below ``path`` and return it as read back.

    Versions are named by time and never changed; old ones are the owner's to delete.
    """
    version = f"{path}/version-{time.time_ns():020d}"
    df.write.parquet(version)
    return df.sparkSession.read.parquet(version).select(*df.columns)
