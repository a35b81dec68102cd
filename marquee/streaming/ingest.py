"""Continuous ingestion of arriving dump lines with Structured Streaming.

The source is a folder (or a single file) of Parquet dump lines, read with
the declared schema.  Each job deduplicates deliveries by line key in the
stream's state store (no watermark: lines may arrive in any order and up to a
month late, and every one must count), applies the same validation rules as
the batch loaders, and writes through ``foreachBatch``.  Appending sinks
write each micro-batch into its own ``batch_id=N`` folder with overwrite
semantics, so a batch replayed after a failure replaces its own output and
every line lands exactly once.  Keyed tables are cut into buckets; a micro-batch
writes new versions of those that hold a changed key, and readers take the
newest complete version of each, so a batch that dies half-way loses nothing.
A job restarted with the same checkpoint folder resumes where it left off.

Each ``run_*`` function processes what is available and returns the query
(``availableNow`` trigger) - schedule it, or pass ``trigger`` to keep it
running.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from marquee.schemas import DUMP_LINES, FILE_LAYOUTS, TITLE_RATINGS_FILE
from marquee.sources.catalogue import path_exists
from marquee.sources.dumps import FIELDS, LINE_KEY, classify_lines, damage_reason, typed_fields, with_fields

BATCH_COLUMN = "batch_id"
BUCKET_COLUMN = "bucket"


def read_dump_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the dump lines under ``path`` (a folder of Parquet files, or one file)."""
    reader = spark.readStream.schema(DUMP_LINES)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if path_exists(spark, path) and fs.getFileStatus(hadoop_path).isFile():
        # A single file: watch it through a one-file glob in its folder.
        parent, name = path.rstrip("/").rsplit("/", 1)
        return reader.option("basePath", parent).parquet(f"{parent}/{name[:-1]}[{name[-1]}]")
    return reader.parquet(path)


def unique_lines(stream: DataFrame) -> DataFrame:
    """One row per dump line key, first delivery wins; state lives in the checkpoint."""
    return stream.dropDuplicates(LINE_KEY)


def _append_batch(df: DataFrame, path: str, batch_id: int) -> None:
    df.withColumn(BATCH_COLUMN, F.lit(batch_id)).write.mode("overwrite").option(
        "partitionOverwriteMode", "dynamic"
    ).partitionBy(BATCH_COLUMN).parquet(path)


def read_appended(spark: SparkSession, path: str, schema) -> DataFrame:
    """Read a table written batch by batch, without the batch column."""
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    full = T.StructType(list(schema.fields) + [T.StructField(BATCH_COLUMN, T.IntegerType())])
    return spark.read.schema(full).parquet(path).drop(BATCH_COLUMN)


def _bucket_folders(spark: SparkSession, path: str, before: int | None = None) -> dict[int, str]:
    """The newest complete folder of each bucket, among batches earlier than ``before``.

    A batch is complete once Spark has put its success marker beside the buckets.
    """
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs

    def found(pattern: str) -> list[str]:
        glob = hadoop.Path(f"{path}/{BATCH_COLUMN}=*/{pattern}")
        statuses = glob.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(glob) or []
        return [status.getPath().toString() for status in statuses]

    def batch(folder: str) -> int:
        return int(folder.rsplit(f"/{BATCH_COLUMN}=", 1)[1].split("/")[0])

    complete = {batch(marker) for marker in found("_SUCCESS")}
    folders = [(batch(folder), folder) for folder in found(f"{BUCKET_COLUMN}=*")]
    usable = sorted((number, folder) for number, folder in folders if number in complete and (before is None or number < before))
    return {int(folder.rsplit("=", 1)[1]): folder for _, folder in usable}


def _bucket_of(keys: list[str], buckets: int) -> Column:
    return F.pmod(F.xxhash64(*keys), F.lit(buckets)).cast("int")


def held_rows(spark: SparkSession, path: str, schema: T.StructType, before: int | None = None, buckets: list[int] | None = None) -> DataFrame:
    """Rows of a keyed table as it stood before a batch, from some or all of its buckets."""
    folders = _bucket_folders(spark, path, before)
    wanted = [folder for bucket, folder in folders.items() if buckets is None or bucket in buckets]
    if not wanted:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*wanted)


def merge_keyed(changed: DataFrame, path: str, keys: list[str], buckets: int, batch_id: int) -> None:
    """Put the ``changed`` rows in place of those with the same keys in the table at ``path``.

    Only buckets with a changed key are read, and written anew in a folder of
    this batch.  The rows held are those of earlier batches, so a repeated
    micro-batch does the same again.  Superseded folders are the owner's to delete.
    """
    spark = changed.sparkSession
    plain = changed.schema
    changed = changed.persist()
    touched = [row[0] for row in changed.select(_bucket_of(keys, buckets)).distinct().collect()]
    held = held_rows(spark, path, plain, batch_id, touched)
    same = reduce(and_, (held[key].eqNullSafe(changed[key]) for key in keys))
    merged = held.join(changed, same, "left_anti").unionByName(changed).withColumn(BUCKET_COLUMN, _bucket_of(keys, buckets))
    merged.repartition(BUCKET_COLUMN).write.mode("overwrite").partitionBy(BUCKET_COLUMN).parquet(f"{path}/{BATCH_COLUMN}={batch_id}")
    changed.unpersist()


def read_keyed(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read the current rows of a table kept by key."""
    return held_rows(spark, path, schema)


def start(stream: DataFrame, handler: Callable[[DataFrame, int], None], checkpoint: str,
           trigger: dict | None, output_mode: str = "append") -> StreamingQuery:
    writer = stream.writeStream.outputMode(output_mode).option("checkpointLocation", checkpoint).foreachBatch(handler)
    writer = writer.trigger(**(trigger or {"availableNow": True}))
    return writer.start()


def run_ingest_dump_lines(spark: SparkSession, source: str, target: str, checkpoint: str,
                          trigger: dict | None = None, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Parse arriving lines of all four files into typed tables and a quarantine.

    Writes ``<target>/<table>`` for each catalogue table and
    ``<target>/quarantine``.
    """
    stream = classify_lines(unique_lines(read_dump_stream(spark, source, max_files_per_trigger)))

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        for layout in FILE_LAYOUTS.values():
            rows = batch.where((F.col("source_file") == layout.source_file) & ~F.col("is_header")
                               & F.col("reason").isNull())
            _append_batch(rows.select("dump_date", "line_no", *typed_fields(F.col("line"), layout, F.col(FIELDS))),
                          f"{target}/{layout.table}", batch_id)
        damaged = batch.where(F.col("reason").isNotNull()).select(*LINE_KEY, "line", "reason")
        _append_batch(damaged, f"{target}/quarantine", batch_id)
        batch.unpersist()

    return start(stream, handle, checkpoint, trigger)


def run_load_title_ratings(spark: SparkSession, source: str, target: str, checkpoint: str,
                           trigger: dict | None = None, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Append typed rating rows to ``<target>/title_ratings``; damaged lines to ``<target>/quarantine``."""
    layout = TITLE_RATINGS_FILE
    lines = read_dump_stream(spark, source, max_files_per_trigger).where(F.col("source_file") == layout.source_file)
    stream = classify_lines(unique_lines(lines))

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        valid = batch.where(~F.col("is_header") & F.col("reason").isNull())
        _append_batch(valid.select("dump_date", "line_no", *typed_fields(F.col("line"), layout, F.col(FIELDS))),
                      f"{target}/{layout.table}", batch_id)
        _append_batch(batch.where(F.col("reason").isNotNull()).select(*LINE_KEY, "line", "reason"),
                      f"{target}/quarantine", batch_id)
        batch.unpersist()

    return start(stream, handle, checkpoint, trigger)


def run_quarantine_bad_lines(spark: SparkSession, source: str, target: str, checkpoint: str,
                             trigger: dict | None = None, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Append damaged lines, with their reasons, to ``target`` as they arrive."""
    stream = classify_lines(unique_lines(read_dump_stream(spark, source, max_files_per_trigger)))
    damaged = stream.where(F.col("reason").isNotNull()).select(*LINE_KEY, "line", "reason")
    return start(damaged, lambda batch, batch_id: _append_batch(batch, target, batch_id), checkpoint, trigger)


def run_latest_ratings(spark: SparkSession, source: str, target: str, checkpoint: str,
                       trigger: dict | None = None, max_files_per_trigger: int | None = None,
                       buckets: int = 64) -> StreamingQuery:
    """Keep ``target`` holding each title's latest valid rating line.

    The latest line per title (newest dump, then larger line number) is a
    streaming ``max`` aggregate, so a late line of an older dump never wins;
    every micro-batch merges the titles it changed into the table, which is
    cut into ``buckets`` by title (choose the number once per table).
    """
    layout = TITLE_RATINGS_FILE
    lines = read_dump_stream(spark, source, max_files_per_trigger).where(F.col("source_file") == layout.source_file)
    line, fields = F.col("line"), F.col(FIELDS)
    split = with_fields(lines.where(line != layout.header))
    valid = split.where(damage_reason(line, layout, fields).isNull()).select(
        "dump_date", "line_no", *typed_fields(line, layout, fields)
    )
    latest = valid.groupBy("tconst").agg(
        F.max(F.struct("dump_date", "line_no", "average_rating", "num_votes")).alias("w")
    ).select("tconst", "w.average_rating", "w.num_votes", "w.dump_date", "w.line_no")

    def handle(batch: DataFrame, batch_id: int) -> None:
        merge_keyed(batch, target, ["tconst"], buckets, batch_id)

    return start(latest, handle, checkpoint, trigger, output_mode="update")


def run_dump_line_counts(spark: SparkSession, source: str, target: str, checkpoint: str,
                         trigger: dict | None = None, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Keep ``target`` holding running line counts per dump and file, late lines in their own dump.

    Files without a known layout are counted too, with no headers and no damaged lines.
    """
    stream = classify_lines(unique_lines(read_dump_stream(spark, source, max_files_per_trigger)), keep_unknown=True)
    counts = stream.groupBy("dump_date", "source_file").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count("reason").alias("damaged"),
        F.count(F.when(F.col("is_header"), 1)).alias("headers"),
    ).withColumn("valid", F.col("lines") - F.col("damaged") - F.col("headers"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        merge_keyed(batch, target, ["dump_date", "source_file"], buckets=8, batch_id=batch_id)

    return start(counts, handle, checkpoint, trigger, output_mode="update")
