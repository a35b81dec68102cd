"""Results that follow the arriving dump lines: genre statistics and alarms for silent files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from marquee.schemas import DUMP_LINES, STRING_LIST, TITLE_BASICS_FILE
from marquee.sources.dumps import FIELDS, damage_reason, typed_fields, with_fields
from marquee.streaming.ingest import held_rows, merge_keyed, read_dump_stream, read_keyed, start

TITLE_VERSIONS = T.StructType([
    T.StructField("tconst", T.StringType()),
    T.StructField("dump_date", T.DateType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("runtime_minutes", T.IntegerType()),
    T.StructField("genres", STRING_LIST),
])
RUNTIME_COUNTS = T.StructType([
    T.StructField("genre", T.StringType()),
    T.StructField("runtime_minutes", T.IntegerType()),
    T.StructField("titles", T.LongType()),
])
ALARMS = T.StructType([
    T.StructField("dump_date", T.DateType()),
    T.StructField("source_file", T.StringType()),
    T.StructField("last_landed_at", T.TimestampType()),
    T.StructField("alarm_at", T.TimestampType()),
    T.StructField("lines", T.LongType()),
])


# -- runtime statistics per genre -------------------------------------------------------

def _apply_titles(rows: DataFrame, target: str, batch_id: int, buckets: int) -> None:
    """Merge title versions into the tables at ``target``, and what they change into the counts.

    Counts are kept by genre and runtime, so a value that a title no longer has
    is taken back from the minimum and maximum as well.  Both tables are read as
    they stood before this batch; repeating it gives the same.
    """
    spark = rows.sparkSession
    titles, counts = f"{target}/titles", f"{target}/runtime_counts"
    order = F.struct("dump_date", "line_no")
    newest = rows.groupBy("tconst").agg(F.max(F.struct("dump_date", "line_no", "runtime_minutes", "genres")).alias("new"))
    held = held_rows(spark, titles, TITLE_VERSIONS, batch_id).select("tconst", order.alias("old_order"), F.struct("runtime_minutes", "genres").alias("old"))
    both = newest.join(held, "tconst", "left")
    is_newer = F.col("old_order").isNull() | (F.struct("new.dump_date", "new.line_no") > F.col("old_order"))
    changed = both.where(is_newer).persist()

    def counted(version: str, step: int) -> DataFrame:
        return changed.select(F.explode(f"{version}.genres").alias("genre"), f"{version}.runtime_minutes", F.lit(step).alias("step"))

    steps = counted("new", 1).unionByName(counted("old", -1)).where("runtime_minutes IS NOT NULL")
    changes = steps.groupBy("genre", "runtime_minutes").agg(F.sum("step").alias("step")).where("step != 0")
    before = held_rows(spark, counts, RUNTIME_COUNTS, batch_id)
    sums = changes.join(before, ["genre", "runtime_minutes"], "left").select(
        "genre", "runtime_minutes", (F.col("step") + F.coalesce("titles", F.lit(0))).alias("titles")
    )
    merge_keyed(sums, counts, ["genre", "runtime_minutes"], 1, batch_id)
    merge_keyed(changed.select("tconst", "new.*"), titles, ["tconst"], buckets, batch_id)
    changed.unpersist()


def run_genre_runtime_stats(spark: SparkSession, titles: DataFrame, source: str, target: str, checkpoint: str,
                            trigger: dict | None = None, max_files_per_trigger: int | None = None,
                            buckets: int = 64) -> StreamingQuery:
    """Keep the runtime statistics per genre current while title lines arrive.

    ``titles`` is the table to start from; it is read once, when the tables at
    ``target`` don't exist yet.  A title counts with its newest version only
    (latest dump, then larger line), in whatever order lines arrive, so repeated
    deliveries and late lines of older dumps change nothing.
    """
    layout = TITLE_BASICS_FILE
    if held_rows(spark, f"{target}/titles", TITLE_VERSIONS).isEmpty():
        undated = {"dump_date": F.lit(None).cast("date"), "line_no": F.lit(None).cast("long")}
        _apply_titles(titles.withColumns(undated).select(*TITLE_VERSIONS.names), target, -1, buckets)
    line, fields = F.col("line"), F.col(FIELDS)
    lines = read_dump_stream(spark, source, max_files_per_trigger).where((F.col("source_file") == layout.source_file) & (line != layout.header))
    valid = with_fields(lines).where(damage_reason(line, layout, fields).isNull())
    rows = valid.select("dump_date", "line_no", *typed_fields(line, layout, fields)).select(*TITLE_VERSIONS.names)
    return start(rows, lambda batch, batch_id: _apply_titles(batch, target, batch_id, buckets), checkpoint, trigger)


def read_genre_runtime_stats(spark: SparkSession, target: str) -> DataFrame:
    """Average, minimum and maximum runtime per genre, as of the last finished batch."""
    counts = read_keyed(spark, f"{target}/runtime_counts", RUNTIME_COUNTS).where("titles > 0")
    total = F.sum(F.col("runtime_minutes").cast("long") * F.col("titles"))
    return counts.groupBy("genre").agg(
        (total / F.sum("titles")).cast("float").alias("avg_runtime"),
        F.min("runtime_minutes").alias("min_runtime"),
        F.max("runtime_minutes").alias("max_runtime"),
    )


# -- alarms for silent files ----------------------------------------------------------------

def run_silent_dumps(spark: SparkSession, source: str, target: str, checkpoint: str,
                     trigger: dict | None = None, max_files_per_trigger: int | None = None,
                     silence: str = "48 hours") -> StreamingQuery:
    """Raise one alarm for each file of a dump that had no line for the time of ``silence``.

    Lines arrive in order of ``landed_at``.  A file's lines form a session that
    ends when nothing follows within the silence; it closes, and its state goes,
    once a line of any file has landed by then.  The first session of a file to
    close is its alarm; later ones are dropped.  Alarms are few, so their
    distinct lines are counted in the source when they are raised, rather than
    kept in the state.
    """
    lines = read_dump_stream(spark, source, max_files_per_trigger).withWatermark("landed_at", "0 seconds")
    sessions = lines.groupBy("dump_date", "source_file", F.session_window("landed_at", silence).alias("session")).agg(F.max("landed_at").alias("last_landed_at"))
    key = ["dump_date", "source_file"]

    def handle(batch: DataFrame, batch_id: int) -> None:
        closed = batch.groupBy(*key).agg(F.min(F.struct("last_landed_at", F.col("session.end").alias("alarm_at"))).alias("first"))
        raised = held_rows(spark, target, ALARMS, batch_id)
        alarms = closed.join(raised, key, "left_anti").select(*key, "first.*").persist()
        if not alarms.isEmpty():
            landed = spark.read.schema(DUMP_LINES).parquet(source).select(*key, "line_no", "landed_at")
            counted = landed.join(alarms, key).where("landed_at <= last_landed_at").select(*key, "line_no").distinct()
            merge_keyed(alarms.join(counted.groupBy(*key).agg(F.count("*").alias("lines")), key), target, key, 1, batch_id)
        alarms.unpersist()

    return start(sessions, handle, checkpoint, trigger)
