"""Streaming jobs over a catalogue folder's dump lines, run until caught up.

Each job streams ``dump_lines`` with an ``availableNow`` trigger and returns
the table its sink holds afterwards.  Sink and checkpoint folders are keyed by
the source, so rerunning a job on the same folder resumes from its checkpoint
and reads only files that are new, while another folder gets its own stream.
A single source file that was replaced is a new source and is read afresh.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marquee.schemas import FILE_LAYOUTS
from marquee.session import folder_tag, output_path
from marquee.sources.catalogue import file_version, table_path, title_basics
from marquee.plans import dumps
from marquee.plans.core import GENRE_RUNTIME_STATS_SQL
from marquee.plans.maintenance import UPSERT_TITLE_BASICS_SQL
from marquee.streaming import ingest, live

LOADED_RATINGS = T.StructType([
    T.StructField("dump_date", T.DateType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("tconst", T.StringType()),
    T.StructField("average_rating", T.FloatType()),
    T.StructField("num_votes", T.IntegerType()),
])
QUARANTINE = T.StructType([
    T.StructField("source_file", T.StringType()),
    T.StructField("dump_date", T.DateType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
    T.StructField("reason", T.StringType()),
])


def _folders(spark: SparkSession, root: str, name: str) -> tuple[str, str, str]:
    """Source, sink and checkpoint of one job over one folder.

    The checkpoint sits inside the job's own output folder, so a sink and
    the stream state that produced it always move (or start afresh) together.
    """
    source = table_path(root, "dump_lines")
    base = output_path(spark, "streams", f"{name}-{folder_tag(root + file_version(spark, source))}")
    return source, f"{base}/data", f"{base}/_checkpoint"


def _run(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def stream_load_title_ratings_job(spark: SparkSession, root: str) -> DataFrame:
    source, target, checkpoint = _folders(spark, root, "load_title_ratings")
    _run(ingest.run_load_title_ratings(spark, source, target, checkpoint))
    return ingest.read_appended(spark, f"{target}/title_ratings", LOADED_RATINGS)


def stream_quarantine_bad_lines_job(spark: SparkSession, root: str) -> DataFrame:
    source, target, checkpoint = _folders(spark, root, "quarantine_bad_lines")
    _run(ingest.run_quarantine_bad_lines(spark, source, target, checkpoint))
    return ingest.read_appended(spark, target, QUARANTINE)


LATEST_RATINGS = T.StructType([
    T.StructField("tconst", T.StringType()),
    T.StructField("average_rating", T.FloatType()),
    T.StructField("num_votes", T.IntegerType()),
    T.StructField("dump_date", T.DateType()),
    T.StructField("line_no", T.LongType()),
])
LINE_COUNTS = T.StructType([
    T.StructField("dump_date", T.DateType()),
    T.StructField("source_file", T.StringType()),
    T.StructField("lines", T.LongType()),
    T.StructField("damaged", T.LongType()),
    T.StructField("headers", T.LongType()),
    T.StructField("valid", T.LongType()),
])


def stream_latest_ratings_job(spark: SparkSession, root: str) -> DataFrame:
    source, target, checkpoint = _folders(spark, root, "latest_ratings")
    _run(ingest.run_latest_ratings(spark, source, target, checkpoint))
    return ingest.read_keyed(spark, target, LATEST_RATINGS)


def stream_dump_line_counts_job(spark: SparkSession, root: str) -> DataFrame:
    source, target, checkpoint = _folders(spark, root, "dump_line_counts")
    _run(ingest.run_dump_line_counts(spark, source, target, checkpoint))
    return ingest.read_keyed(spark, target, LINE_COUNTS)


def stream_ingest_dump_lines_job(spark: SparkSession, root: str) -> DataFrame:
    """Ingest all four files continuously; returns rows landed per output table."""
    source, target, checkpoint = _folders(spark, root, "ingest_dump_lines")
    _run(ingest.run_ingest_dump_lines(spark, source, target, checkpoint))
    counts = []
    schemas = {layout.table: T.StructType(
        [T.StructField("dump_date", T.DateType()), T.StructField("line_no", T.LongType())] + layout.schema.fields
    ) for layout in FILE_LAYOUTS.values()}
    schemas["quarantine"] = QUARANTINE
    for name, schema in schemas.items():
        table = ingest.read_appended(spark, f"{target}/{name}", schema)
        counts.append(table.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("table_name"), "rows"))
    out = counts[0]
    for frame in counts[1:]:
        out = out.unionByName(frame)
    return out


def stream_genre_runtime_stats_job(spark: SparkSession, root: str) -> DataFrame:
    source, target, checkpoint = _folders(spark, root, "genre_runtime_stats")
    _run(live.run_genre_runtime_stats(spark, title_basics(spark, root), source, target, checkpoint))
    return live.read_genre_runtime_stats(spark, target)


def stream_silent_dumps_job(spark: SparkSession, root: str) -> DataFrame:
    source, target, checkpoint = _folders(spark, root, "silent_dumps")
    _run(live.run_silent_dumps(spark, source, target, checkpoint))
    return ingest.read_keyed(spark, target, live.ALARMS)


# What the streaming keyed tables hold once every line has arrived, in SQL.
STREAM_LATEST_RATINGS_SQL = f"""
WITH loaded AS ({dumps.LOAD_TITLE_RATINGS_SQL})
SELECT tconst, average_rating, num_votes, dump_date, line_no FROM (
  SELECT *, row_number() OVER (PARTITION BY tconst ORDER BY dump_date DESC, line_no DESC) AS rn FROM loaded) AS x
WHERE rn = 1
"""

STREAM_DUMP_LINE_COUNTS_SQL = f"""
WITH u AS (SELECT DISTINCT source_file, dump_date, line_no, line FROM dump_lines),
     d AS ({dumps.VALIDATE_DUMP_LINES_SQL}),
     h AS (SELECT source_file, line AS header FROM (VALUES {", ".join(f"('{l.source_file}', '{l.header}')"
                                                              for l in FILE_LAYOUTS.values())}) AS v(source_file, line))
SELECT u.dump_date, u.source_file, count(*) AS lines, count(d.reason) AS damaged,
       count(*) FILTER (WHERE u.line = h.header) AS headers,
       count(*) - count(d.reason) - count(*) FILTER (WHERE u.line = h.header) AS valid
FROM u LEFT JOIN d USING (source_file, dump_date, line_no) LEFT JOIN h USING (source_file)
GROUP BY u.dump_date, u.source_file
"""

# Statistics over the titles as the upsert leaves them.
STREAM_GENRE_RUNTIME_STATS_SQL = f"""
SELECT genre, avg_runtime, min_runtime, max_runtime
FROM ({GENRE_RUNTIME_STATS_SQL.replace("title_basics", f"({UPSERT_TITLE_BASICS_SQL}) AS titles")}) AS stats
"""

STREAM_SILENT_DUMPS_SQL = """
WITH arrivals AS (SELECT dump_date, source_file, landed_at, lead(landed_at) OVER (PARTITION BY dump_date, source_file ORDER BY landed_at) AS following
                  FROM dump_lines),
silent AS (SELECT dump_date, source_file, min(landed_at) AS last_landed_at FROM arrivals
           WHERE following IS NULL OR following >= landed_at + INTERVAL 48 HOUR GROUP BY dump_date, source_file)
SELECT dump_date, source_file, last_landed_at, last_landed_at + INTERVAL 48 HOUR AS alarm_at,
       (SELECT count(DISTINCT line_no) FROM dump_lines AS d
        WHERE d.dump_date = s.dump_date AND d.source_file = s.source_file AND d.landed_at <= s.last_landed_at) AS lines
FROM silent AS s WHERE last_landed_at + INTERVAL 48 HOUR <= (SELECT max(landed_at) FROM dump_lines)
"""
