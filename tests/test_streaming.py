"""Streaming ingestion: stop, add more files, restart - the result equals the batch jobs."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marquee.schemas import DUMP_LINES, TITLE_RATINGS_FILE
from marquee.sources import catalogue as cat
from marquee.sources.dumps import classify_lines, load_dump_file, validate_dump_lines
from marquee.plans import streams
from marquee.streaming import ingest, live
from tests import fixtures
from tests.conftest import assert_matches_sql, data_dir, rows_of


@pytest.fixture(scope="module")
def landing(spark):
    """A landing folder fed in three rounds, in shuffled order, with a repeated delivery."""
    lines = cat.dump_lines(spark, data_dir("odd"))
    folder = tempfile.mkdtemp(prefix="landing-")
    part = F.abs(F.xxhash64("source_file", "line_no", "landed_at")) % 4
    chunks = [lines.where(part == i) for i in range(4)]
    rounds = [[chunks[2], chunks[0]], [chunks[3]], [chunks[1], chunks[2]]]

    def feed(i):
        for j, chunk in enumerate(rounds[i]):
            chunk.coalesce(1).write.parquet(os.path.join(folder, f"round{i}-{j}"))

    return folder, feed, lines


def _run(query):
    query.awaitTermination()
    assert query.exception() is None


def test_streams_survive_restarts(spark, landing):
    folder, feed, lines = landing
    out = tempfile.mkdtemp(prefix="stream-out-")
    ck = tempfile.mkdtemp(prefix="stream-ck-")
    source = os.path.join(folder, "*", "*.parquet")
    jobs = {
        "load": ingest.run_load_title_ratings,
        "quarantine": ingest.run_quarantine_bad_lines,
        "latest": ingest.run_latest_ratings,
        "counts": ingest.run_dump_line_counts,
        "ingest": ingest.run_ingest_dump_lines,
    }
    for i in range(3):
        feed(i)
        for name, run in jobs.items():
            # One job takes a file per micro-batch; the others a round per batch.
            per_trigger = 1 if name == "load" else None
            _run(run(spark, source, f"{out}/{name}", f"{ck}/{name}", max_files_per_trigger=per_trigger))

    loaded = ingest.read_appended(spark, f"{out}/load/title_ratings", streams.LOADED_RATINGS)
    assert rows_of(loaded) == rows_of(load_dump_file(lines, TITLE_RATINGS_FILE))

    quarantine = ingest.read_appended(spark, f"{out}/quarantine", streams.QUARANTINE)
    assert rows_of(quarantine) == rows_of(validate_dump_lines(lines))

    updates = load_dump_file(lines, TITLE_RATINGS_FILE)
    expected_latest = updates.groupBy("tconst").agg(
        F.max(F.struct("dump_date", "line_no", "average_rating", "num_votes")).alias("w")
    ).select("tconst", "w.average_rating", "w.num_votes", "w.dump_date", "w.line_no")
    assert rows_of(ingest.read_keyed(spark, f"{out}/latest", streams.LATEST_RATINGS)) == rows_of(expected_latest)

    unique = classify_lines(lines.select("source_file", "dump_date", "line_no", "line").distinct())
    expected_counts = unique.groupBy("dump_date", "source_file").agg(
        F.count(F.lit(1)).alias("lines"), F.count("reason").alias("damaged"),
        F.count(F.when(F.col("is_header"), 1)).alias("headers"),
    ).withColumn("valid", F.col("lines") - F.col("damaged") - F.col("headers"))
    assert rows_of(ingest.read_keyed(spark, f"{out}/counts", streams.LINE_COUNTS)) == rows_of(expected_counts)

    ingested = ingest.read_appended(spark, f"{out}/ingest/title_ratings", streams.LOADED_RATINGS)
    assert rows_of(ingested) == rows_of(load_dump_file(lines, TITLE_RATINGS_FILE))


def test_live_results_equal_the_batch_answers_after_restarts(spark, sf0001, tmp_path):
    lines = cat.dump_lines(spark, sf0001)
    source = str(tmp_path / "lines")
    titles = cat.title_basics(spark, sf0001)
    # In order of landing, in five parts, each read after a restart.
    bounds = lines.selectExpr("percentile(unix_micros(landed_at), array(0.2, 0.4, 0.6, 0.8)) AS b").first()["b"]
    for low, high in zip([float("-inf"), *bounds], [*bounds, float("inf")]):
        at = F.unix_micros("landed_at")
        lines.where((at > low) & (at <= high)).coalesce(1).write.mode("append").parquet(source)
        _run(live.run_genre_runtime_stats(spark, titles, source, str(tmp_path / "stats"), str(tmp_path / "stats-state")))
        _run(live.run_silent_dumps(spark, source, str(tmp_path / "alarms"), str(tmp_path / "alarms-state")))
    assert_matches_sql(live.read_genre_runtime_stats(spark, str(tmp_path / "stats")), sf0001, streams.STREAM_GENRE_RUNTIME_STATS_SQL)
    assert_matches_sql(ingest.read_keyed(spark, str(tmp_path / "alarms"), live.ALARMS), sf0001, streams.STREAM_SILENT_DUMPS_SQL)


@pytest.mark.parametrize("folder", ["sf0001", "odd"])
def test_live_jobs_match_sql_in_one_go(spark, folder, request):
    root = request.getfixturevalue(folder)
    assert_matches_sql(streams.stream_genre_runtime_stats_job(spark, root), root, streams.STREAM_GENRE_RUNTIME_STATS_SQL)
    assert_matches_sql(streams.stream_silent_dumps_job(spark, root), root, streams.STREAM_SILENT_DUMPS_SQL)
    assert_matches_sql(streams.stream_dump_line_counts_job(spark, root), root, streams.STREAM_DUMP_LINE_COUNTS_SQL)


def test_a_value_is_taken_back_from_minimum_and_maximum(spark, tmp_path):
    # Made-up titles: the shortest and the longest get ordinary runtimes, and the only one of a genre leaves it.
    titles = fixtures.titles(spark, [("t1", "movie", "A", None, 0, 2000, None, 1, "Drama"), ("t2", "movie", "B", None, 0, 2000, None, 999, "Drama,War"), ("t3", "movie", "C", None, 0, 2000, None, 50, "Drama,Drama")])
    landed = dt.datetime(2026, 10, 4)
    texts = ["t1\tmovie\tA\t\\N\t0\t2000\t\\N\t60\tDrama", "t2\tmovie\tB\t\\N\t0\t2000\t\\N\t70\tDrama"]
    source, target = str(tmp_path / "lines"), str(tmp_path / "stats")
    rows = [("title.basics.tsv", landed.date(), i, landed, text) for i, text in enumerate(texts, 2)]
    spark.createDataFrame(rows * 2, DUMP_LINES).write.parquet(source)
    _run(live.run_genre_runtime_stats(spark, titles, source, target, str(tmp_path / "state")))
    assert rows_of(live.read_genre_runtime_stats(spark, target)) == [("Drama", 57.5, 50, 70)]


def test_an_unfinished_batch_loses_no_row(spark, tmp_path):
    schema = T.StructType([T.StructField("k", T.IntegerType()), T.StructField("v", T.StringType())])
    path = str(tmp_path / "table")
    ingest.merge_keyed(spark.createDataFrame([(i, "old") for i in range(40)], schema), path, ["k"], 4, 0)
    before = rows_of(ingest.read_keyed(spark, path, schema))
    change = spark.createDataFrame([(i, "new") for i in range(0, 60, 7)], schema)
    ingest.merge_keyed(change, path, ["k"], 4, 1)
    after = rows_of(ingest.read_keyed(spark, path, schema))
    # As if the process had died while it wrote: no marker, and one bucket is missing.
    batch = tmp_path / "table" / "batch_id=1"
    (batch / "_SUCCESS").unlink()
    next(batch.glob("bucket=*")).rename(tmp_path / "elsewhere")
    assert rows_of(ingest.read_keyed(spark, path, schema)) == before
    ingest.merge_keyed(change, path, ["k"], 4, 1)
    assert rows_of(ingest.read_keyed(spark, path, schema)) == after and len(after) == 43


def test_stream_jobs_rerun_without_repeats(spark, sf0001):
    first = rows_of(streams.stream_load_title_ratings_job(spark, sf0001))
    again = rows_of(streams.stream_load_title_ratings_job(spark, sf0001))
    assert first == again
    lines = cat.dump_lines(spark, sf0001)
    assert first == rows_of(load_dump_file(lines, TITLE_RATINGS_FILE))


def test_a_batch_rewrites_only_the_buckets_it_changed(spark, sf0001, tmp_path):
    lines = cat.dump_lines(spark, sf0001).where("source_file = 'title.ratings.tsv'")
    source, target = str(tmp_path / "lines"), str(tmp_path / "latest")
    lines.write.parquet(source)
    _run(ingest.run_latest_ratings(spark, source, target, str(tmp_path / "state")))
    before = {p: p.stat().st_mtime_ns for p in (tmp_path / "latest").rglob("*.parquet")}
    # Made-up line: a later dump with a new rating of one title.
    newer = lines.limit(1).withColumn("dump_date", F.lit("2027-06-06").cast("date")).withColumn("line", F.lit("tt0000001\t9.9\t77"))
    newer.write.mode("append").parquet(source)
    _run(ingest.run_latest_ratings(spark, source, target, str(tmp_path / "state")))
    after = {p: p.stat().st_mtime_ns for p in (tmp_path / "latest").rglob("*.parquet")}
    assert len(before) > 2 and len(after.keys() - before.keys()) == 1
    row = ingest.read_keyed(spark, target, streams.LATEST_RATINGS).where("tconst = 'tt0000001'").collect()
    assert [r["num_votes"] for r in row] == [77]


def test_stream_jobs_see_a_replaced_file_and_files_added_to_a_folder(spark, sf0001, tmp_path):
    lines = cat.dump_lines(spark, sf0001)
    jobs = [
        streams.stream_load_title_ratings_job, streams.stream_latest_ratings_job, streams.stream_dump_line_counts_job,
        streams.stream_quarantine_bad_lines_job, streams.stream_ingest_dump_lines_job,
    ]
    early, late = lines.where("dump_date < '2026-11-15'"), lines.where("dump_date >= '2026-11-15'")
    for kind in ("file", "folder"):
        path = tmp_path / kind / "dump_lines.parquet"
        path.parent.mkdir()
        if kind == "file":
            early.toPandas().to_parquet(path, coerce_timestamps="us", allow_truncated_timestamps=True)
        else:
            early.write.parquet(str(path))
        first = [rows_of(job(spark, str(path.parent))) for job in jobs]
        if kind == "file":
            lines.toPandas().to_parquet(path, coerce_timestamps="us", allow_truncated_timestamps=True)
        else:
            late.write.mode("append").parquet(str(path))
        second = [rows_of(job(spark, str(path.parent))) for job in jobs]
        assert all(a != b for a, b in zip(first, second))
        assert second == [rows_of(job(spark, sf0001)) for job in jobs]
