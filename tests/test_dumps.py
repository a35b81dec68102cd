"""Dump-line parsing, validation, loads, upserts, rating history and export."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from marquee.plans import dumps, maintenance
from marquee.schemas import DUMP_LINES, TITLE_CREW_FILE, TITLE_RATINGS_FILE
from marquee.sources.dumps import load_dump_file, validate_dump_lines
from tests.conftest import assert_matches_sql, data_dir, rows_of, sort_rows

# Made-up rating lines, deliberately damaged, with the reason each should get (None: valid).
RATING_LINES = [
    ("x\t7.0\t10", None),
    ("x\t7.0\t+10\t\t", None),
    ("\t7.0\t10", None),
    ("", "field_count"),
    ("x\t7.0\t", "field_count"),
    ("x\t7.0\t10\textra", "field_count"),
    ("\\N\t7.0\t10", "missing_required"),
    ("x\t\\N\t10", "missing_required"),
    ("x\t\t10", "bad_number"),
    ("x\t7.0\t 10", "bad_number"),
    ("x\t7.0\t2147483648", "bad_number"),
    ("x\t7.0\t10\r", "bad_number"),
    ("x\t7,5\t10", "bad_number"),
    ("x\t.5\t-3", None),
    ("x\t5.\t10", None),
    ("x\t.\t10", "bad_number"),
    ("tconst\taverageRating\tnumVotes", None),
]


def _lines(spark, source_file, texts, day=dt.date(2026, 10, 4)):
    landed = dt.datetime(2026, 10, 4, 1, 0)
    rows = [(source_file, day, i + 1, landed, t) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DUMP_LINES)


def test_rating_line_reasons(spark):
    lines = _lines(spark, "title.ratings.tsv", [t for t, _ in RATING_LINES])
    got = {r["line_no"]: r["reason"] for r in validate_dump_lines(lines).collect()}
    expected = {i + 1: reason for i, (_, reason) in enumerate(RATING_LINES) if reason}
    assert got == expected
    loaded = load_dump_file(lines, TITLE_RATINGS_FILE)
    valid = sorted(r["line_no"] for r in loaded.collect())
    # The header line is neither damaged nor loaded.
    assert valid == [i + 1 for i, (_, reason) in enumerate(RATING_LINES) if reason is None][:-1]
    row = loaded.where(F.col("line_no") == 2).first()
    assert (row["tconst"], row["num_votes"]) == ("x", 10)
    assert loaded.where(F.col("line_no") == 14).first()["num_votes"] == -3


def test_crew_lists_keep_inner_empty_elements_and_drop_trailing_ones(spark):
    # Made-up crew lines with odd list fields.
    texts = ["tt1\tnm1,,nm2,,\t\\N", "tt2\t\tnm1,\\N", "tt3\t,,\tnm3\r"]
    got = {r["tconst"]: (r["directors"], r["writers"]) for r in load_dump_file(
        _lines(spark, "title.crew.tsv", texts), TITLE_CREW_FILE).collect()}
    assert got == {
        "tt1": (["nm1", "", "nm2"], None),
        "tt2": ([], ["nm1", "\\N"]),
        "tt3": ([], ["nm3\r"]),
    }


def test_repeated_delivery_loads_once(spark):
    lines = _lines(spark, "title.ratings.tsv", ["a\t7.0\t10"]).unionByName(
        _lines(spark, "title.ratings.tsv", ["a\t7.0\t10"])
    )
    assert load_dump_file(lines, TITLE_RATINGS_FILE).count() == 1


@pytest.mark.parametrize("which", ["sf0.001", "odd"])
@pytest.mark.parametrize(
    "query,sql",
    [
        (dumps.load_title_basics_job, dumps.LOAD_TITLE_BASICS_SQL),
        (dumps.load_title_ratings_job, dumps.LOAD_TITLE_RATINGS_SQL),
        (dumps.load_title_crew_job, dumps.LOAD_TITLE_CREW_SQL),
        (dumps.load_name_basics_job, dumps.LOAD_NAME_BASICS_SQL),
        (dumps.validate_dump_lines_job, dumps.VALIDATE_DUMP_LINES_SQL),
        (dumps.dedupe_dump_lines_job, dumps.DEDUPE_DUMP_LINES_SQL),
        (dumps.dump_arrival_report_job, dumps.DUMP_ARRIVAL_REPORT_SQL),
        (maintenance.upsert_title_basics_job, maintenance.UPSERT_TITLE_BASICS_SQL),
        (maintenance.upsert_title_ratings_job, maintenance.UPSERT_TITLE_RATINGS_SQL),
        (maintenance.upsert_title_crew_job, maintenance.UPSERT_TITLE_CREW_SQL),
        (maintenance.upsert_name_basics_job, maintenance.UPSERT_NAME_BASICS_SQL),
        (maintenance.ratings_as_of_date_job, maintenance.RATINGS_AS_OF_DATE_SQL),
        (maintenance.ratings_change_log_job, maintenance.RATINGS_CHANGE_LOG_SQL),
        (maintenance.export_catalogue_tsv_job, maintenance.EXPORT_CATALOGUE_TSV_SQL),
    ],
    ids=lambda v: getattr(v, "__name__", "sql"),
)
def test_matches_sql(spark, which, query, sql):
    root = data_dir(which)
    assert_matches_sql(query(spark, root), root, sql)


def test_upsert_rerun_changes_nothing(spark, sf0001):
    first = rows_of(maintenance.upsert_title_ratings_job(spark, sf0001))
    second = rows_of(maintenance.upsert_title_ratings_job(spark, sf0001))
    assert first == second


def test_upsert_late_line_of_newer_dump_wins(spark):
    from tests import fixtures as fx

    # Made-up base ratings and dump lines; the 2026-10-04 lines land late.
    base = fx.ratings(spark, [("tt1", 5.0, 100), ("tt1", 6.0, 200), ("tt2", 4.0, 50)])
    late = dt.datetime(2026, 12, 30)
    rows = [
        ("title.ratings.tsv", dt.date(2026, 10, 11), 5, dt.datetime(2026, 10, 11), "tt1\t7.0\t300"),
        ("title.ratings.tsv", dt.date(2026, 10, 4), 9, late, "tt1\t8.0\t400"),
        ("title.ratings.tsv", dt.date(2026, 10, 11), 2, dt.datetime(2026, 10, 11), "tt1\t9.0\t500"),
        ("title.ratings.tsv", dt.date(2026, 10, 4), 3, late, "tt3\t3.0\t30"),
    ]
    updates = load_dump_file(spark.createDataFrame(rows, DUMP_LINES), TITLE_RATINGS_FILE)
    got = rows_of(maintenance.upsert(base, updates, TITLE_RATINGS_FILE).drop("updated_line"))
    assert got == [
        ("tt1", 7.0, 300, dt.date(2026, 10, 11)),
        ("tt2", 4.0, 50, None),
        ("tt3", 3.0, 30, dt.date(2026, 10, 4)),
    ]
    log = rows_of(maintenance.ratings_change_log(base, updates))
    assert log == sort_rows([
        ("tt1", dt.date(2026, 10, 4), 8.0, 400, 6.0, 200, 2.0, 200),
        ("tt1", dt.date(2026, 10, 11), 7.0, 300, 8.0, 400, -1.0, -100),
        ("tt3", dt.date(2026, 10, 4), 3.0, 30, None, None, None, None),
    ])


def test_export_round_trips_through_the_loader(spark, sf0001):
    from marquee.sources import catalogue as cat

    for layout in (TITLE_RATINGS_FILE, TITLE_CREW_FILE):
        table = cat.read_table(spark, sf0001, layout.table)
        lines = maintenance.export_lines(table, layout).select(
            F.col("file").alias("source_file"),
            F.lit(dt.date(2026, 10, 4)).alias("dump_date"),
            F.monotonically_increasing_id().alias("line_no"),
            F.lit(dt.datetime(2026, 10, 4)).alias("landed_at"),
            "line",
        )
        back = load_dump_file(lines, layout).drop("dump_date", "line_no")
        assert rows_of(back) == rows_of(table)


def test_upserts_over_several_runs(spark, tmp_path):
    """An older dump that arrives later loses, new base rows appear, and an unfinished version is ignored."""
    from tests import fixtures as fx

    root, target = str(tmp_path / "catalogue"), str(tmp_path / "maintained")
    landed = dt.datetime(2026, 11, 20)

    def run(ratings, day, line):
        fx.ratings(spark, ratings).write.mode("overwrite").parquet(f"{root}/title_ratings.parquet")
        rows = [("title.ratings.tsv", dt.date(2026, 11, day), 2, landed, line)]
        spark.createDataFrame(rows, DUMP_LINES).write.mode("overwrite").parquet(f"{root}/dump_lines.parquet")
        merged = maintenance.upsert_job(spark, root, TITLE_RATINGS_FILE, target)
        return {r["tconst"]: (round(r["average_rating"], 1), r["num_votes"]) for r in merged.collect()}

    assert run([("tt0000001", 5.0, 10)], 15, "tt0000001\t7.5\t200") == {"tt0000001": (7.5, 200)}
    # A version without its success mark, as a run that died would leave it.
    fx.ratings(spark, []).write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(f"{target}/version-9")
    later = run([("tt0000001", 5.0, 10), ("tt0000002", 6.0, 20)], 8, "tt0000001\t6.5\t100")
    assert later == {"tt0000001": (7.5, 200), "tt0000002": (6.0, 20)}


def test_arrival_report_counts_unknown_files_and_ignores_the_time_zone(spark):
    # Made-up deliveries: one second before and exactly at the next dump's midnight (UTC).
    rows = [("other.tsv", 1, "2026-10-10 23:59:59"), ("other.tsv", 2, "2026-10-11 00:00:00"), ("title.ratings.tsv", 3, "2026-10-11 00:00:00")]
    lines = spark.createDataFrame(rows, "source_file string, line_no long, at string").selectExpr(
        "source_file", "date'2026-10-04' AS dump_date", "line_no", "timestamp(at || ' UTC') AS landed_at", "'x' AS line"
    )
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        for other in ("UTC", "Asia/Tokyo", "America/Lima"):
            spark.conf.set("spark.sql.session.timeZone", other)
            report = {r["source_file"]: (r["distinct_lines"], r["damaged_lines"], r["late_lines"]) for r in dumps.dump_arrival_report(lines).collect()}
            assert report == {"other.tsv": (2, 0, 1), "title.ratings.tsv": (1, 1, 1)}
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
