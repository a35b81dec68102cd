"""What a refresh changes, on the sample folders and on small tables made up for the tests."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import functions as F

from marquee.operators.compare import bag_changes
from marquee.operators.joins import probable_matches
from marquee.plans import changes
from marquee.plans.core import answer_rows, headline_answers
from marquee.schemas import TITLE_CREW_FILE, TITLE_RATINGS_FILE
from tests.conftest import assert_matches_sql, rows_of

NAN = float("nan")


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_change_feed_matches_sql(spark, folder, request):
    root = request.getfixturevalue(folder)
    assert_matches_sql(changes.catalogue_change_feed_job(spark, root), root, changes.CATALOGUE_CHANGE_FEED_SQL)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_answer_changes_match_sql(spark, folder, request):
    root = request.getfixturevalue(folder)
    assert_matches_sql(changes.refreshed_answer_changes_job(spark, root), root, changes.REFRESHED_ANSWER_CHANGES_SQL)


def test_bag_changes_count_repeated_rows_nulls_and_nan(spark):
    before = [("a", 1.0)] * 3 + [("b", None), (None, NAN), ("c", NAN), ("c", NAN)]
    after = [("a", 1.0)] + [("b", None)] * 3 + [(None, NAN), ("c", NAN), ("d", 0.0)]
    frames = [spark.createDataFrame(rows, "k string, v double").repartition(3) for rows in (before, after)]
    found = Counter((r["k"], str(r["v"]), r["change"]) for r in bag_changes(*frames).collect())
    assert found == {("a", "1.0", "vanished"): 2, ("b", "None", "appeared"): 2, ("c", "nan", "vanished"): 1, ("d", "0.0", "appeared"): 1}
    assert bag_changes(frames[0], frames[0]).count() == bag_changes(frames[0].limit(0), frames[0].limit(0)).count() == 0


def test_answers_before_with_the_changes_are_the_answers_after(spark, sf0001):
    from marquee.sources import catalogue as cat

    before = [cat.title_basics(spark, sf0001), cat.title_ratings(spark, sf0001), cat.name_basics(spark, sf0001)]
    # A made-up refresh: a tenth of the titles lose their year, and a tenth of the people come twice.
    after = [before[0].where("crc32(tconst) % 10 != 0").unionByName(before[0].where("crc32(tconst) % 10 = 0").selectExpr(
        "tconst", "title_type", "primary_title", "original_title", "is_adult", "CAST(NULL AS INT) AS start_year", "end_year", "runtime_minutes", "genres")),
        before[1], before[2].unionByName(before[2].where("crc32(nconst) % 10 = 0"))]
    found = rows_of(changes.refreshed_answer_changes(before, after))
    old, new = (Counter(rows_of(answer_rows(headline_answers(*side)))) for side in (before, after))
    for row in found:
        old[(row[0], *row[2:])] += 1 if row[1] == "appeared" else -1
    assert found and +old == new and min(old.values()) >= 0


def test_only_real_changes_are_reported(spark):
    # Made-up ratings and updates: a repeat, a NaN that stays, a new title, and a change taken back by a later dump.
    base = spark.createDataFrame([("t1", 7.0, 10), ("t2", NAN, 10), ("t3", 5.0, 10), ("t4", 6.0, 10), ("t4", 9.0, 5)], TITLE_RATINGS_FILE.schema)
    day = dt.date(2026, 10, 4)
    lines = [("t1", 7.0, 10, day, 2), ("t2", NAN, 11, day, 3), ("t3", 1.0, 10, day, 4), ("t3", 5.0, 10, dt.date(2026, 10, 11), 4), ("t4", 6.5, 10, day, 5), ("t5", 1.0, 5, day, 6)]
    updates = spark.createDataFrame(lines, "tconst string, average_rating float, num_votes int, dump_date date, line_no long")
    found = {r["id"]: (r["change"], r["changed_columns"], r["updated_on"]) for r in changes.table_changes(base, updates, TITLE_RATINGS_FILE).collect()}
    assert found == {"t2": ("changed", ["num_votes"], day), "t4": ("changed", ["average_rating"], day), "t5": ("added", None, day)}


def test_a_null_list_differs_from_an_empty_one(spark):
    base = spark.createDataFrame([("t1", None, ["a", "b"]), ("t2", [], None)], TITLE_CREW_FILE.schema)
    day = dt.date(2026, 10, 4)
    updates = spark.createDataFrame([("t1", [], ["b", "a"], day, 2), ("t2", [], None, day, 3)], "tconst string, directors array<string>, writers array<string>, dump_date date, line_no long")
    found = changes.table_changes(base, updates, TITLE_CREW_FILE).collect()
    assert [(r["id"], r["changed_columns"]) for r in found] == [("t1", ["directors", "writers"])]


def test_rows_without_update_are_left_out_before_they_are_moved(spark):
    # Made-up ids: one in a hundred has an update.
    rows = spark.range(20000).select(F.concat(F.lit("tt"), "id").alias("tconst"), "id")
    keys = rows.where("id % 100 = 0").select("tconst")
    found = {r["id"] for r in probable_matches(rows, keys, "tconst").collect()}
    assert set(range(0, 20000, 100)) <= found and len(found) < 300
    # With many keys in few numbers some others stay, but no match is lost.
    assert probable_matches(rows, keys, "tconst", words=2).join(keys, "tconst", "left_semi").count() == 200
