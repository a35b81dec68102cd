"""Single-operator tests on small made-up frames."""

from __future__ import annotations

from pyspark.sql import functions as F

from marquee.functions.ratings import best_rating_per_title
from marquee.operators import aggregates, filters, joins, ranking, reshape
from tests import fixtures as fx
from tests.conftest import rows_of


def test_filters(spark):
    titles = fx.titles(spark, fx.EDGE_TITLES)
    assert filters.filter_complete_rows(titles, "runtime_minutes", "genres").count() == 4
    assert filters.filter_year_range(titles, (1990, 2018)).count() == 5
    assert filters.filter_title_type(titles, "movie").count() == 10
    ratings = fx.ratings(spark, fx.EDGE_RATINGS + [("n1", float("nan"), 900000)])
    assert sorted(r[0] for r in filters.filter_rating_votes(ratings, 7.5, 500000).collect()) == [
        "e01", "e02", "e03", "e07", "e10"
    ]
    people = fx.people(spark, fx.EDGE_PEOPLE)
    assert filters.filter_list_length(people, "known_for_titles", 3).count() == 1


def test_projection_keeps_duplicates_and_explode_skips_empty_lists(spark):
    titles = fx.titles(spark, [fx.EDGE_TITLES[0], fx.EDGE_TITLES[0], ("x", "movie", "X", None, 0, 1, None, 1, "")])
    assert rows_of(reshape.project_columns(titles, "tconst", title="primary_title")) == [
        ("e01", "Alpha"), ("e01", "Alpha"), ("x", "X")
    ]
    # "" splits to one empty genre; an explicitly empty list gives no row.
    empty = spark.createDataFrame([("y", [])], "tconst string, genres array<string>")
    assert reshape.explode_genres(empty, "tconst").count() == 0
    assert rows_of(reshape.explode_genres(titles, "tconst")) == [("e01", "Drama"), ("e01", "Drama"), ("x", "")]


def test_decades(spark):
    df = spark.createDataFrame([(1900,), (1909,), (1999,), (2000,)], "start_year int")
    got = [r[0] for r in reshape.bucket_by_decade(df).select("decade").collect()]
    assert got == [0, 0, 9, 0]
    assert [r[0] for r in df.select(reshape.decade_start()).collect()] == [1900, 1900, 1990, 2000]


def test_joins(spark):
    titles = fx.titles(spark, fx.EDGE_TITLES[:2])
    ratings = fx.ratings(spark, [("e01", 7.0, 1), ("e01", 8.0, 2), ("e99", 1.0, 1)])
    assert joins.join_title_ratings(titles, ratings).count() == 2
    assert joins.semi_join_rated_titles(titles, ratings).count() == 1
    people = fx.people(spark, [("p", "P", None, None, None, "e01,e01,e99")])
    assert joins.join_known_for_titles(people, titles.select("tconst")).count() == 2


def test_aggregates(spark):
    df = spark.createDataFrame([("a", 1), ("a", 2), ("b", 0)], "k string, v int")
    got = rows_of(aggregates.grouped_stats(df, "k", "v"))
    assert got == [("a", 1.5, 1, 2), ("b", 0.0, 0, 0)]
    people = spark.createDataFrame([("n1", "Sam"), ("n1", "Sam"), ("n2", "Sam")], "nconst string, primary_name string")
    counts = aggregates.count_per_person(people)
    assert rows_of(counts) == [("n1", "Sam", 2), ("n2", "Sam", 1)]
    assert rows_of(aggregates.having_min_count(counts, "title_count", 2)) == [("n1", "Sam", 2)]
    lists = fx.people(spark, [("p1", "A", None, None, None, "t1,t1,t9"), ("p2", "B", None, None, None, "")])
    keys = spark.createDataFrame([("t1",), ("t1",)], "tconst string")
    got = rows_of(aggregates.count_list_matches(lists, keys, "known_for_titles", "tconst", ["nconst"], "n"))
    assert got == [("p1", 2), ("p2", 0)]


def test_ranking(spark):
    df = spark.createDataFrame(
        [(1, "g", "b", 5.0), (1, "g", "a", 5.0), (1, "g", "c", 9.0), (2, "h", "z", 1.0)],
        "decade int, genre string, title string, rating double",
    )
    best = ranking.top_per_group(df, ["decade", "genre"], [-F.col("rating"), ranking.utf16_key("title")], "title")
    assert [tuple(r) for r in ranking.sort_by_decade_genre(best).collect()] == [(1, "g", "c"), (2, "h", "z")]
    top = ranking.top_k(df, [F.desc("rating"), F.asc("title")], 2)
    assert [(r["title"], r["place"]) for r in top.orderBy("place").collect()] == [("c", 1), ("a", 2)]


def test_best_rating_prefers_votes_then_rating_and_skips_nan(spark):
    ratings = fx.ratings(spark, [("t", 9.0, 10), ("t", 7.0, 20), ("t", 8.0, 20), ("t", float("nan"), 99)])
    assert rows_of(best_rating_per_title(ratings)) == [("t", 8.0, 20)]
    kept = rows_of(best_rating_per_title(ratings, drop_nan=False))
    assert kept[0][2] == 99
