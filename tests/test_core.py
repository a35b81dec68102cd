"""The four headline questions: worked examples, edge rows and the SQL statement."""

from __future__ import annotations

import pytest

from marquee.plans import core
from tests import fixtures as fx
from tests.conftest import assert_matches_sql, rows_of


def _float(x):
    return round(x, 5)


def test_genre_runtime_stats_example(spark):
    titles = fx.titles(spark, fx.EXAMPLE_TITLES[:2])
    got = sorted((_float(a), mn, mx, g) for a, mn, mx, g in core.genre_runtime_stats(titles).collect())
    assert got == [(90.0, 90, 90, "Crime"), (105.0, 90, 120, "Romance")]


def test_genre_runtime_stats_edges(spark):
    got = core.genre_runtime_stats(fx.titles(spark, fx.EDGE_TITLES))
    assert [f.dataType.simpleString() for f in got.schema.fields] == ["float", "int", "int", "string"]
    rows = sorted((round(a, 4), mn, mx, g) for a, mn, mx, g in got.collect())
    assert rows == [(33.6667, 0, 100, "Drama"), (75.5, 51, 100, "Comedy")]


def test_acclaimed_movies_example_and_edges(spark):
    ex = core.acclaimed_movies(fx.titles(spark, fx.EXAMPLE_TITLES[:2]), fx.ratings(spark, fx.EXAMPLE_RATINGS))
    assert rows_of(ex) == [("Harbour Lights",)]
    edge = core.acclaimed_movies(fx.titles(spark, fx.EDGE_TITLES), fx.ratings(spark, fx.EDGE_RATINGS))
    assert rows_of(edge) == [("Alpha",), ("Alpha",)]


def test_acclaimed_movies_repeated_ratings_multiply_but_semi_join_does_not(spark):
    titles = fx.titles(spark, [fx.EDGE_TITLES[0]])
    ratings = fx.ratings(spark, [("e01", 8.0, 600000), ("e01", 9.0, 700000), ("e01", float("nan"), 900000)])
    assert rows_of(core.acclaimed_movies(titles, ratings)) == [("Alpha",), ("Alpha",)]
    assert rows_of(core.acclaimed_movies_semi_join(titles, ratings)) == [("e01", "Alpha")]


def test_top_movie_by_decade_genre_example_is_ordered(spark):
    got = core.top_movie_by_decade_genre(
        fx.titles(spark, fx.EXAMPLE_TITLES[:2]), fx.ratings(spark, fx.EXAMPLE_RATINGS)
    )
    assert [tuple(r) for r in got.collect()] == [
        (9, "Crime", "Harbour Lights"),
        (9, "Romance", "Harbour Lights"),
    ]


def test_top_movie_by_decade_genre_edges(spark):
    got = core.top_movie_by_decade_genre(fx.titles(spark, fx.EDGE_TITLES), fx.ratings(spark, fx.EDGE_RATINGS))
    assert [tuple(r) for r in got.collect()] == [(0, "Drama", "Zulu"), (6, "Horror", "Zero"), (9, "Drama", "Alpha")]


def test_top_movie_ties_use_utf16_order_and_skip_nan(spark):
    # Made-up titles: U+FF21 (full-width A) sorts after an astral character
    # in UTF-16 order, though before it by code point.
    rows = [
        ("x1", "movie", "Ａ", None, 0, 1950, None, None, "Drama"),
        ("x2", "movie", "\U0001d400", None, 0, 1951, None, None, "Drama"),
        ("x3", "movie", "NaNTitle", None, 0, 1952, None, None, "Drama"),
    ]
    ratings = [("x1", 7.0, 10), ("x2", 7.0, 10), ("x3", float("nan"), 10)]
    got = core.top_movie_by_decade_genre(fx.titles(spark, rows), fx.ratings(spark, ratings)).collect()
    assert [tuple(r) for r in got] == [(5, "Drama", "\U0001d400")]


def test_top_movie_rejects_two_centuries(spark):
    with pytest.raises(ValueError):
        core.top_movie_by_decade_genre(
            fx.titles(spark, fx.EDGE_TITLES), fx.ratings(spark, fx.EDGE_RATINGS), years=(1990, 2010)
        )


def test_prolific_people_example_and_edges(spark):
    ex = core.prolific_people(fx.titles(spark, fx.EXAMPLE_TITLES), fx.people(spark, fx.EXAMPLE_PEOPLE))
    assert rows_of(ex) == [("Ines Calder", 3), ("Odile Marsh", 2)]
    edge = core.prolific_people(fx.titles(spark, fx.EDGE_TITLES), fx.people(spark, fx.EDGE_PEOPLE))
    assert rows_of(edge) == [("Sam", 2), ("Sam", 2), ("Twice", 2)]


def test_known_for_recent_counts_edges(spark):
    titles = fx.titles(spark, fx.EDGE_TITLES + [fx.EDGE_TITLES[1]])
    got = core.known_for_recent_counts(titles, fx.people(spark, fx.EDGE_PEOPLE + [fx.EDGE_PEOPLE[0]]))
    assert rows_of(got) == [
        ("p1", "Sam", 2),
        ("p2", "Sam", 2),
        ("p3", "Twice", 2),
        ("p4", "Once", 1),
        ("p5", None, 2),
    ]


@pytest.mark.parametrize("which", ["sf0.001", "odd"])
@pytest.mark.parametrize(
    "query,sql",
    [
        (core.genre_runtime_stats_job, core.GENRE_RUNTIME_STATS_SQL),
        (core.acclaimed_movies_job, core.ACCLAIMED_MOVIES_SQL),
        (core.acclaimed_movies_semi_join_job, core.ACCLAIMED_MOVIES_SEMI_JOIN_SQL),
        (core.prolific_people_job, core.PROLIFIC_PEOPLE_SQL),
        (core.known_for_recent_counts_job, core.KNOWN_FOR_RECENT_COUNTS_SQL),
    ],
    ids=lambda v: getattr(v, "__name__", "sql"),
)
def test_matches_sql(spark, which, query, sql):
    from tests.conftest import data_dir

    root = data_dir(which)
    assert_matches_sql(query(spark, root), root, sql)


@pytest.mark.parametrize("which", ["sf0.001", "odd"])
def test_top_movie_matches_sql_in_order(spark, which):
    from tests.conftest import data_dir, duck

    root = data_dir(which)
    got = [tuple(r) for r in core.top_movie_by_decade_genre_job(spark, root).collect()]
    expected = [tuple(r) for r in duck(root).execute(core.TOP_MOVIE_BY_DECADE_GENRE_SQL).fetchall()]
    assert len(got) == len(expected)
    assert sorted(got) == sorted(expected)
    assert [(d,) for d, _, _ in got] == sorted((d,) for d, _, _ in got)


def test_catalogue_report_holds_the_four_answers(spark, sf0001):
    import json

    report = core.catalogue_report_job(spark, sf0001).collect()
    separate = {
        "genre_runtime_stats": core.genre_runtime_stats_job(spark, sf0001),
        "acclaimed_movies": core.acclaimed_movies_job(spark, sf0001),
        "top_movie_by_decade_genre": core.top_movie_by_decade_genre_job(spark, sf0001),
        "prolific_people": core.prolific_people_job(spark, sf0001),
    }
    def canon(row: dict) -> str:
        # JSON writes 32-bit floats at their shortest form; compare at 4 places.
        return json.dumps({k: round(v, 4) if isinstance(v, float) else v for k, v in row.items()}, sort_keys=True)

    for name, df in separate.items():
        rows = [json.loads(r["row"]) for r in report if r["answer"] == name]
        assert sorted(canon(r) for r in rows) == sorted(canon(r.asDict()) for r in df.collect()), name
    ordered = sorted((r["position"], json.loads(r["row"])) for r in report if r["answer"] == "top_movie_by_decade_genre")
    assert [row for _, row in ordered] == [r.asDict() for r in separate["top_movie_by_decade_genre"].collect()]


def _plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_headline_plans_stay_in_the_jvm(spark, sf0001):
    for job in (core.genre_runtime_stats_job, core.acclaimed_movies_job, core.top_movie_by_decade_genre_job,
                core.prolific_people_job):
        plan = _plan_text(job(spark, sf0001))
        assert "EvalPython" not in plan and "PythonUDF" not in plan, job.__name__


def test_results_survive_repartitioning(spark, odd):
    from marquee.sources import catalogue as cat

    titles, ratings, names = cat.title_basics(spark, odd), cat.title_ratings(spark, odd), cat.name_basics(spark, odd)
    shuffled = [df.repartition(13, "tconst" if "tconst" in df.columns else "nconst") for df in (titles, ratings, names)]
    assert rows_of(core.genre_runtime_stats(titles)) == rows_of(core.genre_runtime_stats(shuffled[0]))
    assert rows_of(core.acclaimed_movies(titles, ratings)) == rows_of(core.acclaimed_movies(*shuffled[:2]))
    assert [tuple(r) for r in core.top_movie_by_decade_genre(titles, ratings).collect()] == [
        tuple(r) for r in core.top_movie_by_decade_genre(*shuffled[:2]).collect()
    ]
    assert rows_of(core.prolific_people(titles, names)) == rows_of(core.prolific_people(shuffled[0], shuffled[2]))
