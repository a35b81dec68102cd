"""Genre, year and type breakdowns against their SQL statements."""

from __future__ import annotations

import pytest

from marquee.plans import genres, quality
from tests import fixtures as fx
from tests.conftest import assert_matches_sql, data_dir, rows_of


@pytest.mark.parametrize("which", ["sf0.001", "odd"])
@pytest.mark.parametrize(
    "query,sql",
    [
        (genres.genre_runtime_stats_by_type_job, genres.GENRE_RUNTIME_STATS_BY_TYPE_SQL),
        (genres.runtime_percentiles_by_genre_job, genres.RUNTIME_PERCENTILES_BY_GENRE_SQL),
        (genres.rating_histogram_by_type_job, genres.RATING_HISTOGRAM_BY_TYPE_SQL),
        (genres.vote_weighted_genre_rating_job, genres.VOTE_WEIGHTED_GENRE_RATING_SQL),
        (genres.rating_vote_correlation_by_genre_job, genres.RATING_VOTE_CORRELATION_BY_GENRE_SQL),
        (genres.genre_decade_rating_cube_job, genres.GENRE_DECADE_RATING_CUBE_SQL),
        (genres.titles_per_genre_year_job, genres.TITLES_PER_GENRE_YEAR_SQL),
        (genres.genre_running_title_counts_job, genres.GENRE_RUNNING_TITLE_COUNTS_SQL),
        (genres.genre_year_over_year_growth_job, genres.GENRE_YEAR_OVER_YEAR_GROWTH_SQL),
        (genres.genre_rating_moving_average_job, genres.GENRE_RATING_MOVING_AVERAGE_SQL),
        (genres.title_counts_rollup_job, genres.TITLE_COUNTS_ROLLUP_SQL),
        (genres.adult_share_by_year_job, genres.ADULT_SHARE_BY_YEAR_SQL),
        (genres.genre_pair_counts_job, genres.GENRE_PAIR_COUNTS_SQL),
        (genres.series_run_length_stats_job, genres.SERIES_RUN_LENGTH_STATS_SQL),
        (genres.hidden_gem_movies_job, genres.HIDDEN_GEM_MOVIES_SQL),
        (genres.movie_rank_within_genre_job, genres.MOVIE_RANK_WITHIN_GENRE_SQL),
        (quality.dangling_reference_report_job, quality.DANGLING_REFERENCE_REPORT_SQL),
        (quality.duplicate_key_report_job, quality.DUPLICATE_KEY_REPORT_SQL),
        (quality.column_null_profile_job, quality.COLUMN_NULL_PROFILE_SQL),
        (quality.year_consistency_violations_job, quality.YEAR_CONSISTENCY_VIOLATIONS_SQL),
        (quality.titles_without_ratings_job, quality.TITLES_WITHOUT_RATINGS_SQL),
        (quality.people_without_known_titles_job, quality.PEOPLE_WITHOUT_KNOWN_TITLES_SQL),
        (quality.crew_coverage_by_type_job, quality.CREW_COVERAGE_BY_TYPE_SQL),
    ],
    ids=lambda v: getattr(v, "__name__", "sql"),
)
def test_matches_sql(spark, which, query, sql):
    root = data_dir(which)
    assert_matches_sql(query(spark, root), root, sql)


def _rank_error_ok(values, q, p):
    values = sorted(values)
    n = len(values)
    lo = sum(1 for v in values if v < q)
    hi = sum(1 for v in values if v <= q)
    target = p * n
    # Some occurrence of q has a rank within 0.01 * n of p * n.
    return q in values and lo - 0.01 * n <= target <= hi + 0.01 * n


@pytest.mark.parametrize("which", ["sf0.001", "odd"])
def test_approx_quantiles_meet_the_rank_bound(spark, which):
    root = data_dir(which)
    from marquee.sources import catalogue as cat
    titles = cat.title_basics(spark, root)
    per_genre = {}
    for r in titles.where("runtime_minutes IS NOT NULL AND genres IS NOT NULL").collect():
        for g in r["genres"]:
            per_genre.setdefault(g, []).append(r["runtime_minutes"])
    got = genres.approx_runtime_quantiles_by_genre(titles).collect()
    assert {r["genre"] for r in got} == set(per_genre)
    for r in got:
        vals = per_genre[r["genre"]]
        assert r["values_n"] == len(vals)
        for name, p in (("q25", 0.25), ("q50", 0.5), ("q75", 0.75), ("q99", 0.99)):
            assert _rank_error_ok(vals, r[name], p), (r["genre"], name)


def test_nearest_rank_percentiles_small(spark):
    rows = [(f"x{i}", "movie", "T", None, 0, 2000, None, rt, "Drama") for i, rt in enumerate([5, 1, 3, 2, 4, 4])]
    got = rows_of(genres.runtime_percentiles_by_genre(fx.titles(spark, rows)))
    # n = 6: median is the 3rd value (3), the 90th percentile the 6th (5).
    assert got == [("Drama", 6, 3, 5)]


def test_correlation_is_null_where_a_genre_has_equal_ratings_or_votes(spark):
    rows = {"Flat": [(5.0, 10), (5.0, 100), (5.0, 1000)], "Even": [(4.0, 10), (5.0, 10), (6.0, 10)],
            "Rising": [(4.0, 10), (5.0, 100), (6.0, 1000)]}
    titles = [(f"{genre}{i}", "movie", None, None, 0, None, None, None, genre) for genre in rows for i in range(3)]
    ratings = [(f"{genre}{i}", *values[i]) for genre, values in rows.items() for i in range(3)]
    found = genres.rating_vote_correlation_by_genre(fx.titles(spark, titles), fx.ratings(spark, ratings))
    assert rows_of(found) == [("Even", 3, None), ("Flat", 3, None), ("Rising", 3, 1.0)]
