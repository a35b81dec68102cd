"""Sketch-based aggregates meet their stated error bounds; learning beats the mean."""

from __future__ import annotations

import pytest
from marquee.plans import approx
from tests.conftest import data_dir, duck


@pytest.mark.parametrize("which", ["sf0.001", "odd", "sf0.01"])
def test_distinct_people_within_five_percent(spark, which):
    root = data_dir(which)
    exact = {g: (p, t) for g, p, t in duck(root).execute(approx.DISTINCT_PEOPLE_PER_GENRE_SQL).fetchall()}
    got = {r["genre"]: (r["approx_people"], r["titles"])
           for r in approx.approx_distinct_people_per_genre_job(spark, root).collect()}
    assert set(got) == set(exact)
    for genre, (people, titles) in exact.items():
        assert abs(got[genre][0] - people) <= 0.05 * people, genre
        assert got[genre][1] == titles


@pytest.mark.parametrize("which", ["sf0.001", "odd", "sf0.01"])
def test_heavy_hitters_meet_the_bounds(spark, which):
    root = data_dir(which)
    counts = {t: (f, n) for t, f, n in duck(root).execute(approx.KNOWN_FOR_ELEMENT_COUNTS_SQL).fetchall()}
    n = next(iter(counts.values()))[1]
    got = {r["tconst"]: r["approx_count"] for r in approx.approx_top_known_for_titles_job(spark, root).collect()}
    for t, (f, _) in counts.items():
        if f >= 0.01 * n:
            assert t in got, t
        if f < 0.005 * n:
            assert t not in got, t
    for t, est in got.items():
        f = counts[t][0]
        assert abs(est - f) <= 0.001 * n


def test_every_frequent_known_for_title_is_reported(spark):
    rows = [([f"tt{i % 500}"],) for i in range(5000)]
    people = spark.createDataFrame(rows, "known_for_titles array<string>")
    assert approx.approx_top_known_for_titles(people, support=0.002).count() == 500
