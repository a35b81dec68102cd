"""Title cards, related titles and episodes: SQL on the sample folders, and small tables made up for the tests."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import pytest

from marquee.functions.text import fold_text, folded_form, normal_form, normalize_text
from marquee.plans import episodes, maintenance, people, titles
from marquee.schemas import TITLE_BASICS, TITLE_EPISODE
from marquee.sources import catalogue as cat
from tests import fixtures
from tests.conftest import assert_matches_sql

JOBS = {
    "title_cards": (titles.title_cards_job, titles.TITLE_CARDS_SQL),
    "related_titles": (titles.related_titles_job, titles.RELATED_TITLES_SQL),
    "missing_episodes": (episodes.missing_episodes_job, episodes.MISSING_EPISODES_SQL),
    "episode_rollup_by_series": (episodes.episode_rollup_by_series_job, episodes.EPISODE_ROLLUP_BY_SERIES_SQL),
    "ratings_at_person_updates": (maintenance.ratings_at_person_updates_job, maintenance.RATINGS_AT_PERSON_UPDATES_SQL),
    "series_season_ratings": (episodes.series_season_ratings_job, episodes.SERIES_SEASON_RATINGS_SQL),
}


@pytest.mark.parametrize("folder", ["sf001", "odd"])
@pytest.mark.parametrize("name", JOBS)
def test_matches_sql(spark, name, folder, request):
    job, sql = JOBS[name]
    root = request.getfixturevalue(folder)
    assert_matches_sql(job(spark, root), root, sql)


def test_cards_keep_list_order_and_one_row_per_title(spark):
    rows = [("t1", "movie", "One", None, 0, 2000, None, 90, "Drama"), ("t2", "movie", "Two", None, 0, None, None, None, None)]
    persons = fixtures.people(spark, [("n1", "Ann", None, None, None, None), ("n2", "Ann", None, None, None, None), ("n3", None, None, None, None, None), ("n4", "Bo", None, None, None, None)] * 2)
    crew = fixtures.crew(spark, [("t1", "n4,n1,n4,n9,n2", "n3")])
    ratings = fixtures.ratings(spark, [("t1", 5.0, 10), ("t1", 6.0, 10), ("t1", float("nan"), 99)])
    cards = {r["tconst"]: r for r in titles.title_cards(fixtures.titles(spark, rows * 2), ratings, crew, persons).collect()}
    assert len(cards) == 2 and cards["t1"]["directors"] == ["Bo", "Ann", "Ann"] and cards["t1"]["writers"] == []
    assert (cards["t1"]["average_rating"], cards["t1"]["num_votes"]) == (6.0, 10)
    assert cards["t2"]["directors"] == cards["t2"]["writers"] == [] and cards["t2"]["average_rating"] is None


def test_related_titles_match_brute_force_with_a_hot_title(spark):
    chance = random.Random(4)
    known = {f"n{i}": {"t0"} | {f"t{chance.randrange(60)}" for _ in range(3)} if i % 3 else {f"t{chance.randrange(60)}"} for i in range(400)}
    persons = fixtures.people(spark, [(n, n, None, None, None, ",".join([*own, "unknown", *own])) for n, own in known.items()])
    frame = spark.createDataFrame([(f"t{i}", "movie", None, None, 0, None, None, None, None) for i in range(60)] * 2, TITLE_BASICS)
    by_title = defaultdict(set)
    for person, own in known.items():
        for title in own:
            by_title[title].add(person)
    expected = {}
    for a, mine in by_title.items():
        ranked = sorted((-len(mine & other) / len(mine | other), -len(mine & other), b) for b, other in by_title.items() if b != a and mine & other)
        expected |= {(a, place): (b, -shared, -similarity) for place, (similarity, shared, b) in enumerate(ranked[:10], 1)}
    found = {(r["tconst"], r["place"]): (r["related_tconst"], r["shared_people"], r["similarity"]) for r in titles.related_titles(persons, frame).collect()}
    assert found == expected and ("t0", 10) in found


def test_gaps_cover_what_is_missing(spark, monkeypatch):
    monkeypatch.setattr(episodes, "RANGE_WIDTH", 8)
    chance = random.Random(2)
    present = {(f"s{s}", season): {chance.randint(1, 60) for _ in range(12)} for s in range(4) for season in (0, 1, 2026)}
    rows = [("e", series, season, number) for (series, season), numbers in present.items() for number in numbers]
    rows += rows[:20] + [("e", "huge", 1, 2_000_000_000), ("e", None, 1, 5), ("e", "s0", None, 9), ("e", "s9", 1, None), ("e", "s9", 1, 0)]
    found = episodes.missing_episodes(spark.createDataFrame(rows, TITLE_EPISODE)).collect()
    gaps = defaultdict(list)
    for r in found:
        gaps[r["parent_tconst"], r["season_number"]].append((r["first_missing"], r["last_missing"]))
    assert gaps.pop(("huge", 1)) == [(1, 1_999_999_999)]
    assert gaps.keys() <= present.keys()
    for season, numbers in present.items():
        own = sorted(gaps[season])
        covered = [n for first, last in own for n in range(first, last + 1)]
        assert sorted([*covered, *numbers]) == list(range(1, max(numbers) + 1))
        assert all(last + 1 < first for (_, last), (first, _) in zip(own, own[1:])), "each gap is as long as it can be"


@pytest.mark.parametrize("folder", ["sf0001", "odd"])
def test_running_series_match_a_count_year_by_year(spark, folder, request):
    root = request.getfixturevalue(folder)
    counts = Counter()
    for r in cat.title_basics(spark, root).distinct().collect():
        if r["title_type"] in ("tvSeries", "tvMiniSeries") and r["start_year"] is not None and r["genres"] is not None:
            last = 2026 if r["end_year"] is None else r["end_year"]
            for genre in set(r["genres"]):
                counts.update((genre, year) for year in range(r["start_year"], min(last, 2026) + 1))
    periods = episodes.series_running_at_once_job(spark, root).collect()
    assert counts == {(r["genre"], year): r["running"] for r in periods for year in range(r["first_year"], r["last_year"] + 1)}
    ends = {(r["genre"], r["last_year"]): r["running"] for r in periods}
    peaks = {genre: max(n for (g, _), n in counts.items() if g == genre) for genre, _ in counts}
    for r in periods:
        assert ends.get((r["genre"], r["first_year"] - 1)) != r["running"], "periods are as long as they can be"
        assert r["is_peak"] == (r["running"] == peaks[r["genre"]])


def test_misspelt_names_match_brute_force(spark):
    # Made-up names: one letter, repeated letters, an astral character, a very long one, spellings of one name.
    names = ["a", "b", "ab", "ba", "aab", "aaab", "Ann Lee", "ann  lee", "Anne Lee", "Ann Li", "ｱnn", "ann", "😀nn", "x" * 9000, "x" * 8999 + "y", "", " ", None]
    frame = fixtures.people(spark, [(f"n{i}", name, None, None, None, None) for i, name in enumerate(names)] * 2)
    normal = defaultdict(set)
    for i, name in enumerate(names):
        if normal_form(name):
            normal[normal_form(name)].add(i)

    def edits(text):
        letters = set("".join(normal))
        for i in range(len(text) + 1):
            yield text[:i] + text[i + 1 :]
            for letter in letters if len(text) < 20 else "xy":
                yield from (text[:i] + letter + text[i:], text[:i] + letter + text[i + 1 :])

    expected = {(a, b, len(normal[a]), len(normal[b])) for a in normal for b in edits(a) if b in normal and a < b}
    expected |= {(a, b, len(normal[a]), len(normal[b])) for b in normal for a in edits(b) if a in normal and a < b}
    assert {tuple(r) for r in people.misspelt_names(frame).collect()} == expected and len(expected) > 8


def test_plain_text_and_other_text_have_the_same_normal_form(spark):
    texts = [None, "", " A\t\x1c B\x0b", "Straße  X", "ΑΣ", "ﬁ Ⅷ", "\x00\x7f İ", "a\x85b"]
    rows = spark.createDataFrame([(text,) for text in texts], "t string").select("t", normalize_text("t").alias("n"), fold_text("t").alias("f")).collect()
    assert [(r["n"], r["f"]) for r in rows] == [(normal_form(text), folded_form(text)) for text in texts]
