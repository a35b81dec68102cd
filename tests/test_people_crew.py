"""People, crew and ranked lists against SQL, and loose text matches against plain Python."""

from __future__ import annotations

import os
import regex
import unicodedata
from collections import Counter, defaultdict

import pandas as pd
import pytest

from marquee.functions.text import normal_form
from marquee.plans import people
from tests import fixtures as fx
from tests.conftest import data_dir, rows_of, sort_rows


def _pandas(root, table):
    return pd.read_parquet(os.path.join(root, f"{table}.parquet"))


@pytest.mark.parametrize("which", ["sf0.001", "odd"])
def test_normalized_name_duplicates_by_hand(spark, which):
    root = data_dir(which)
    names = _pandas(root, "name_basics")[["nconst", "primary_name"]].dropna().drop_duplicates()
    spellings, persons = defaultdict(set), defaultdict(set)
    for nconst, name in names.itertuples(index=False):
        key = normal_form(name)
        spellings[key].add(name)
        persons[key].add(nconst)
    expected = [(k, len(v), len(persons[k])) for k, v in spellings.items() if len(v) >= 2]
    assert rows_of(people.normalized_name_duplicates_job(spark, root)) == sort_rows(expected)


@pytest.mark.parametrize("which", ["sf0.001", "odd"])
def test_duplicate_title_candidates_by_hand(spark, which):
    root = data_dir(which)
    titles = _pandas(root, "title_basics")[["tconst", "primary_title", "title_type", "start_year"]]
    titles = titles.dropna().drop_duplicates()
    groups = defaultdict(set)
    for tconst, title, ttype, year in titles.itertuples(index=False):
        groups[(normal_form(title), ttype, int(year))].add(tconst)
    expected = [(*k, len(v), sorted(v)) for k, v in groups.items() if len(v) >= 2]
    assert rows_of(people.duplicate_title_candidates_job(spark, root)) == sort_rows(expected)


@pytest.mark.parametrize("which", ["sf0.001", "odd"])
def test_title_word_counts_by_hand(spark, which):
    root = data_dir(which)
    titles = _pandas(root, "title_basics")[["tconst", "primary_title"]].dropna().drop_duplicates()
    occurrences, holders = Counter(), defaultdict(set)
    for tconst, title in titles.itertuples(index=False):
        folded = unicodedata.normalize("NFKC", title).casefold()
        for word in regex.findall(r"[\p{L}\p{Nd}]+", folded):
            occurrences[word] += 1
            holders[word].add(tconst)
    expected = [(w, n, len(holders[w])) for w, n in occurrences.items()]
    assert rows_of(people.title_word_counts_job(spark, root)) == sort_rows(expected)


def test_find_titles_by_name_matches_loosely(spark):
    # Made-up titles in several Unicode forms of the same phrase.
    rows = [
        ("q1", "movie", "  NIGHT ", None, 0, 2000, None, None, None),
        ("q2", "short", "Day", "ｎｉｇｈｔ", 0, 2001, None, None, None),
        ("q3", "movie", "Night  Fall", None, 0, 2002, None, None, None),
        ("q4", "movie", "night", None, 0, 2003, None, None, None),
    ]
    titles = fx.titles(spark, rows + rows[:1])
    ratings = fx.ratings(spark, [("q1", 6.0, 10), ("q1", 7.0, 20), ("q4", float("nan"), 5)])
    got = rows_of(people.find_titles_by_name(titles, ratings))
    assert [r[0] for r in got] == ["q1", "q2", "q4"]
    assert got[0][4:] == (7.0, 20)
    assert got[1][4:] == (None, None)


@pytest.mark.parametrize("which", ["sf0.001", "odd"])
def test_find_titles_by_name_by_hand(spark, which):
    root = data_dir(which)
    titles = _pandas(root, "title_basics")
    ratings = _pandas(root, "title_ratings")
    # Search for the most common normalized title so that the phrase has matches.
    common = titles["primary_title"].dropna().map(normal_form).value_counts().index[0]
    hits = titles[titles["primary_title"].map(lambda t: t is not None and normal_form(t) == common)
                  | titles["original_title"].map(lambda t: t is not None and normal_form(t) == common)]
    hits = hits.drop_duplicates("tconst")
    best = {}
    for t, r, v in ratings.itertuples(index=False):
        key = (v, -1.0 if r != r else r)
        if t not in best or key > best[t][0]:
            best[t] = (key, r, v)
    expected = []
    for row in hits.itertuples(index=False):
        rating = best.get(row.tconst)
        start = None if pd.isna(row.start_year) else int(row.start_year)
        expected.append((row.tconst, row.title_type, row.primary_title, start,
                         None if rating is None else float(rating[1]), None if rating is None else int(rating[2])))
    from marquee.sources import catalogue as cat

    got = people.find_titles_by_name(cat.title_basics(spark, root), cat.title_ratings(spark, root), phrase=common)
    assert rows_of(got) == sort_rows(expected)


def test_top_people_count_each_title_once_per_genre(spark):
    # Made-up rows: a title with a repeated genre, and a person on two rows with different lists.
    titles = [(t, "movie", None, None, 0, None, None, None, g) for t, g in [("t1", "Crime,Crime"), ("t2", "Crime,War"), ("t3", None)]]
    known = [("p1", "A", None, None, None, "t1,t1,t3"), ("p1", "A", None, None, None, "t1,t2"), ("p2", "B", None, None, None, "t1")]
    found = people.genre_top_people(fx.titles(spark, titles), fx.people(spark, known))
    assert rows_of(found) == [("Crime", 1, "p1", "A", 2), ("Crime", 2, "p2", "B", 1), ("War", 1, "p1", "A", 1)]
