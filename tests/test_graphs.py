"""Graph and similarity jobs against plain-Python versions of the same definitions."""

from __future__ import annotations

import os
from collections import defaultdict
from itertools import combinations

import pandas as pd
import pytest
from marquee.plans import  similarity
from tests.conftest import assert_matches_sql, data_dir, rows_of, sort_rows


def _people(root):
    return pd.read_parquet(os.path.join(root, "name_basics.parquet"))


def _links(root):
    links = defaultdict(set)
    for nconst, titles in _people(root)[["nconst", "known_for_titles"]].itertuples(index=False):
        if titles is not None and len(titles) > 0:
            links[nconst].update(titles)
    return links


@pytest.mark.parametrize("which", ["sf0.001", "odd"])
def test_similar_people_match_sql(spark, which):
    root = data_dir(which)
    assert_matches_sql(similarity.similar_people_by_known_for_job(spark, root), root,
                       similarity.SIMILAR_PEOPLE_BY_KNOWN_FOR_SQL)


def test_similar_people_all_pairs_by_hand(spark):
    from tests import fixtures as fx

    # Made-up people with small known-for sets around one shared popular id.
    sets = {
        "a": "h,x", "b": "h,y", "c": "h,x,y", "d": "x,y,z,w", "e": "x,y,z", "f": "h,x", "g": "q,r,s,t", "h": "q,r,s",
    }
    rows = [(p, p.upper(), None, None, None, s) for p, s in sets.items()]
    got = rows_of(similarity.similar_people_by_known_for(fx.people(spark, rows)))
    expected = []
    for a, b in combinations(sorted(sets), 2):
        sa, sb = set(sets[a].split(",")), set(sets[b].split(","))
        j = len(sa & sb) / len(sa | sb)
        if j >= 0.5:
            expected.append((a, b, len(sa & sb), j))
    assert got == sort_rows(expected)


@pytest.mark.parametrize("which", ["sf0.001", "odd"])
def test_minhash_finds_most_exact_pairs(spark, which):
    root = data_dir(which)
    exact = {(r[0], r[1]) for r in similarity.similar_people_by_known_for_job(spark, root).collect()}
    found = similarity.similar_people_minhash_job(spark, root).collect()
    pairs = {(r["person_a"], r["person_b"]) for r in found}
    assert pairs <= exact
    assert len(pairs) >= 0.9 * len(exact)
    assert all(0.0 <= r["estimated_jaccard"] <= 1.0 for r in found)


def test_long_known_for_lists_match_brute_force(spark):
    from tests import fixtures as fx

    # Made-up people: a list of fifty titles, near copies of it and short lists of its titles.
    long = [f"tt{i:03d}" for i in range(50)]
    sets = {"a": long, "b": long[10:], "c": long[:25], "d": long[:24], "e": [*long[20:45], "x"], "f": long[:2], "g": long[:3]}
    rows = [(p, p.upper(), None, None, None, ",".join(s)) for p, s in sets.items()]
    got = {tuple(r)[:2] for r in similarity.similar_people_by_known_for(fx.people(spark, rows)).collect()}
    expected = {
        (a, b) for a, b in combinations(sorted(sets), 2) if 2 * len(set(sets[a]) & set(sets[b])) >= len(set(sets[a]) | set(sets[b]))
    }
    assert got == expected and ("a", "b") in got
