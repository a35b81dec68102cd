"""The Merkle manifest against a plain hash tree over small tables made up for the tests."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from marquee.llm import manifest

SCHEMA = "doc_id long, lang string, text string, digest string, proof string"


def sha(*texts: str) -> str:
    return hashlib.sha256("".join(texts).encode()).hexdigest()


def hash_tree(nodes: list[str]) -> tuple[str, list[list[tuple[str, str]]]]:
    """The root of a tree with two children a node, and each leaf's siblings on the way up."""
    proofs: list[list[tuple[str, str]]] = [[] for _ in nodes]
    below = [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        for i in range(0, len(nodes), 2):
            run = nodes[i : i + 2]
            for j in range(len(run)):
                for leaf in below[i + j]:
                    proofs[leaf].append(("".join(run[:j]), "".join(run[j + 1 :])))
        below = [sum(below[i : i + 2], []) for i in range(0, len(below), 2)]
        nodes = [sha(*nodes[i : i + 2]) for i in range(0, len(nodes), 2)]
    return nodes[0], proofs


def leaves(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3).withColumn("leaf", manifest.leaf_digest(F.col("doc_id"), F.col("lang"), F.col("text")))


@pytest.fixture
def small_blocks(monkeypatch):
    """Blocks of four leaves, so that a few dozen rows need several rounds."""
    monkeypatch.setattr(manifest, "BLOCK_LEVELS", 2)
    monkeypatch.setattr(manifest, "BLOCK", 4)


def test_roots_and_proofs_match_a_plain_tree(spark, small_blocks):
    # Made-up rows: groups of 37, 5, 4, 1 and 2 rows, with a null and an empty group name.
    sizes = {"en": 37, "é": 5, None: 4, "": 1, "zz": 2}
    rows = [(i, lang, None if i % 5 == 0 else f"text {i}", "extra", "extra") for lang, n in sizes.items() for i in range(n)]
    found = manifest.manifest(leaves(spark, rows).withColumnRenamed("proof", "other"), "lang", "doc_id", "leaf").collect()
    assert len(found) == len(rows) and found[0]["digest"] == "extra" and found[0]["other"] == "extra"
    own = {lang: hash_tree([r["leaf"] for r in sorted((r for r in found if r["lang"] == lang), key=lambda r: r["doc_id"])]) for lang in sizes}
    order = sorted(sizes, key=lambda lang: (lang is not None, (lang or "").encode()))
    root, upper = hash_tree([own[lang][0] for lang in order])
    for row in found:
        subroot, proofs = own[row["lang"]]
        assert (row["subroot"], row["root"]) == (subroot, root)
        assert [tuple(step) for step in row["proof"]] == proofs[row["doc_id"]] + upper[order.index(row["lang"])]


def test_a_changed_row_does_not_lead_to_the_root(spark, small_blocks):
    rows = [(i // 2, "en", "same", None, None) for i in range(10)] + [(None, "en", None, None, None)] * 3
    proved = manifest.manifest(leaves(spark, rows).drop("proof"), "lang", "doc_id", "leaf")
    folded = proved.select(
        "root", manifest.fold(F.col("leaf"), F.col("proof")).alias("kept"), manifest.fold(manifest.leaf_digest(F.lit("changed")), F.col("proof")).alias("changed")
    ).collect()
    assert len(folded) == 13
    assert all(row["kept"] == row["root"] != row["changed"] for row in folded)


def test_an_empty_table_has_no_rows_and_a_lone_row_is_the_root(spark):
    assert manifest.manifest(leaves(spark, []).drop("proof"), "lang", "doc_id", "leaf").count() == 0
    row = manifest.manifest(leaves(spark, [(1, None, "alone", None, None)]).drop("proof"), "lang", "doc_id", "leaf").first()
    assert row["leaf"] == row["subroot"] == row["root"] == sha("1:1", "-", "5:alone") and row["proof"] == []
