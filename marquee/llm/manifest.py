"""A Merkle manifest of a table: one digest for everything, and a proof for every row.

Rows become leaves, ordered within their group.  Every ``FANOUT`` consecutive
nodes are hashed into one, level by level, to the group's root; the roots of
all groups, in order, are hashed likewise to the root of the table.  Anyone who
holds that root can check a single row with its proof, without the table.

A node's rank, written in digits, says where it belongs.  Ranks are cut into
blocks of a fixed number of levels; within a block the digit columns are grouped
away one after the other, so each node nests the nodes below it.  All this takes
one shuffle, as the later groupings are finer than the first one's partitioning.
A last pass unfolds the nested nodes into one proof for each leaf.  Only the
blocks' own roots go on to the next round, which treats them as leaves.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marquee.llm.text import read_documents
from marquee.session import stored

FANOUT = 2
BLOCK_LEVELS = 8
BLOCK = FANOUT**BLOCK_LEVELS
ROW_BITS = 33


def digest(*texts: Column) -> Column:
    """Lowercase hexadecimal SHA-256 of texts joined without a separator."""
    return F.sha2(F.concat(*texts).cast("binary"), 256)


def field(value: Column) -> Column:
    """A value that can't run into its neighbours: its length in bytes, a colon and its text; ``-`` for null."""
    text = value.cast("string")
    return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))


def leaf_digest(*values: Column) -> Column:
    return digest(*map(field, values))


def numbered(rows: DataFrame, label: str, *order: Column) -> DataFrame:
    """``rows`` with ``number``, their place from 0 in the order of the whole table.

    Rows are dealt out by ranges and stored; a place is that within the range
    plus the rows of all ranges before.  Equal rows get any order among themselves.
    """
    ranges = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    placed = stored(ranges.withColumn("place", F.monotonically_increasing_id()), label)
    placed = placed.withColumns({"range": F.shiftright("place", ROW_BITS), "place": F.col("place").bitwiseAND(2**ROW_BITS - 1)})
    # One row for each range, so the window is as small as the number of partitions.
    before = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    starts = placed.groupBy("range").count().select("range", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("start"))
    return placed.join(starts, "range").withColumn("number", F.col("start") + F.col("place")).drop("range", "start", "place")


def _above(nodes: Column, level: int) -> Column:
    """How many nodes are left ``level`` levels above ``nodes`` nodes."""
    return F.ceil(nodes / FANOUT**level)


def _blocks(nodes: DataFrame) -> DataFrame:
    """Nodes (``tree``, ``rank``, ``nodes``, ``digest``, ``content``) nested into one row for each block.

    ``nodes`` is the size of the tree's level.  A lone node at the top of its
    tree is passed on as it is; elsewhere a node without neighbours is hashed alone.
    """
    digits = [f"digit{level}" for level in range(BLOCK_LEVELS)]
    place = F.pmod("rank", F.lit(BLOCK))
    nested = nodes.select(
        "tree",
        "nodes",
        F.floor(F.col("rank") / BLOCK).alias("block"),
        *[F.floor(place / FANOUT**level).cast("int").__mod__(FANOUT).alias(digit) for level, digit in enumerate(digits)],
        F.struct("digest", "content").alias("node"),
    ).repartition("tree", "block")
    for level, digit in enumerate(digits):
        below = F.sort_array(F.collect_list(F.struct(F.col(digit).alias("digit"), "node")))
        nested = nested.groupBy("tree", "nodes", "block", *reversed(digits[level + 1 :])).agg(F.transform(below, lambda x: x["node"]).alias("below"))
        joined = F.array_join(F.transform("below", lambda node: node["digest"]), "")
        parent = F.when(_above(F.col("nodes"), level) > 1, digest(joined)).otherwise(joined)
        nested = nested.withColumn("node", F.struct(parent.alias("digest"), F.col("below").alias("content"))).drop("below")
    return nested


def _siblings(below: Column, at: Column) -> Column:
    """The digests before and after the node at ``at``, each joined to one text."""
    digests = F.transform(below, lambda node: node["digest"])
    return F.struct(
        F.array_join(F.slice(digests, F.lit(1), at), "").alias("before"),
        F.array_join(F.slice(digests, at + 2, F.size(digests)), "").alias("after"),
    )


def _unfold(node: Column, nodes: Column, level: int, steps: tuple[Column, ...] = ()) -> Column:
    """All leaves below a node of the column ``node``, each with its proof within the block and the block's top."""
    if level == 0:
        levels = F.greatest(F.lit(0), *[F.when(_above(nodes, i) > 1, i + 1) for i in range(BLOCK_LEVELS)])
        return F.array(F.struct(F.col("node.digest").alias("top"), node["content"].alias("content"), F.slice(F.array(*steps), F.lit(1), levels).alias("proof")))
    below = node["content"]
    return F.flatten(F.transform(below, lambda child, at: _unfold(child, nodes, level - 1, (_siblings(below, at), *steps))))


def prove(nodes: DataFrame, largest: int, label: str) -> DataFrame:
    """``tree``, ``content``, ``proof`` and the tree's ``root`` for each node.

    ``nodes`` has ``tree``, ``rank`` (from 0), ``nodes`` (the tree's size),
    ``digest`` and ``content``; ``largest`` is the size of the largest tree.
    """
    blocks = _blocks(nodes)
    leaves = F.explode(_unfold(F.col("node"), F.col("nodes"), BLOCK_LEVELS)).alias("leaf")
    if largest <= BLOCK:
        return blocks.select("tree", leaves).select("tree", "leaf.content", "leaf.proof", F.col("leaf.top").alias("root"))
    tops = stored(blocks.select("tree", F.col("block").alias("rank"), _above(F.col("nodes"), BLOCK_LEVELS).alias("nodes"), "node.digest", F.col("block").alias("content")), label)
    upper = prove(tops, -(-largest // BLOCK), label).select("tree", F.col("content").alias("block"), F.col("proof").alias("rest"), "root")
    unfolded = blocks.join(upper, ["tree", "block"]).select("tree", "rest", "root", leaves)
    return unfolded.select("tree", "leaf.content", F.concat("leaf.proof", "rest").alias("proof"), "root")


def manifest(leaves: DataFrame, group: str, order: str, leaf: str) -> DataFrame:
    """``leaves`` with the root of their group, the root of the table and a proof.

    Leaves are ordered by ``order`` within ``group``, and groups by their value,
    null first in both; among equal places the smaller digest comes first.
    Repeated rows are leaves of their own.  The added columns are ``subroot``,
    ``root`` and ``proof``: for each level from the leaf up, the digests before
    and after the node, as one text each.  Any other columns are kept, and an
    empty table gives no rows.
    """
    names = leaves.columns
    packed = leaves.select(F.col(group).alias("group"), F.col(order).alias("order"), F.col(leaf).alias("digest"), F.struct(*[F.col(name).alias(f"c{i}") for i, name in enumerate(names)]).alias("content"))
    ordered = stored(numbered(stored(packed, "leaves"), "ordered-leaves", F.col("group").asc_nulls_first(), F.col("order").asc_nulls_first(), F.col("digest")), "numbered-leaves")
    sizes = ordered.groupBy("group").agg(F.min("number").alias("first"), F.count("*").alias("nodes"))
    groups = stored(numbered(sizes, "ordered-groups", F.col("group").asc_nulls_first()).withColumnRenamed("number", "tree"), "groups")
    count, largest = groups.agg(F.count("*"), F.coalesce(F.max("nodes"), F.lit(0))).first()

    ranked = ordered.join(groups.withColumnRenamed("group", "own"), F.col("group").eqNullSafe(F.col("own")))
    proved = prove(ranked.select("tree", (F.col("number") - F.col("first")).alias("rank"), "nodes", "digest", "content"), largest, "tops")
    proved = stored(proved, "group-proofs")
    roots = proved.groupBy("tree").agg(F.first("root").alias("digest"))
    table = roots.select(F.lit(0).alias("tree"), F.col("tree").alias("rank"), F.lit(count).alias("nodes"), "digest", F.col("tree").alias("content"))
    upper = prove(table, count, "group-tops").select(F.col("content").alias("tree"), F.col("proof").alias("rest"), F.col("root").alias("table_root"))
    return proved.join(upper, "tree").select(
        *[F.col(f"content.c{i}").alias(name) for i, name in enumerate(names)],
        F.col("root").alias("subroot"),
        F.col("table_root").alias("root"),
        F.concat("proof", "rest").alias("proof"),
    )


def fold(leaf: Column, proof: Column) -> Column:
    """The root that a leaf and its proof lead to."""
    return F.aggregate(proof, leaf, lambda node, step: digest(step["before"], node, step["after"]))


def document_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Manifest of the documents of each language, checked against a sample of altered rows.

    To show that proofs find changes, one row in seven is checked as if its
    character count were one higher.
    """
    docs = read_documents(spark, folder)
    values = {name: F.col(name) for name in ("doc_id", "source", "lang", "n_chars", "text")}
    altered = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 0
    seen = F.when(altered, leaf_digest(*(values | {"n_chars": F.col("n_chars") + 1}).values()))
    leaves = docs.select("doc_id", "lang", leaf_digest(*values.values()).alias("leaf"), seen.alias("seen"))
    proofs = manifest(leaves, "lang", "doc_id", "leaf")
    folded = proofs.withColumn("folded_root", fold(F.coalesce("seen", "leaf"), F.col("proof")))
    siblings = F.transform("proof", lambda step: F.concat(step["before"], step["after"]))
    return folded.select(
        "doc_id", "leaf", "subroot", "root", digest(F.array_join(siblings, "")).alias("proof_sha256"), "folded_root", (F.col("folded_root") == F.col("root")).alias("verified")
    )
