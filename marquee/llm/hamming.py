"""Exact nearest neighbours among binary codes by multi-index hashing.

Vectors become codes of 64 bits, one for the side of each of 64 random planes.
Codes are cut into segments, and each segment is indexed.  Two codes that
differ in d bits cannot differ in more than their share of them in every
segment, so all codes within d bits are met by looking up the values near each
of the query's segments.

The index is dealt into blocks by some bits of a segment.  A query is sent to
blocks, and the values near its own are looked up there, so the rows
that are shuffled do not grow in number with the values looked up.  A first
search in the query's own blocks finds how far its neighbours can be at most.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marquee.llm.text import read_documents
from marquee.operators.ranking import top_k_per_group
from marquee.session import checkpoint_root

BITS = 64
BLOCK_CODES = 1 << 21
# Bits in which a segment may differ in the first search, which only bounds the distances.
FIRST_REACH = 3


def binary_codes(vectors: DataFrame, seed: int = 1) -> DataFrame:
    """``vec_id`` and ``code`` of each row of ``vectors`` (vec_id, embedding).

    Null vectors and null or NaN entries count as zeros, which lie on no
    plane's upper side.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        planes: dict[int, np.ndarray] = {}
        for batch in batches:
            codes = []
            for values in batch.column("embedding"):
                vector = np.array(values.as_py() or [], dtype=np.float64)
                if len(vector) not in planes:
                    planes[len(vector)] = np.random.default_rng(seed).normal(size=(BITS, len(vector)))
                codes.append(np.packbits(planes[len(vector)] @ np.nan_to_num(vector) > 0).view(np.int64)[0])
            yield pa.RecordBatch.from_arrays([batch.column("vec_id"), pa.array(codes, pa.int64())], names=["vec_id", "code"])

    kind = vectors.schema["vec_id"].dataType.simpleString()
    return vectors.select("vec_id", "embedding").mapInArrow(encode, f"vec_id {kind}, code long")


def segments(code: Column, widths: list[int]) -> list[Column]:
    """The segments of a code as numbers, lowest bits first."""
    starts = [sum(widths[:i]) for i in range(len(widths))]
    return [F.shiftrightunsigned(code, start).bitwiseAND(F.lit((1 << width) - 1)).cast("int") for start, width in zip(starts, widths)]


def block_search(rest_bits: int, k: int, least: int = 0) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """A search of one block of the index for the ``k`` nearest codes of each query sent to it.

    ``rest`` is what the block leaves open of a segment, in ``rest_bits`` bits.
    Codes are met if theirs differs from the query's in at most ``reach`` bits,
    and returned if they are within ``within`` bits as a whole.  A query that
    meets fewer than ``least`` codes is compared with the whole block.
    """

    def search(stored: pa.Table, asked: pa.Table) -> pa.Table:
        # Positions follow the ids, so they break ties.
        stored = stored.sort_by([("first_id", "ascending"), ("code", "ascending")])
        codes, rest = stored["code"].to_numpy(), stored["rest"].to_numpy()
        by_rest = np.argsort(rest, kind="stable")
        starts = np.concatenate([[0], np.cumsum(np.bincount(rest, minlength=1 << rest_bits))])
        changed = np.bitwise_count(np.arange(1 << rest_bits))
        flips, flips_within = np.argsort(changed, kind="stable"), np.cumsum(np.bincount(changed))
        places, distances, counts = [np.empty(0, np.int64)], [np.empty(0, np.int64)], []
        for query, own, reach, within in zip(*(asked[name].to_numpy() for name in ("query", "rest", "reach", "within"))):
            values = own ^ flips[: flips_within[min(reach, rest_bits)]]
            sizes = starts[values + 1] - starts[values]
            ends = np.cumsum(sizes)
            if least <= ends[-1] < len(codes):
                met = by_rest[np.repeat(starts[values] - ends + sizes, sizes) + np.arange(ends[-1])]
            else:
                met = np.arange(len(codes))
            distance = np.bitwise_count((codes[met] ^ query).view(np.uint64)).astype(np.int64)
            near = distance <= within
            met, distance = met[near], distance[near]
            best = np.argsort(distance * len(codes) + met)[:k]
            places.append(met[best])
            distances.append(distance[best])
            counts.append(len(best))
        found = stored.select(["code", "first_id"]).take(pa.array(np.concatenate(places)))
        queries = np.repeat(asked["query"].to_numpy(), np.array(counts, np.int64))
        return found.add_column(0, "query", pa.array(queries, pa.int64())).append_column("distance", pa.array(np.concatenate(distances), pa.int32()))

    return search


def nearest_codes(codes: DataFrame, queries: DataFrame, k: int, code_count: int) -> DataFrame:
    """The ``k`` nearest codes (``query``, ``code``, ``distance``) of each distinct ``query`` code.

    ``codes`` holds distinct codes with ``first_id``, which breaks ties.
    Segments are about as wide as it takes to number all codes, and never so
    wide that their values do not fit into an array.
    """
    parts = max(3, round(BITS / max(4.0, math.log2(code_count + 1))))
    widths = [BITS // parts + (i < BITS % parts) for i in range(parts)]
    # Blocks hold up to about a million codes; those with more are dealt into slices.
    block_bits = min(max(4, code_count.bit_length() - 20), min(widths))
    rest_bits = max(widths) - block_bits
    keys = ["part", "block", "slice"]

    def entries(table: DataFrame, column: str) -> DataFrame:
        values = table.select("*", F.posexplode(F.array(*segments(F.col(column), widths))).alias("part", "value"))
        block = F.col("value").bitwiseAND(F.lit((1 << block_bits) - 1))
        return values.select(*table.columns, "part", block.alias("block"), F.shiftright("value", block_bits).alias("rest"))

    index = entries(codes, "code")
    blocks = index.groupBy("part", "block").agg(F.ceil(F.count("*") / BLOCK_CODES).alias("slices")).checkpoint()
    index = index.join(F.broadcast(blocks), ["part", "block"]).withColumn("slice", F.expr("pmod(xxhash64(code), slices)")).drop("slices")
    kind = codes.schema["first_id"].dataType.simpleString()

    def nearest(probes: DataFrame, least: int = 0) -> DataFrame:
        sent = probes.select("query", "part", "block", "rest", "reach", "within", F.explode(F.expr("sequence(0L, slices - 1)")).alias("slice"))
        met = index.groupBy(*keys).cogroup(sent.groupBy(*keys)).applyInArrow(
            block_search(rest_bits, k, least), f"query long, code long, first_id {kind}, distance int"
        )
        return top_k_per_group(met.distinct(), ["query"], [F.asc("distance"), F.asc("first_id"), F.asc("code")], k)

    own = entries(queries, "query").withColumns({"reach": F.lit(FIRST_REACH), "within": F.lit(BITS)})
    first = nearest(own.join(F.broadcast(blocks), ["part", "block"]), k)
    bounds = first.groupBy("query").agg(F.when(F.count("*") == k, F.max("distance")).alias("bound"))
    bounded = queries.join(bounds, "query", "left").select("query", F.coalesce("bound", F.lit(BITS)).alias("within")).checkpoint()
    # If a code differed in more bits than this in every part, it would be farther than the bound.
    reach = F.expr(f"CAST((within + 1 + part) DIV {parts} - 1 AS int)")
    asked = entries(bounded, "query").withColumn("reach", reach).withColumnRenamed("block", "own")
    away = F.bit_count(F.col("own").bitwiseXOR(F.col("block")))
    sent = asked.join(F.broadcast(blocks), "part").filter(away <= F.col("reach")).withColumn("reach", F.col("reach") - away)
    return nearest(sent).select("query", "code", "distance")


def nearest_neighbours(coded: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """``query_id``, ``rank``, ``vec_id`` and ``distance`` of the ``k`` nearest rows of ``coded`` (vec_id, code).

    ``queries`` has the same columns; a row never finds its own ``vec_id``.
    Ties go to the smaller id.  Equal codes are searched as one.  Rows with
    null ids are left out, and repeated rows count once.
    """
    checkpoint_root(coded.sparkSession)
    coded = coded.filter("vec_id is not null").distinct()
    # A code's first k + 1 ids are all that any query can return of it.
    place = F.row_number().over(Window.partitionBy("code").orderBy("vec_id"))
    members = coded.withColumn("place", place).filter(F.col("place") <= k + 1).drop("place").checkpoint()
    codes = members.groupBy("code").agg(F.min("vec_id").alias("first_id")).checkpoint()
    asked = queries.filter("vec_id is not null").select(F.col("vec_id").alias("query_id"), F.col("code").alias("query")).distinct()
    near = nearest_codes(codes, asked.select("query").distinct(), k + 1, codes.count())
    # Queries of one code share its list of ids, so each list has at most (k + 1) squared entries.
    ranked = near.join(members, "code").select("query", "vec_id", "distance")
    ranked = ranked.withColumn("place", F.row_number().over(Window.partitionBy("query").orderBy("distance", "vec_id"))).filter(F.col("place") <= k + 1)
    lists = ranked.groupBy("query").agg(F.sort_array(F.collect_list(F.struct("place", "vec_id", "distance"))).alias("near"))
    others = F.slice(F.filter("near", lambda row: row["vec_id"] != F.col("query_id")), 1, k)
    return asked.join(lists, "query").select("query_id", F.posexplode(others).alias("rank", "found")).select(
        "query_id", (F.col("rank") + 1).alias("rank"), "found.vec_id", "found.distance"
    )


def embedding_neighbours(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """Nearest neighbours, by binary code, of every embedding whose id is a multiple of 100."""
    coded = binary_codes(read_documents(spark, folder, "embeddings"))
    return nearest_neighbours(coded, coded.filter("vec_id % 100 = 0"), k)
