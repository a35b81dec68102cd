"""Equi-joins on title ids.

No join hints are given but for one table of bounded size: the planner picks broadcast or sort-merge from
statistics, and adaptive execution re-plans at runtime from the real shuffle
sizes.  It turns a small side into a broadcast and splits skewed partitions,
such as the one holding the hot known-for title; see ``join_lookup``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def join_title_ratings(titles: DataFrame, ratings: DataFrame) -> DataFrame:
    """Attach ratings to titles; unmatched rows drop and repeated keys multiply."""
    return titles.join(ratings, "tconst", "inner")


def semi_join_rated_titles(titles: DataFrame, ratings: DataFrame) -> DataFrame:
    """Keep each title row once when at least one rating row shares its id."""
    return titles.join(ratings.select("tconst"), "tconst", "left_semi")


def join_lookup(entries: DataFrame, lookup: DataFrame, key: str, how: str = "inner") -> DataFrame:
    """Join ``entries``, in which one key may be very frequent, to a table reduced to few rows per key.

    Adaptive execution splits a skewed partition only if both sides come
    straight from a shuffle made for the join.  A table deduplicated or
    aggregated by the key already lies in place and is joined without one, so
    it is dealt out by another hash first.
    """
    return entries.join(lookup.repartition(F.xxhash64(key)), key, how)


def frequent_values(rows: DataFrame, column: str, share: float = 0.02) -> list:
    """At most ``1 / share`` values of ``column``, with all that more than this share of its non-null rows hold."""
    return list(rows.where(F.col(column).isNotNull()).stat.freqItems([column], share).first()[0] or [])


def join_spread_lookup(entries: DataFrame, lookup: DataFrame, key: str, frequent: list, by: str, slots: int = 8) -> DataFrame:
    """``join_lookup`` for entries so many that a very frequent key fills a task before adaptive execution splits it.

    Entries of the ``frequent`` keys are dealt into ``slots`` by another
    column, and these few lookup rows are repeated for each slot.
    """
    hot = F.coalesce(F.col(key).isin(frequent), F.lit(False))
    slot = F.when(hot, F.pmod(F.xxhash64(by), F.lit(slots)).cast("int")).otherwise(F.lit(0))
    copies = F.when(hot, F.sequence(F.lit(0), F.lit(slots - 1))).otherwise(F.array(F.lit(0)))
    spread = lookup.select("*", F.explode(copies).alias("_slot")).repartition(F.xxhash64(key, "_slot"))
    return entries.withColumn("_slot", slot).join(spread, [key, "_slot"]).drop("_slot")


def probable_matches(rows: DataFrame, keys: DataFrame, key: str, words: int = 1 << 19) -> DataFrame:
    """``rows`` without most of those whose ``key`` is not in ``keys``, and with all whose key is.

    Each key sets one of 64 bits in one of ``words`` numbers.  That table is
    broadcast, as its size is bounded, so ``rows`` are filtered where they are.
    An exact join of what is left must follow.
    """
    mark = F.xxhash64(key)
    word, bit = mark.bitwiseAND(F.lit(words - 1)).alias("_word"), F.shiftrightunsigned(mark, 58).cast("int").alias("_bit")
    marks = keys.select(word, bit).groupBy("_word").agg(F.expr("bit_or(shiftleft(1L, _bit))").alias("_marks"))
    marked = rows.select("*", word, bit).join(F.broadcast(marks), "_word").where("getbit(_marks, _bit) = 1")
    return marked.select(*rows.columns)


def join_known_for_titles(
    people: DataFrame, titles: DataFrame, keep: tuple[str, ...] = ("nconst", "primary_name")
) -> DataFrame:
    """Match each element of a person's known-for list to the title rows with that id.

    Repeated elements match each time; elements naming no title drop out.
    """
    exploded = people.select(*keep, F.explode("known_for_titles").alias("tconst"))
    return exploded.join(titles, "tconst", "inner")
