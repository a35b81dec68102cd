"""Comparing two results, two versions of a row, or texts that differ by one character."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

APPEARED, VANISHED = "appeared", "vanished"


def bag_changes(before: DataFrame, after: DataFrame, change: str = "change") -> DataFrame:
    """Rows that ``after`` has more often than ``before`` ('appeared'), or less often ('vanished').

    Both have the same columns, to which ``change`` is added.  Rows are equal
    when all columns are, null and NaN included, and repeated rows count: one
    found m times before and n times after gives |n - m| rows.  One aggregation
    over both sides, so equal rows are combined before the shuffle.
    """
    weighed = before.withColumn("_n", F.lit(-1)).unionByName(after.withColumn("_n", F.lit(1)))
    changed = weighed.groupBy(*before.columns).agg(F.sum("_n").alias("_n")).where("_n != 0")
    kind = F.when(F.col("_n") > 0, APPEARED).otherwise(VANISHED)
    copies = changed.select(*before.columns, kind.alias(change), F.explode(F.sequence(F.lit(1), F.abs("_n"))))
    return copies.drop("col")


def changed_fields(before: str, after: str, names: list[str]) -> Column:
    """Which of the fields ``names`` differ between two struct columns, in that order.

    Null equals null, NaN equals NaN, and a null list differs from an empty one.
    """
    return F.array_compact(F.array(*[F.when(~F.col(f"{before}.{name}").eqNullSafe(F.col(f"{after}.{name}")), F.lit(name)) for name in names]))


def one_edit_pairs(texts: DataFrame, column: str) -> DataFrame:
    """Pairs (a, b) of different texts that one inserted, deleted or replaced character turns into each other.

    ``texts`` holds distinct, non-empty texts in ``column``.  Every text is
    indexed by what is left of it without one character.  Texts that agree
    after a deletion at the same place differ in that character alone; a text
    that equals another after a deletion is shorter by one.  So texts only meet
    if they are a pair, however common or short they are.  The index holds
    hashes, which keeps very long texts small; each pair is checked exactly.
    """
    text = F.col(column)
    named = texts.select(text.alias("text"), F.struct(F.xxhash64(text).alias("x"), F.xxhash64(text, F.lit(1)).alias("y")).alias("id"))

    def without(place: Column) -> Column:
        return F.xxhash64(F.concat(F.substring(F.col("text"), F.lit(1), place), F.substring(F.col("text"), place + 2, F.length("text"))))

    places = F.sequence(F.lit(0), F.length("text") - 1)
    left = named.select("id", F.posexplode(F.transform(places, without)).alias("place", "rest"))
    replaced = left.alias("a").join(left.alias("b"), ["place", "rest"]).where("a.id < b.id").select(F.col("a.id").alias("a"), F.col("b.id").alias("b"))
    whole = named.select(F.col("id").alias("b"), F.xxhash64("text").alias("rest"))
    shorter = left.select(F.col("id").alias("a"), "rest").join(whole, "rest").select("a", "b")
    pairs = replaced.unionByName(shorter).distinct()
    full = pairs.join(named.select(F.col("id").alias("a"), F.col("text").alias("text_a")), "a").join(
        named.select(F.col("id").alias("b"), F.col("text").alias("text_b")), "b"
    )
    return full.where(F.levenshtein("text_a", "text_b", 1) == 1).select(F.least("text_a", "text_b").alias("a"), F.greatest("text_a", "text_b").alias("b"))
