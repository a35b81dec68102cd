"""Top-one and top-k per group, and sorting.

Top-one per group is an aggregate (``min`` of an ordering struct), not a
window: its partial aggregate keeps one row per group and partition before the
shuffle, so a group holding a large share of the rows never lands whole in one
task.  Top-k per group uses ``row_number`` over a window, which Spark limits
per partition before the shuffle (``WindowGroupLimit``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def utf16_key(column: str | Column) -> Column:
    """A binary key that orders strings by UTF-16 code units.

    Spark compares strings by code point; UTF-16 order differs only between
    characters U+E000-U+FFFF and those above U+FFFF.  Big-endian UTF-16 bytes
    compared as unsigned bytes give exactly the code-unit order.
    """
    col = F.col(column) if isinstance(column, str) else column
    return F.encode(col, "UTF-16BE")


def top_per_group(
    df: DataFrame, keys: list[str], order: list[Column], value: str, alias: str | None = None
) -> DataFrame:
    """Pick one row per key: the one with the smallest ``order`` tuple.

    ``order`` lists ascending sort expressions (negate a number to rank it
    descending).  Returns ``keys`` plus ``value``.
    """
    fields = [o.alias(f"_o{i}") for i, o in enumerate(order)] + [F.col(value).alias("_v")]
    best = F.min(F.struct(*fields)).alias("_best")
    return df.groupBy(*keys).agg(best).select(*keys, F.col("_best._v").alias(alias or value))


def top_k_per_group(
    df: DataFrame, keys: list[str], order: list[Column], k: int, place: str = "place"
) -> DataFrame:
    """The first ``k`` rows of each group in ``order``, numbered 1..k in ``place``."""
    window = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(place, F.row_number().over(window)).where(F.col(place) <= k)


def top_k(df: DataFrame, order: list[Column], k: int, place: str = "place") -> DataFrame:
    """The first ``k`` rows overall in ``order``, numbered 1..k.

    ``orderBy().limit()`` plans as a ``TakeOrderedAndProject``: each partition
    keeps its own top k and only those rows are merged, never the whole table.
    """
    top = df.orderBy(*order).limit(k)
    window = Window.orderBy(*order)
    return top.withColumn(place, F.row_number().over(window))


def sort_by(df: DataFrame, *order: Column | str) -> DataFrame:
    """A global sort (range-partitioned) on the given keys."""
    return df.orderBy(*order)


def sort_small(df: DataFrame, *order: Column | str) -> DataFrame:
    """A global sort of a result bounded by its grouping, done in one task.

    For aggregated results whose row count is fixed by the group keys (ten
    decade digits times the genres, say) one task sorts faster than range
    partitioning, which first runs a sampling job over the input.  The rows
    are moved by a shuffle (not ``coalesce``), so the aggregate above keeps
    all of its tasks and only its small output meets in the one sorting task.
    """
    return df.repartition(1).sortWithinPartitions(*order)


def sort_by_decade_genre(df: DataFrame) -> DataFrame:
    """Ascending by decade, then genre in UTF-16 code-unit order (a small, bounded result)."""
    return sort_small(df, "decade", utf16_key("genre"))
