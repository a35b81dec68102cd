"""Grouped aggregates.

All of them are decomposable (count, sum, min, max, mean as sum over count),
so Spark computes partial aggregates before the shuffle and a hot key costs one
partial row per partition instead of one row per occurrence.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.operators.joins import join_lookup


def grouped_stats(df: DataFrame, key: str | list[str], value: str) -> DataFrame:
    """Mean (as a 32-bit float), minimum and maximum of ``value`` per key."""
    keys = [key] if isinstance(key, str) else key
    return df.groupBy(*keys).agg(
        F.avg(value).cast("float").alias(f"avg_{value}"),
        F.min(value).alias(f"min_{value}"),
        F.max(value).alias(f"max_{value}"),
    )


def count_per_key(df: DataFrame, keys: list[str], alias: str = "count") -> DataFrame:
    """Rows per composite key, as a 32-bit count."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).cast("int").alias(alias))


def count_per_person(df: DataFrame, alias: str = "title_count") -> DataFrame:
    """Rows per (nconst, primary_name): namesakes with different ids stay apart."""
    return count_per_key(df, ["nconst", "primary_name"], alias)


def having_min_count(df: DataFrame, column: str, minimum: int) -> DataFrame:
    """Keep groups whose count reaches ``minimum``."""
    return df.where(F.col(column) >= minimum)


def count_list_matches(
    people: DataFrame,
    keys: DataFrame,
    list_column: str,
    key_column: str,
    group: list[str],
    alias: str,
) -> DataFrame:
    """Per group, how many elements of its list are in a key set; zero included.

    ``keys`` is reduced to distinct values first, so repeated key rows never
    inflate a count, while repeated list elements count each time.
    """
    distinct_keys = keys.select(F.col(key_column).alias("_element")).distinct().withColumn("_found", F.lit(True))
    exploded = people.select(*group, F.explode_outer(F.col(list_column)).alias("_element"))
    matched = join_lookup(exploded, distinct_keys, "_element", "left")
    return matched.groupBy(*group).agg(F.count("_found").cast("int").alias(alias))
