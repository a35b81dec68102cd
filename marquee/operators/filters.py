"""Row filters shared by the catalogue queries.

Each filter is a plain ``where`` so Catalyst can push it into the Parquet scan
(``PushedFilters``) and infer null checks for the joins above it.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def filter_complete_rows(df: DataFrame, *columns: str) -> DataFrame:
    """Keep rows whose listed columns are all non-null."""
    if not columns:
        return df
    return df.where(reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in columns]))


def year_in_range(years: tuple[int, int], column: str = "start_year") -> Column:
    low, high = years
    return F.col(column).between(low, high)


def filter_year_range(df: DataFrame, years: tuple[int, int], column: str = "start_year") -> DataFrame:
    """Keep titles that started within an inclusive year range."""
    return df.where(year_in_range(years, column))


def filter_title_type(df: DataFrame, title_type: str = "movie") -> DataFrame:
    """Keep one title type, matched exactly (case and spaces matter)."""
    return df.where(F.col("title_type") == title_type)


def rating_is_number(column: str = "average_rating") -> Column:
    """Spark orders NaN above every number, so a NaN rating must be excluded explicitly."""
    return ~F.isnan(F.col(column))


def filter_rating_votes(
    ratings: DataFrame, min_rating: float, min_votes: int
) -> DataFrame:
    """Keep ratings that reach both minimums; a NaN rating never qualifies."""
    return ratings.where(
        rating_is_number()
        & (F.col("average_rating") >= F.lit(min_rating).cast("float"))
        & (F.col("num_votes") >= min_votes)
    )


def filter_list_length(df: DataFrame, column: str, min_length: int) -> DataFrame:
    """Keep rows whose list has at least ``min_length`` elements (repeats count)."""
    return df.where(F.size(F.col(column)) >= min_length)
