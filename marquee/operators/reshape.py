"""Row expansion and derived labels: list explosion, decades, distinct elements."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def project_columns(df: DataFrame, *columns: str, **renamed: str) -> DataFrame:
    """Pick (and rename) columns, keeping duplicate rows: ``project_columns(df, "tconst", title="primary_title")``."""
    return df.select(*columns, *[F.col(source).alias(name) for name, source in renamed.items()])


def explode_list(df: DataFrame, column: str, alias: str, *keep: str) -> DataFrame:
    """One row per list element, repeats included; null and empty lists give none."""
    return df.select(*keep, F.explode(F.col(column)).alias(alias))


def explode_genres(df: DataFrame, *keep: str) -> DataFrame:
    return explode_list(df, "genres", "genre", *keep)


def distinct_elements(column: str | Column) -> Column:
    """The distinct elements of a list, first occurrences in order."""
    return F.array_distinct(F.col(column) if isinstance(column, str) else column)


def distinct_nonempty_elements(column: str | Column) -> Column:
    """The distinct elements of a list that are not the empty string."""
    col = F.col(column) if isinstance(column, str) else column
    return F.array_distinct(F.filter(col, lambda x: x != F.lit("")))


def decade_in_century(year: str = "start_year") -> Column:
    """The decade digit within a century: 0 for 1900-1909 up to 9 for 1990-1999."""
    return F.expr(f"({year} div 10) % 10").cast("int")


def decade_start(year: str = "start_year") -> Column:
    """The first year of the decade, e.g. 1990 for 1997."""
    return (F.expr(f"{year} div 10") * 10).cast("int")


def bucket_by_decade(df: DataFrame, year: str = "start_year", alias: str = "decade") -> DataFrame:
    """Label each row with its decade within the century."""
    return df.withColumn(alias, decade_in_century(year))
