"""Title facts: one row per distinct title, optionally rated and per genre.

Many questions start from the same facts: each distinct title (repeated rows
are identical copies and count once), its chosen rating row (most votes, then
highest rating, NaN dropped) and one row per distinct element of its genre
list.  Filters are applied before deduplication so they reach the scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.functions.ratings import best_rating_per_title
from marquee.operators.filters import filter_complete_rows


def distinct_titles(titles: DataFrame, columns: list[str], where: Column | None = None,
                    required: tuple[str, ...] = ()) -> DataFrame:
    """Distinct title rows restricted to ``columns`` (``tconst`` always included).

    Rows are hash-partitioned by ``tconst`` before deduplication: that one
    shuffle serves the deduplication (copies share their id) and any later
    join or aggregate on ``tconst``, which then needs no shuffle of its own.
    Ids are near-unique, so this partitioning cannot be skewed.
    """
    rows = titles if where is None else titles.where(where)
    rows = filter_complete_rows(rows, *required)
    cols = ["tconst"] + [c for c in columns if c != "tconst"]
    return rows.select(*cols).repartition("tconst").distinct()


def rated_titles(titles: DataFrame, ratings: DataFrame, columns: list[str], where: Column | None = None,
                 required: tuple[str, ...] = ()) -> DataFrame:
    """Distinct titles joined to their chosen rating row (average_rating, num_votes)."""
    return distinct_titles(titles, columns, where, required).join(best_rating_per_title(ratings), "tconst")


def per_genre(df: DataFrame, nonempty: bool = False) -> DataFrame:
    """One row per distinct element of ``genres`` (replacing the list by ``genre``)."""
    genres = F.array_distinct("genres")
    if nonempty:
        genres = F.filter(genres, lambda g: g != F.lit(""))
    keep = [c for c in df.columns if c != "genres"]
    return df.select(*keep, F.explode(genres).alias("genre"))
