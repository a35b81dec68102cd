"""Choosing one rating row per title.

The rating table can hold several rows for one title.  Many questions use the
row with the most votes, then the highest rating, with NaN ratings dropped.
The choice is a grouped ``max`` of a (votes, rating) struct, which Spark
aggregates partially before the shuffle; the result is hash-partitioned by
``tconst``, so a following join on ``tconst`` reuses that partitioning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.operators.filters import rating_is_number


def best_rating_per_title(ratings: DataFrame, drop_nan: bool = True) -> DataFrame:
    """One row per tconst: its rating row of most votes, then highest rating.

    With ``drop_nan`` NaN ratings are removed first; otherwise a NaN rating
    ranks below every number among rows with equal votes.
    """
    source = ratings.where(rating_is_number()) if drop_nan else ratings
    rating_order = F.when(F.isnan("average_rating"), F.lit(float("-inf")).cast("float")).otherwise(
        F.col("average_rating")
    )
    best = F.max(
        F.struct(
            F.col("num_votes").alias("v"),
            rating_order.alias("o"),
            F.col("average_rating").alias("r"),
        )
    ).alias("_best")
    return source.groupBy("tconst").agg(best).select(
        "tconst",
        F.col("_best.r").alias("average_rating"),
        F.col("_best.v").alias("num_votes"),
    )


# The chosen rating row per title, stated in SQL: most votes, then highest
# rating, NaN dropped (NaN is tested through its text so that Parquet column
# statistics cannot fold the test away).
BEST_RATING_SQL = """
SELECT tconst, average_rating, num_votes FROM (
  SELECT *, row_number() OVER (PARTITION BY tconst ORDER BY num_votes DESC, average_rating DESC) AS rn
  FROM title_ratings WHERE NOT lower(CAST(average_rating AS VARCHAR)) = 'nan') AS r WHERE rn = 1
"""
