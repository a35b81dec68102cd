"""Approximate aggregates: distinct people per genre, heavy-hitter titles.

Both run in one pass with mergeable sketches that Spark aggregates partially
on each executor, so their shuffles carry sketches rather than rows.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.sources import catalogue as cat


def approx_distinct_people_per_genre(titles: DataFrame, people: DataFrame, lg_k: int = 14) -> DataFrame:
    """Approximate number of distinct people known for at least one title of each genre.

    One HLL sketch of people is built per title (partially, so the hot series
    costs one small sketch per partition), joined to the title's genres - one
    row per title, no skew - and the sketches are unioned per genre.  With
    ``lg_k`` 14 the relative standard error is below one percent.
    """
    links = people.select("nconst", F.explode("known_for_titles").alias("tconst"))
    per_title = links.groupBy("tconst").agg(F.hll_sketch_agg("nconst", lg_k).alias("sketch"))
    genres = titles.select("tconst", "genres").dropDuplicates(["tconst"]).select(
        "tconst", F.explode(F.array_distinct("genres")).alias("genre")
    )
    joined = per_title.join(genres, "tconst")
    return joined.groupBy("genre").agg(
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).cast("double").alias("approx_people"),
        F.count(F.lit(1)).alias("titles"),
    )


def approx_distinct_people_per_genre_job(spark: SparkSession, root: str) -> DataFrame:
    return approx_distinct_people_per_genre(cat.title_basics(spark, root), cat.name_basics(spark, root))


# The exact counts the estimate approximates.
DISTINCT_PEOPLE_PER_GENRE_SQL = """
WITH e AS (SELECT DISTINCT nconst, unnest(known_for_titles) AS tconst FROM name_basics),
     g AS (SELECT DISTINCT tconst, unnest(list_distinct(genres)) AS genre
           FROM (SELECT DISTINCT tconst, genres FROM title_basics) AS t)
SELECT genre, count(DISTINCT nconst) AS people, count(DISTINCT tconst) AS titles
FROM e JOIN g USING (tconst) GROUP BY genre
"""


def approx_top_known_for_titles(people: DataFrame, support: float = 0.01) -> DataFrame:
    """Title ids named in at least about ``support`` of all known-for elements.

    ``approx_top_k`` keeps a frequent-items sketch per partition and merges
    them; with a hundred counters for each id that can reach the support, the
    count error stays far below it.  Ids are reported when their estimate
    reaches three quarters of the support, halfway between the share that
    must be reported and the half share that must not.
    """
    # No more ids than this can hold three quarters of the support each.
    candidates = math.ceil(4 / (3 * support)) + 1
    tracked = 100 * candidates
    elements = people.select(F.explode("known_for_titles").alias("tconst"))
    summary = elements.agg(
        F.count(F.lit(1)).alias("n"),
        F.expr(f"approx_top_k(tconst, {candidates}, {tracked})").alias("top"),
    )
    hits = summary.select("n", F.explode("top").alias("hit"))
    return hits.where(F.col("hit.count") >= F.col("n") * (0.75 * support)).select(
        F.col("hit.item").alias("tconst"), F.col("hit.count").cast("bigint").alias("approx_count")
    )


def approx_top_known_for_titles_job(spark: SparkSession, root: str) -> DataFrame:
    return approx_top_known_for_titles(cat.name_basics(spark, root))


KNOWN_FOR_ELEMENT_COUNTS_SQL = """
SELECT tconst, count(*) AS f, (SELECT count(*) FROM (SELECT unnest(known_for_titles) FROM name_basics)) AS n
FROM (SELECT unnest(known_for_titles) AS tconst FROM name_basics) AS e GROUP BY tconst
"""
