"""Ranked lists: the best movies by weighted rating, the best per year, the most voted.

Global top-k lists use ``orderBy().limit()``, which each partition answers
with its own top k before a single small merge; per-year lists use
``row_number`` with a ``<= k`` filter, which Spark limits per partition before
the shuffle.  Title details are joined after the limit, onto k rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.functions.facts import rated_titles
from marquee.functions.ratings import BEST_RATING_SQL, best_rating_per_title
from marquee.operators.ranking import top_k, top_k_per_group
from marquee.sources import catalogue as cat


def _titles_ratings(spark, root):
    return cat.title_basics(spark, root), cat.title_ratings(spark, root)


def weighted_rating_top_movies(titles: DataFrame, ratings: DataFrame, m: int = 25000, k: int = 250) -> DataFrame:
    """The ``k`` best movies by vote-weighted rating, thinly voted ones pulled toward the mean.

    ``weighted = v / (v + m) * R + m / (v + m) * C`` with C the mean rating of
    all candidate movies; only movies with at least ``m`` votes rank.  C is a
    scalar subquery of the same plan, so both share the joined movies' shuffles.
    """
    movies = rated_titles(titles, ratings, ["primary_title"], where=F.col("title_type") == "movie")
    mean = movies.agg(F.avg(F.col("average_rating").cast("double"))).scalar()
    v = F.col("num_votes").cast("double")
    r = F.col("average_rating").cast("double")
    weighted = v / (v + m) * r + F.lit(float(m)) / (v + m) * mean
    ranked = movies.where(F.col("num_votes") >= m).withColumn("weighted", weighted)
    top = top_k(ranked, [F.desc("weighted"), F.asc("tconst")], k)
    return top.select(F.col("place").cast("int"), "tconst", F.col("primary_title").alias("title"), "weighted",
                      "average_rating", "num_votes")


def weighted_rating_top_movies_job(spark: SparkSession, root: str) -> DataFrame:
    return weighted_rating_top_movies(*_titles_ratings(spark, root))


WEIGHTED_RATING_TOP_MOVIES_SQL = f"""
WITH c AS (SELECT t.tconst, t.primary_title, r.average_rating, r.num_votes
           FROM (SELECT DISTINCT tconst, primary_title FROM title_basics WHERE title_type = 'movie') AS t
           JOIN ({BEST_RATING_SQL}) AS r USING (tconst)),
     m AS (SELECT avg(average_rating::DOUBLE) AS mean FROM c),
     w AS (SELECT c.*, num_votes / (num_votes + 25000.0) * average_rating
                  + 25000.0 / (num_votes + 25000.0) * m.mean AS weighted FROM c, m WHERE num_votes >= 25000),
     o AS (SELECT *, row_number() OVER (ORDER BY weighted DESC, tconst) AS place FROM w)
SELECT CAST(place AS INT) AS place, tconst, primary_title AS title, weighted, average_rating, num_votes
FROM o WHERE place <= 250
"""


def top_movies_per_year(titles: DataFrame, ratings: DataFrame, k: int = 10, min_votes: int = 1000) -> DataFrame:
    """The ``k`` best-rated movies of each start year among those with ``min_votes`` votes."""
    movies = rated_titles(titles, ratings, ["primary_title", "start_year"], where=F.col("title_type") == "movie",
                          required=("start_year",))
    candidates = movies.where(F.col("num_votes") >= min_votes)
    top = top_k_per_group(candidates, ["start_year"],
                          [F.desc("average_rating"), F.desc("num_votes"), F.asc("tconst")], k)
    return top.select("start_year", F.col("place").cast("int"), "tconst", F.col("primary_title").alias("title"),
                      "average_rating", "num_votes")


def top_movies_per_year_job(spark: SparkSession, root: str) -> DataFrame:
    return top_movies_per_year(*_titles_ratings(spark, root))


TOP_MOVIES_PER_YEAR_SQL = f"""
WITH c AS (SELECT t.tconst, t.primary_title, t.start_year, r.average_rating, r.num_votes
           FROM (SELECT DISTINCT tconst, primary_title, start_year FROM title_basics
                 WHERE title_type = 'movie' AND start_year IS NOT NULL) AS t
           JOIN ({BEST_RATING_SQL}) AS r USING (tconst) WHERE r.num_votes >= 1000),
     o AS (SELECT *, row_number() OVER (PARTITION BY start_year ORDER BY average_rating DESC, num_votes DESC, tconst)
             AS place FROM c)
SELECT start_year, CAST(place AS INT) AS place, tconst, primary_title AS title, average_rating, num_votes
FROM o WHERE place <= 10
"""


def top_voted_titles(titles: DataFrame, ratings: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` titles with the most votes, of any type; ids without a title included."""
    best = best_rating_per_title(ratings, drop_nan=False)
    top = top_k(best, [F.desc("num_votes"), F.asc("tconst")], k)
    details = titles.select("tconst", "title_type", "primary_title").dropDuplicates(["tconst"])
    return top.join(details, "tconst", "left").select(
        F.col("place").cast("int"), "tconst", "title_type", "primary_title", "average_rating", "num_votes"
    )


def top_voted_titles_job(spark: SparkSession, root: str) -> DataFrame:
    return top_voted_titles(*_titles_ratings(spark, root))


TOP_VOTED_TITLES_SQL = """
WITH b AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY tconst ORDER BY num_votes DESC,
             CASE WHEN lower(CAST(average_rating AS VARCHAR)) = 'nan' THEN -1 ELSE average_rating END DESC) AS rn
             FROM title_ratings) AS x WHERE rn = 1),
     o AS (SELECT *, row_number() OVER (ORDER BY num_votes DESC, tconst) AS place FROM b)
SELECT CAST(place AS INT) AS place, o.tconst, t.title_type, t.primary_title, average_rating, num_votes
FROM o LEFT JOIN (SELECT DISTINCT tconst, title_type, primary_title FROM title_basics) AS t USING (tconst)
WHERE place <= 100
"""
