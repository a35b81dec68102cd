"""Pages about single titles: complete cards for a search page, and related titles."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.functions.facts import distinct_titles
from marquee.functions.ratings import BEST_RATING_SQL, best_rating_per_title
from marquee.operators.joins import join_lookup
from marquee.operators.ranking import top_k_per_group
from marquee.plans.people import known_for_pairs
from marquee.sources import catalogue as cat


# -- one card per title ---------------------------------------------------------------

def crew_names(crew: DataFrame, people: DataFrame) -> DataFrame:
    """Per title, the names of its directors and writers in the order of its crew lists.

    A repeated id counts at its first place only; ids that are unknown or have
    no name are left out.  Both lists are looked up in one join, which splits
    the partition of a writer who is on very many titles.
    """
    def entries(role: str) -> Column:
        return F.transform(F.array_distinct(role), lambda person, place: F.struct(F.lit(role).alias("role"), place.alias("place"), person.alias("nconst")))

    lists = F.concat(*[F.coalesce(entries(role), F.array()) for role in ("directors", "writers")])
    credits = crew.select("tconst", F.inline(lists))
    names = people.where(F.col("primary_name").isNotNull()).select("nconst", "primary_name").distinct()
    placed = join_lookup(credits, names, "nconst").groupBy("tconst").agg(
        F.array_sort(F.collect_set(F.struct("role", "place", "primary_name"))).alias("credits")
    )

    def of(role: str) -> Column:
        own = F.filter("credits", lambda credit: credit["role"] == role)
        return F.transform(own, lambda credit: credit["primary_name"]).alias(role)

    return placed.select("tconst", of("directors"), of("writers"))


def title_cards(titles: DataFrame, ratings: DataFrame, crew: DataFrame, people: DataFrame) -> DataFrame:
    """One complete row for each title: details, chosen rating, and the names of its crew.

    The rating is that of most votes, then the highest; titles without one have
    nulls, and titles without crew have empty lists.
    """
    details = distinct_titles(titles, ["title_type", "primary_title", "start_year", "runtime_minutes", "genres"])
    cards = details.join(best_rating_per_title(ratings), "tconst", "left").join(crew_names(crew, people), "tconst", "left")
    nobody = F.array().cast("array<string>")
    return cards.withColumns({role: F.coalesce(role, nobody) for role in ("directors", "writers")})


def title_cards_job(spark: SparkSession, root: str) -> DataFrame:
    return title_cards(cat.title_basics(spark, root), cat.title_ratings(spark, root), cat.title_crew(spark, root), cat.name_basics(spark, root))


def _names_sql(role: str) -> str:
    return f"""SELECT tconst, list(primary_name ORDER BY place) AS {role}
    FROM (SELECT tconst, nconst, min(place) AS place FROM (SELECT tconst, unnest({role}) AS nconst, generate_subscripts({role}, 1) AS place FROM title_crew) AS e
          GROUP BY tconst, nconst) AS f
    JOIN (SELECT DISTINCT nconst, primary_name FROM name_basics WHERE primary_name IS NOT NULL) AS n USING (nconst) GROUP BY tconst"""


TITLE_CARDS_SQL = f"""
SELECT tconst, title_type, primary_title, start_year, runtime_minutes, genres, average_rating, num_votes,
       coalesce(directors, []) AS directors, coalesce(writers, []) AS writers
FROM (SELECT DISTINCT tconst, title_type, primary_title, start_year, runtime_minutes, genres FROM title_basics) AS t
LEFT JOIN ({BEST_RATING_SQL}) AS r USING (tconst)
LEFT JOIN ({_names_sql("directors")}) AS d USING (tconst)
LEFT JOIN ({_names_sql("writers")}) AS w USING (tconst)
"""


# -- related titles ---------------------------------------------------------------------

def related_titles(people: DataFrame, titles: DataFrame, places: int = 10) -> DataFrame:
    """For every title, the ``places`` titles whose known-for people overlap most with its own.

    Similarity is the number of people known for both titles over that of
    people known for either; ties go to the larger overlap, then to the smaller id.

    Pairs of titles come from the people's side.  A known-for list holds at most
    a few titles, so a person adds a few pairs at most, and the people of a
    popular title never meet in one task.  Each list entry carries its title's
    number of people along, so that counted pairs need no further join.
    """
    known = titles.select("tconst").distinct()
    pairs = known_for_pairs(people)
    sizes = pairs.groupBy("tconst").agg(F.count("*").alias("people")).join(known, "tconst", "left_semi")
    lists = join_lookup(pairs, sizes, "tconst").groupBy("nconst").agg(F.array_sort(F.collect_list(F.struct("tconst", "people"))).alias("own"))
    later = F.transform("own", lambda a, i: F.transform(F.slice("own", i + 2, F.size("own")), lambda b: F.struct(a.alias("a"), b.alias("b"))))
    counted = lists.where(F.size("own") > 1).select(F.inline(F.flatten(later))).groupBy("a", "b").agg(F.count("*").alias("shared_people"))
    similarity = F.col("shared_people") / (F.col("a.people") + F.col("b.people") - F.col("shared_people"))
    both = F.array(*[F.struct(F.col(f"{x}.tconst").alias("tconst"), F.col(f"{y}.tconst").alias("related_tconst")) for x, y in ("ab", "ba")])
    related = counted.select(F.inline(both), "shared_people", similarity.alias("similarity"))
    best = top_k_per_group(related, ["tconst"], [F.desc("similarity"), F.desc("shared_people"), F.asc("related_tconst")], places)
    return best.select("tconst", "place", "related_tconst", "shared_people", "similarity")


def related_titles_job(spark: SparkSession, root: str) -> DataFrame:
    return related_titles(cat.name_basics(spark, root), cat.title_basics(spark, root))


RELATED_TITLES_SQL = """
WITH e AS (SELECT DISTINCT nconst, unnest(known_for_titles) AS tconst FROM name_basics),
k AS (SELECT * FROM e WHERE tconst IN (SELECT tconst FROM title_basics)),
n AS (SELECT tconst, count(*) AS people FROM k GROUP BY tconst),
p AS (SELECT a.tconst, b.tconst AS related_tconst, count(*) AS shared_people
      FROM k AS a JOIN k AS b ON a.nconst = b.nconst AND a.tconst <> b.tconst GROUP BY 1, 2),
s AS (SELECT p.*, shared_people / (a.people + b.people - shared_people) AS similarity
      FROM p JOIN n AS a USING (tconst) JOIN n AS b ON b.tconst = related_tconst)
SELECT tconst, CAST(place AS INT) AS place, related_tconst, shared_people, similarity
FROM (SELECT *, row_number() OVER (PARTITION BY tconst ORDER BY similarity DESC, shared_people DESC, related_tconst) AS place FROM s) AS r
WHERE place <= 10
"""
