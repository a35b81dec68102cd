"""People with similar known-for sets: an exact Jaccard join and a MinHash search.

Exact join.  Above a threshold of one third, matching sets of two or more
ids share at least two.  Every set emits pairs of its first ids, enough of
them to hold the two smallest that it can share with a match, and sets that
emit the same pair are compared.  People who merely share one popular title
never meet.

MinHash search.  For each of several hash orders a set's first two ids are a
key; people who agree on one become candidates, which are then verified
exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.sources import catalogue as cat


def known_for_sets(people: DataFrame, min_size: int = 2) -> DataFrame:
    """Per distinct person: the sorted set of distinct non-empty known-for ids, and its size."""
    sets = people.select(
        "nconst",
        F.array_sort(F.array_distinct(F.filter("known_for_titles", lambda x: x != F.lit("")))).alias("s"),
    ).distinct()
    return sets.where(F.size("s") >= min_size).withColumn("n", F.size("s"))


def _pair_keys(threshold: float) -> Column:
    """All pairs among the first ids of each sorted set, enough to hold the two smallest shared ids.

    A set of n ids shares at least threshold * n of them with any match, so
    its two smallest shared ids are among the first n - ceil(threshold * n) + 2.
    """
    first = F.slice("s", 1, (F.col("n") - F.ceil(F.col("n") * threshold) + 2).cast("int"))
    return F.flatten(
        F.transform(first, lambda x, i: F.transform(F.slice(first, i + 2, F.size(first)), lambda y: F.struct(x.alias("x"), y.alias("y"))))
    )


def exact_similar_pairs(sets: DataFrame, threshold: float = 0.5) -> DataFrame:
    """All pairs with Jaccard >= threshold among (nconst, s, n) sets of at least two ids.

    Above a threshold of one third such sets share at least two ids, and the
    pair of the smallest two is the join key.
    """
    if threshold <= 1 / 3:
        raise ValueError("the threshold must be above one third")
    keyed = sets.select("nconst", "s", F.explode(_pair_keys(threshold)).alias("k"))
    right = keyed.select(F.col("nconst").alias("person_b"), F.col("s").alias("sb"), "k")
    pairs = keyed.select(F.col("nconst").alias("person_a"), F.col("s").alias("sa"), "k").join(right, "k")
    shared = F.size(F.array_intersect("sa", "sb"))
    out = pairs.where("person_a < person_b").select(
        "person_a", "person_b", shared.cast("int").alias("shared"), (shared / F.size(F.array_union("sa", "sb"))).alias("jaccard")
    )
    return out.where(F.col("jaccard") >= threshold).dropDuplicates(["person_a", "person_b"])


def similar_people_by_known_for(people: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Pairs of people whose known-for sets have Jaccard similarity >= ``threshold``."""
    return exact_similar_pairs(known_for_sets(people), threshold)


def similar_people_by_known_for_job(spark: SparkSession, root: str) -> DataFrame:
    return similar_people_by_known_for(cat.name_basics(spark, root))


SIMILAR_PEOPLE_BY_KNOWN_FOR_SQL = """
WITH s AS (SELECT DISTINCT nconst, list_distinct(list_filter(known_for_titles, lambda x: x <> '')) AS s
           FROM name_basics WHERE known_for_titles IS NOT NULL),
     s2 AS (SELECT * FROM s WHERE len(s) >= 2),
     e AS (SELECT nconst, unnest(s) AS t, len(s) AS n FROM s2),
     p AS (SELECT a.nconst AS person_a, b.nconst AS person_b, count(*) AS shared, any_value(a.n) AS na,
                  any_value(b.n) AS nb
           FROM e AS a JOIN e AS b ON a.t = b.t AND a.nconst < b.nconst GROUP BY 1, 2)
SELECT person_a, person_b, CAST(shared AS INT) AS shared, shared / (na + nb - shared) AS jaccard
FROM p WHERE shared / (na + nb - shared) >= 0.5
"""


# -- MinHash search ---------------------------------------------------------------

def _signature(ids: str, hashes: int) -> Column:
    """For each of ``hashes`` seeded hash functions, the least value over a set."""
    def seeded(seed: int):
        return lambda x: F.xxhash64(x, F.lit(seed))

    return F.array(*[F.array_min(F.transform(ids, seeded(seed))) for seed in range(hashes)])


def similar_people_minhash(people: DataFrame, threshold: float = 0.5, bands: int = 14, hashes: int = 48) -> DataFrame:
    """Similar known-for sets found by MinHash banding, verified exactly.

    A band's key is the two ids that come first in that band's hash order, so
    people who share one popular title only never meet.  Two sets of similarity
    one half agree on a key with a chance of at least one sixth, and on one of
    14 with more than 0.9.  Returns person_a < person_b, the signature estimate
    of their similarity and the exact Jaccard similarity; only pairs whose exact
    similarity reaches ``threshold`` are kept, and only they get signatures.
    """
    sets = known_for_sets(people)

    def first_two(band: int) -> Column:
        return F.xxhash64(F.slice(F.array_sort(F.transform("s", lambda x: F.xxhash64(x, F.lit(band)))), 1, 2))

    # Band rows carry only ids; sets are joined back to the (far fewer) candidate pairs.
    banded = sets.select("nconst", F.posexplode(F.array(*[first_two(band) for band in range(bands)])).alias("band", "bucket"))
    left, right = (banded.select(F.col("nconst").alias(name), "band", "bucket") for name in ("person_a", "person_b"))
    pairs = left.join(right, ["band", "bucket"]).where("person_a < person_b").select("person_a", "person_b").distinct()
    joined = pairs.join(sets.select(F.col("nconst").alias("person_a"), F.col("s").alias("sa")), "person_a").join(
        sets.select(F.col("nconst").alias("person_b"), F.col("s").alias("sb")), "person_b"
    )
    jaccard = F.size(F.array_intersect("sa", "sb")) / F.size(F.array_union("sa", "sb"))
    similar = joined.withColumn("jaccard", jaccard).where(F.col("jaccard") >= threshold)
    equal = F.aggregate(F.zip_with(_signature("sa", hashes), _signature("sb", hashes), lambda a, b: a == b), F.lit(0), lambda n, same: n + same.cast("int"))
    return similar.select("person_a", "person_b", (equal / F.lit(hashes)).alias("estimated_jaccard"), "jaccard")


def similar_people_minhash_job(spark: SparkSession, root: str) -> DataFrame:
    return similar_people_minhash(cat.name_basics(spark, root))
