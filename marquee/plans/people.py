"""People and names: namesakes, loose name matches, professions, careers, known-for lists.

Known-for lists name one very popular series in about a tenth of all lists.
Counting jobs first reduce to distinct (person, title) pairs and count with
partial aggregation; joins against the title table go through ``join_lookup``,
which lets adaptive execution split the partition of that hot id.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.functions.facts import distinct_titles
from marquee.functions.ratings import best_rating_per_title
from marquee.functions.text import fold_text, normalize_text, words
from marquee.operators.compare import one_edit_pairs
from marquee.operators.joins import frequent_values, join_lookup, join_spread_lookup
from marquee.operators.ranking import top_k, top_k_per_group
from marquee.session import cut_lineage
from marquee.sources import catalogue as cat


def _people(spark, root):
    return cat.name_basics(spark, root)


def _titles_people(spark, root):
    return cat.title_basics(spark, root), cat.name_basics(spark, root)


def known_for_pairs(people: DataFrame) -> DataFrame:
    """Distinct (nconst, tconst) pairs from the known-for lists.

    A person's rows meet before their lists are expanded: pairs hardly ever
    repeat, so a table of all pairs in each task would only cost memory.
    """
    lists = people.where(F.size("known_for_titles") > 0).select("nconst", "known_for_titles").repartition("nconst")
    merged = lists.groupBy("nconst").agg(F.array_distinct(F.flatten(F.collect_set("known_for_titles"))).alias("titles"))
    return merged.select("nconst", F.explode("titles").alias("tconst"))


# -- names ------------------------------------------------------------------------

def namesake_groups(people: DataFrame) -> DataFrame:
    """Exact names carried by two or more distinct people."""
    persons = people.where(F.col("primary_name").isNotNull()).select(
        "nconst", "primary_name", F.col("known_for_titles").isNotNull().alias("listed")
    ).distinct()
    groups = persons.groupBy("primary_name").agg(
        F.count(F.lit(1)).alias("people"), F.count(F.when(F.col("listed"), 1)).alias("with_known_titles")
    )
    return groups.where(F.col("people") >= 2).select(F.col("primary_name").alias("name"), "people",
                                                     "with_known_titles")


def namesake_groups_job(spark: SparkSession, root: str) -> DataFrame:
    return namesake_groups(_people(spark, root))


NAMESAKE_GROUPS_SQL = """
SELECT primary_name AS name, count(DISTINCT nconst) AS people,
       count(DISTINCT nconst) FILTER (WHERE known_for_titles IS NOT NULL) AS with_known_titles
FROM name_basics WHERE primary_name IS NOT NULL
GROUP BY primary_name HAVING count(DISTINCT nconst) >= 2
"""


def normalized_name_duplicates(people: DataFrame) -> DataFrame:
    """Normal forms carried by two or more distinct exact spellings.

    People are counted per exact spelling first, so the normal form is
    computed once per distinct spelling rather than once per person.
    """
    per_spelling = people.where(F.col("primary_name").isNotNull()).select("nconst", "primary_name").distinct() \
        .groupBy("primary_name").agg(F.count(F.lit(1)).alias("people"))
    normal = per_spelling.withColumn("normal_name", normalize_text("primary_name"))
    groups = normal.groupBy("normal_name").agg(
        F.count(F.lit(1)).alias("spellings"), F.sum("people").alias("people")
    )
    return groups.where(F.col("spellings") >= 2)


def normalized_name_duplicates_job(spark: SparkSession, root: str) -> DataFrame:
    return normalized_name_duplicates(_people(spark, root))


def misspelt_names(people: DataFrame) -> DataFrame:
    """Pairs of names, in normal form, that differ by a single character, with the people who have each.

    Very short and very common names take part like all others.  Whether a pair
    is a mistake or two right names is left to the reader.
    """
    normal = people.where(F.col("primary_name").isNotNull()).select("nconst", normalize_text("primary_name").alias("name"))
    names = cut_lineage(normal.where("name != ''").distinct().groupBy("name").agg(F.count("*").alias("people")))
    pairs = one_edit_pairs(names, "name").select(F.col("a").alias("name_a"), F.col("b").alias("name_b"))
    for side in ("a", "b"):
        pairs = pairs.join(names.select(F.col("name").alias(f"name_{side}"), F.col("people").alias(f"people_{side}")), f"name_{side}")
    return pairs.select("name_a", "name_b", "people_a", "people_b")


def misspelt_names_job(spark: SparkSession, root: str) -> DataFrame:
    return misspelt_names(_people(spark, root))


def duplicate_title_candidates(titles: DataFrame) -> DataFrame:
    """Distinct titles sharing a normalized title, exact type and start year."""
    rows = distinct_titles(titles, ["primary_title", "title_type", "start_year"],
                           required=("primary_title", "title_type", "start_year"))
    groups = rows.withColumn("normal_title", normalize_text("primary_title")).groupBy("normal_title", "title_type", "start_year").agg(
        F.count(F.lit(1)).alias("titles"), F.array_sort(F.collect_list("tconst")).alias("tconsts")
    )
    return groups.where(F.col("titles") >= 2)


def duplicate_title_candidates_job(spark: SparkSession, root: str) -> DataFrame:
    return duplicate_title_candidates(cat.title_basics(spark, root))


DEFAULT_PHRASE = "night"


def find_titles_by_name(titles: DataFrame, ratings: DataFrame, phrase: str = DEFAULT_PHRASE) -> DataFrame:
    """Titles whose primary or original title equals ``phrase`` up to case, spacing and Unicode form."""
    from marquee.functions.text import normal_form

    target = normal_form(phrase)
    rows = distinct_titles(titles, ["title_type", "primary_title", "original_title", "start_year"])
    hits = rows.where(
        (normalize_text("primary_title") == F.lit(target)) | (normalize_text("original_title") == F.lit(target))
    ).select("tconst", "title_type", "primary_title", "start_year").dropDuplicates(["tconst"])
    return hits.join(best_rating_per_title(ratings, drop_nan=False), "tconst", "left")


def find_titles_by_name_job(spark: SparkSession, root: str) -> DataFrame:
    return find_titles_by_name(cat.title_basics(spark, root), cat.title_ratings(spark, root))


def title_word_counts(titles: DataFrame) -> DataFrame:
    """Word occurrences in primary titles (NFKC, case-folded) and the titles containing each word."""
    rows = distinct_titles(titles, ["primary_title"], required=("primary_title",))
    tokens = rows.select("tconst", F.explode(words(fold_text("primary_title"))).alias("word"))
    per_title = tokens.groupBy("word", "tconst").agg(F.count(F.lit(1)).alias("n"))
    return per_title.groupBy("word").agg(F.sum("n").alias("occurrences"), F.count(F.lit(1)).alias("titles"))


def title_word_counts_job(spark: SparkSession, root: str) -> DataFrame:
    return title_word_counts(cat.title_basics(spark, root))


# -- professions and lifespans -------------------------------------------------------

def age_at_known_for_titles(titles: DataFrame, people: DataFrame, max_age: int = 110) -> DataFrame:
    """Age at the start of each known-for title, summarized per profession."""
    persons = people.where(F.col("birth_year").isNotNull() & F.col("primary_profession").isNotNull()).select(
        "nconst", "birth_year", "primary_profession", "known_for_titles"
    ).distinct()
    pairs = persons.select(
        "nconst", "birth_year", "primary_profession", F.explode(F.array_distinct("known_for_titles")).alias("tconst")
    )
    years = distinct_titles(titles, ["start_year"], required=("start_year",))
    aged = join_lookup(pairs, years, "tconst").withColumn("age", F.col("start_year") - F.col("birth_year"))
    aged = aged.where(F.col("age").between(0, max_age))
    per_prof = aged.select("nconst", "age", F.explode(F.array_distinct("primary_profession")).alias("profession"))
    per_person = per_prof.groupBy("profession", "nconst").agg(
        F.count(F.lit(1)).alias("pairs"), F.sum("age").alias("ages"),
        F.min("age").alias("min_age"), F.max("age").alias("max_age"),
    )
    return per_person.groupBy("profession").agg(
        F.sum("pairs").alias("pairs"),
        F.count(F.lit(1)).alias("people"),
        (F.sum("ages") / F.sum("pairs")).alias("mean_age"),
        F.min("min_age").cast("int").alias("min_age"),
        F.max("max_age").cast("int").alias("max_age"),
    )


def age_at_known_for_titles_job(spark: SparkSession, root: str) -> DataFrame:
    return age_at_known_for_titles(*_titles_people(spark, root))


AGE_AT_KNOWN_FOR_TITLES_SQL = """
WITH p AS (SELECT DISTINCT nconst, birth_year, primary_profession, known_for_titles FROM name_basics
           WHERE birth_year IS NOT NULL AND primary_profession IS NOT NULL),
     pairs AS (SELECT DISTINCT p.nconst, k.tconst, t.start_year - p.birth_year AS age, p.primary_profession
               FROM p, unnest(p.known_for_titles) AS k(tconst)
               JOIN (SELECT DISTINCT tconst, start_year FROM title_basics WHERE start_year IS NOT NULL) AS t
                 ON t.tconst = k.tconst),
     f AS (SELECT DISTINCT nconst, tconst, age, unnest(list_distinct(primary_profession)) AS profession
           FROM pairs WHERE age BETWEEN 0 AND 110)
SELECT profession, count(*) AS pairs, count(DISTINCT nconst) AS people, avg(age) AS mean_age,
       CAST(min(age) AS INT) AS min_age, CAST(max(age) AS INT) AS max_age
FROM f GROUP BY profession
"""


def lifespan_by_profession(people: DataFrame) -> DataFrame:
    """Mean, minimum and maximum lifespan of deceased people per profession."""
    dead = people.where(
        F.col("birth_year").isNotNull() & F.col("death_year").isNotNull()
        & (F.col("death_year") >= F.col("birth_year"))
    ).select("nconst", (F.col("death_year") - F.col("birth_year")).alias("lifespan"), "primary_profession").distinct()
    per_prof = dead.select("nconst", "lifespan", F.explode(F.array_distinct("primary_profession")).alias("profession"))
    return per_prof.groupBy("profession").agg(
        F.count(F.lit(1)).alias("people"),
        F.avg("lifespan").alias("mean_lifespan"),
        F.min("lifespan").cast("int").alias("min_lifespan"),
        F.max("lifespan").cast("int").alias("max_lifespan"),
    )


def lifespan_by_profession_job(spark: SparkSession, root: str) -> DataFrame:
    return lifespan_by_profession(_people(spark, root))


LIFESPAN_BY_PROFESSION_SQL = """
WITH d AS (SELECT DISTINCT nconst, death_year - birth_year AS lifespan, unnest(list_distinct(primary_profession))
             AS profession FROM (SELECT DISTINCT * FROM name_basics WHERE birth_year IS NOT NULL
             AND death_year IS NOT NULL AND death_year >= birth_year) AS p)
SELECT profession, count(*) AS people, avg(lifespan) AS mean_lifespan, CAST(min(lifespan) AS INT) AS min_lifespan,
       CAST(max(lifespan) AS INT) AS max_lifespan
FROM d GROUP BY profession
"""


def profession_counts(people: DataFrame) -> DataFrame:
    """People per profession, and how many list it first."""
    persons = people.where(F.col("primary_profession").isNotNull()).select("nconst", "primary_profession").distinct()
    listed = persons.select(
        "nconst", F.posexplode("primary_profession").alias("pos", "profession")
    ).groupBy("profession", "nconst").agg(F.min("pos").alias("first_pos"))
    return listed.groupBy("profession").agg(
        F.count(F.lit(1)).alias("people"), F.count(F.when(F.col("first_pos") == 0, 1)).alias("listed_first")
    )


def profession_counts_job(spark: SparkSession, root: str) -> DataFrame:
    return profession_counts(_people(spark, root))


PROFESSION_COUNTS_SQL = """
WITH p AS (SELECT DISTINCT nconst, primary_profession FROM name_basics WHERE primary_profession IS NOT NULL),
     e AS (SELECT DISTINCT nconst, unnest(primary_profession) AS profession, primary_profession[1] AS first FROM p)
SELECT profession, count(*) AS people, count(*) FILTER (WHERE profession = first) AS listed_first
FROM e GROUP BY profession
"""


# -- known-for lists -------------------------------------------------------------------

def known_for_title_details(titles: DataFrame, people: DataFrame) -> DataFrame:
    """Each person with each position of their known-for list and that title's details."""
    persons = people.where(F.col("known_for_titles").isNotNull()).select(
        "nconst", "primary_name", "known_for_titles"
    ).distinct()
    entries = persons.select("nconst", "primary_name", F.posexplode("known_for_titles").alias("pos", "tconst"))
    details = titles.select("tconst", "title_type", "start_year", "primary_title").dropDuplicates(["tconst"])
    return join_lookup(entries, details, "tconst", "left").select(
        "nconst", "primary_name", (F.col("pos") + 1).cast("int").alias("list_pos"), "tconst",
        "title_type", "start_year", "primary_title",
    )


def known_for_title_details_job(spark: SparkSession, root: str) -> DataFrame:
    return known_for_title_details(*_titles_people(spark, root))


KNOWN_FOR_TITLE_DETAILS_SQL = """
WITH p AS (SELECT DISTINCT nconst, primary_name, known_for_titles FROM name_basics WHERE known_for_titles IS NOT NULL),
     e AS (SELECT nconst, primary_name, CAST(generate_subscripts(known_for_titles, 1) AS INT) AS list_pos,
                  unnest(known_for_titles) AS tconst FROM p),
     t AS (SELECT DISTINCT tconst, title_type, start_year, primary_title FROM title_basics)
SELECT e.nconst, e.primary_name, e.list_pos, e.tconst, t.title_type, t.start_year, t.primary_title
FROM e LEFT JOIN t USING (tconst)
"""


def person_career_span(titles: DataFrame, people: DataFrame) -> DataFrame:
    """First and last start year among the existing titles a person is known for."""
    pairs = known_for_pairs(people)
    years = distinct_titles(titles, ["start_year"], required=("start_year",))
    spans = join_lookup(pairs, years, "tconst").groupBy("nconst").agg(
        F.count(F.lit(1)).alias("titles"), F.min("start_year").alias("first_year"),
        F.max("start_year").alias("last_year"),
    )
    return spans.withColumn("span_years", F.col("last_year") - F.col("first_year"))


def person_career_span_job(spark: SparkSession, root: str) -> DataFrame:
    return person_career_span(*_titles_people(spark, root))


PERSON_CAREER_SPAN_SQL = """
WITH pairs AS (SELECT DISTINCT nconst, unnest(known_for_titles) AS tconst FROM name_basics),
     t AS (SELECT DISTINCT tconst, start_year FROM title_basics WHERE start_year IS NOT NULL)
SELECT nconst, count(*) AS titles, min(start_year) AS first_year, max(start_year) AS last_year,
       max(start_year) - min(start_year) AS span_years
FROM pairs JOIN t USING (tconst) GROUP BY nconst
"""


def genre_top_people(titles: DataFrame, people: DataFrame, k: int = 10, people_per_task: int = 100_000) -> DataFrame:
    """Per genre, the ``k`` people known for the most titles of that genre.

    Hardly any genre repeats for a person among the titles of one task, so
    counting right after the join would hold almost all rows in memory.  All of
    a person's titles meet first, in tasks of about ``people_per_task`` people
    however large the table is.
    """
    genres = titles.select("tconst", "genres").dropDuplicates(["tconst"]).where(F.size("genres") > 0)
    tasks = max(1, math.ceil(people.count() / people_per_task))
    frequent = frequent_values(people.select(F.explode("known_for_titles").alias("tconst")), "tconst")
    matched = join_spread_lookup(known_for_pairs(people), genres, "tconst", frequent, by="nconst") \
        .select("nconst", "genres").repartition(tasks, "nconst")
    counts = matched.select("nconst", F.explode(F.array_distinct("genres")).alias("genre")) \
        .groupBy("genre", "nconst").agg(F.count(F.lit(1)).alias("titles"))
    top = top_k_per_group(counts, ["genre"], [F.desc("titles"), F.asc("nconst")], k)
    # Everybody in the result has a row, so only the people found are reduced to one name each.
    names = people.select(F.col("nconst").alias("_person"), F.when(F.col("nconst").isNotNull(), F.col("primary_name")).alias("name"))
    return top.join(names, F.col("nconst").eqNullSafe(F.col("_person"))).dropDuplicates(["genre", "place"]).select(
        "genre", F.col("place").cast("int"), "nconst", "name", "titles"
    )


def genre_top_people_job(spark: SparkSession, root: str) -> DataFrame:
    return genre_top_people(*_titles_people(spark, root))


GENRE_TOP_PEOPLE_SQL = """
WITH pairs AS (SELECT DISTINCT nconst, unnest(known_for_titles) AS tconst FROM name_basics),
     tg AS (SELECT DISTINCT tconst, unnest(list_distinct(genres)) AS genre
            FROM (SELECT DISTINCT tconst, genres FROM title_basics) AS t),
     c AS (SELECT genre, nconst, count(*) AS titles FROM pairs JOIN tg USING (tconst) GROUP BY genre, nconst),
     r AS (SELECT *, row_number() OVER (PARTITION BY genre ORDER BY titles DESC, nconst) AS place FROM c)
SELECT r.genre, CAST(r.place AS INT) AS place, r.nconst, n.primary_name AS name, r.titles
FROM r LEFT JOIN (SELECT DISTINCT nconst, primary_name FROM name_basics) AS n USING (nconst)
WHERE r.place <= 10
"""


def most_known_for_titles(titles: DataFrame, people: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` title ids in the most people's known-for lists (unknown ids included)."""
    counts = known_for_pairs(people).groupBy("tconst").agg(F.count(F.lit(1)).alias("people"))
    top = top_k(counts, [F.desc("people"), F.asc("tconst")], k)
    # Only the titles found are reduced to one row each, not the whole table.
    names = titles.select("tconst", "primary_title").join(top.select("tconst"), "tconst", "left_semi").dropDuplicates(["tconst"])
    return top.join(names, "tconst", "left").select(
        F.col("place").cast("int"), "tconst", "primary_title", "people"
    )


def most_known_for_titles_job(spark: SparkSession, root: str) -> DataFrame:
    return most_known_for_titles(*_titles_people(spark, root))


MOST_KNOWN_FOR_TITLES_SQL = """
WITH c AS (SELECT tconst, count(DISTINCT nconst) AS people
           FROM (SELECT nconst, unnest(known_for_titles) AS tconst FROM name_basics) AS e GROUP BY tconst),
     r AS (SELECT *, row_number() OVER (ORDER BY people DESC, tconst) AS place FROM c)
SELECT CAST(place AS INT) AS place, r.tconst, t.primary_title, people
FROM r LEFT JOIN (SELECT DISTINCT tconst, primary_title FROM title_basics) AS t USING (tconst)
WHERE place <= 100
"""


def people_per_title_counts(titles: DataFrame, crew: DataFrame, people: DataFrame) -> DataFrame:
    """Per title: distinct directors, writers and people known for it."""
    def nonempty(column):
        return F.filter(F.coalesce(column, F.array()), lambda x: x != F.lit(""))

    crew_ids = crew.select(
        "tconst",
        F.explode(F.array(
            F.struct(F.lit("d").alias("role"), nonempty("directors").alias("ids")),
            F.struct(F.lit("w").alias("role"), nonempty("writers").alias("ids")),
        )).alias("r"),
    ).select("tconst", "r.role", F.explode("r.ids").alias("id")).distinct()
    crew_counts = crew_ids.groupBy("tconst").agg(
        F.count(F.when(F.col("role") == "d", 1)).alias("directors"),
        F.count(F.when(F.col("role") == "w", 1)).alias("writers"),
    )
    known = known_for_pairs(people).groupBy("tconst").agg(F.count(F.lit(1)).alias("known_for_people"))
    base = titles.select("tconst").distinct()
    out = base.join(crew_counts, "tconst", "left").join(known, "tconst", "left")
    return out.select(
        "tconst",
        F.coalesce("directors", F.lit(0)).cast("bigint").alias("directors"),
        F.coalesce("writers", F.lit(0)).cast("bigint").alias("writers"),
        F.coalesce("known_for_people", F.lit(0)).cast("bigint").alias("known_for_people"),
    )


def people_per_title_counts_job(spark: SparkSession, root: str) -> DataFrame:
    return people_per_title_counts(cat.title_basics(spark, root), cat.title_crew(spark, root),
                                   cat.name_basics(spark, root))


PEOPLE_PER_TITLE_COUNTS_SQL = """
WITH d AS (SELECT tconst, count(DISTINCT x) AS n FROM (SELECT tconst, unnest(directors) AS x FROM title_crew) AS a
           WHERE x <> '' GROUP BY tconst),
     w AS (SELECT tconst, count(DISTINCT x) AS n FROM (SELECT tconst, unnest(writers) AS x FROM title_crew) AS a
           WHERE x <> '' GROUP BY tconst),
     k AS (SELECT tconst, count(DISTINCT nconst) AS n
           FROM (SELECT nconst, unnest(known_for_titles) AS tconst FROM name_basics) AS e GROUP BY tconst)
SELECT t.tconst, coalesce(d.n, 0) AS directors, coalesce(w.n, 0) AS writers, coalesce(k.n, 0) AS known_for_people
FROM (SELECT DISTINCT tconst FROM title_basics) AS t LEFT JOIN d USING (tconst) LEFT JOIN w USING (tconst)
LEFT JOIN k USING (tconst)
"""
