"""Data-quality reports over the catalogue tables.

Dangling references, repeated keys, null profiles, contradictory years,
unrated titles, people whose known-for lists name nothing, crew coverage.
Counting jobs pre-aggregate before they join: references are first counted
per distinct value, so a value repeated millions of times (the hot series in
the known-for lists, the ubiquitous writer) reaches the join as one row.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marquee.functions.facts import distinct_titles
from marquee.operators.joins import join_lookup
from marquee.schemas import CATALOGUE_SCHEMAS
from marquee.sources import catalogue as cat

CATALOGUE_TABLES = ("title_basics", "title_ratings", "title_crew", "name_basics")
REFERENCES = (
    "title_ratings.tconst",
    "title_crew.tconst",
    "title_crew.directors",
    "title_crew.writers",
    "name_basics.known_for_titles",
)


def _tables(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    return {name: cat.read_table(spark, root, name) for name in CATALOGUE_TABLES}


# -- dangling references ------------------------------------------------------

def dangling_reference_report(
    titles: DataFrame, ratings: DataFrame, crew: DataFrame, people: DataFrame
) -> DataFrame:
    """Per referring column: references, dangling references, distinct dangling values.

    References and existing ids meet in one aggregation by id, without a join.
    """

    def ids(df: DataFrame, value: F.Column, is_title: bool, reference: str | None = None) -> DataFrame:
        return df.select(F.lit(is_title).alias("is_title"), value.alias("value"), F.lit(reference).cast("string").alias("reference"))

    mentions = reduce(
        DataFrame.unionByName,
        [
            ids(ratings, F.col("tconst"), True, "title_ratings.tconst"),
            ids(crew, F.col("tconst"), True, "title_crew.tconst"),
            ids(crew, F.explode("directors"), False, "title_crew.directors"),
            ids(crew, F.explode("writers"), False, "title_crew.writers"),
            ids(people, F.explode("known_for_titles"), True, "name_basics.known_for_titles"),
            ids(titles, F.col("tconst"), True),
            ids(people, F.col("nconst"), False),
        ],
    ).where(F.col("value").isNotNull())
    numbers = {f"n{i}": reference for i, reference in enumerate(REFERENCES)}
    per_value = mentions.groupBy("is_title", "value").agg(
        F.max(F.col("reference").isNull()).alias("found"),
        *[F.count(F.when(F.col("reference") == reference, 1)).alias(n) for n, reference in numbers.items()],
    )
    counted = F.array(*[F.struct(F.lit(reference).alias("reference"), F.col(n).alias("n")) for n, reference in numbers.items()])
    resolved = per_value.select("found", F.inline(counted)).where("n > 0")
    counts = resolved.groupBy("reference").agg(
        F.sum("n").alias("reference_count"),
        F.sum(F.when(~F.col("found"), F.col("n"))).alias("dangling"),
        F.count(F.when(~F.col("found"), 1)).alias("distinct_dangling"),
    )
    spark = titles.sparkSession
    names = spark.createDataFrame([(r,) for r in REFERENCES], "reference string")
    return names.join(counts, "reference", "left").select(
        "reference",
        F.coalesce("reference_count", F.lit(0)).cast("bigint").alias("reference_count"),
        F.coalesce("dangling", F.lit(0)).cast("bigint").alias("dangling"),
        F.coalesce("distinct_dangling", F.lit(0)).cast("bigint").alias("distinct_dangling"),
    )


def dangling_reference_report_job(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    return dangling_reference_report(t["title_basics"], t["title_ratings"], t["title_crew"], t["name_basics"])


DANGLING_REFERENCE_REPORT_SQL = """
WITH tk AS (SELECT DISTINCT tconst AS v FROM title_basics), pk AS (SELECT DISTINCT nconst AS v FROM name_basics),
refs AS (
  SELECT 'title_ratings.tconst' AS reference, tconst AS v, v IN (SELECT v FROM tk) AS ok FROM title_ratings
  UNION ALL SELECT 'title_crew.tconst', tconst, tconst IN (SELECT v FROM tk) FROM title_crew
  UNION ALL SELECT 'title_crew.directors', d, d IN (SELECT v FROM pk) FROM (SELECT unnest(directors) AS d FROM title_crew)
  UNION ALL SELECT 'title_crew.writers', w, w IN (SELECT v FROM pk) FROM (SELECT unnest(writers) AS w FROM title_crew)
  UNION ALL SELECT 'name_basics.known_for_titles', k, k IN (SELECT v FROM tk)
            FROM (SELECT unnest(known_for_titles) AS k FROM name_basics))
SELECT reference, count(v) AS reference_count, count(v) FILTER (WHERE NOT ok) AS dangling,
       count(DISTINCT v) FILTER (WHERE NOT ok) AS distinct_dangling
FROM refs GROUP BY reference
"""


# -- repeated keys ------------------------------------------------------------------

KEYS = {"title_basics": "tconst", "title_ratings": "tconst", "title_crew": "tconst", "name_basics": "nconst"}


def duplicate_keys(table: DataFrame, name: str, key: str) -> DataFrame:
    """Ids on two or more rows of one table, and whether those rows differ.

    Rows are first counted per distinct content (grouping treats NaN as equal
    to NaN and null as equal to null), then per id; both steps aggregate
    partially, so an id with very many copies never gathers in one task.
    """
    columns = table.columns
    variants = table.groupBy(*columns).agg(F.count(F.lit(1)).alias("n"))
    per_id = variants.groupBy(key).agg(F.sum("n").alias("copies"), F.count(F.lit(1)).alias("variants"))
    return per_id.where(F.col("copies") >= 2).select(
        F.lit(name).alias("table_name"),
        F.col(key).alias("id"),
        F.col("copies").cast("int").alias("copies"),
        (F.col("variants") > 1).alias("conflicting"),
    )


def duplicate_key_report(tables: dict[str, DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, [duplicate_keys(tables[n], n, KEYS[n]) for n in CATALOGUE_TABLES])


def duplicate_key_report_job(spark: SparkSession, root: str) -> DataFrame:
    return duplicate_key_report(_tables(spark, root))


DUPLICATE_KEY_REPORT_SQL = " UNION ALL ".join(
    f"SELECT '{n}' AS table_name, {k} AS id, CAST(sum(c) AS INT) AS copies, count(*) > 1 AS conflicting "
    f"FROM (SELECT {k}, count(*) AS c FROM (SELECT *, CAST(({', '.join(f.name for f in CATALOGUE_SCHEMAS[n].fields)}) "
    f"AS VARCHAR) AS _row FROM {n}) AS r GROUP BY {k}, _row) AS v GROUP BY {k} HAVING sum(c) >= 2"
    for n, k in KEYS.items()
)


# -- null profile ---------------------------------------------------------------

def column_profile(table: DataFrame, name: str) -> DataFrame:
    """One row per column: total rows, nulls, empty strings or lists, NaN floats."""
    aggs = [F.count(F.lit(1)).alias("total_rows")]
    specs = []
    for i, field in enumerate(table.schema.fields):
        col = F.col(field.name)
        aggs.append(F.count(F.when(col.isNull(), 1)).alias(f"n{i}"))
        if isinstance(field.dataType, T.StringType):
            empty = F.count(F.when(col == "", 1))
        elif isinstance(field.dataType, T.ArrayType):
            empty = F.count(F.when(F.size(col) == 0, 1))
        else:
            empty = F.lit(0).cast("bigint")
        nan = F.count(F.when(F.isnan(col), 1)) if isinstance(field.dataType, (T.FloatType, T.DoubleType)) else F.lit(0).cast("bigint")
        aggs += [empty.alias(f"e{i}"), nan.alias(f"x{i}")]
        specs.append(field.name)
    summary = table.agg(*aggs)
    rows = F.explode(
        F.array(*[
            F.struct(F.lit(c).alias("column_name"), F.col(f"n{i}").alias("nulls"),
                     F.col(f"e{i}").alias("empties"), F.col(f"x{i}").alias("nans"))
            for i, c in enumerate(specs)
        ])
    ).alias("c")
    return summary.select("total_rows", rows).select(
        F.lit(name).alias("table_name"),
        "c.column_name",
        "total_rows",
        "c.nulls",
        "c.empties",
        "c.nans",
        F.try_divide("c.nulls", "total_rows").alias("null_share"),
    )


def column_null_profile(tables: dict[str, DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, [column_profile(tables[n], n) for n in CATALOGUE_TABLES])


def column_null_profile_job(spark: SparkSession, root: str) -> DataFrame:
    return column_null_profile(_tables(spark, root))


def _profile_sql() -> str:
    parts = []
    for n in CATALOGUE_TABLES:
        for f in CATALOGUE_SCHEMAS[n].fields:
            if isinstance(f.dataType, T.StringType):
                empty = f"count(*) FILTER (WHERE {f.name} = '')"
            elif isinstance(f.dataType, T.ArrayType):
                empty = f"count(*) FILTER (WHERE len({f.name}) = 0)"
            else:
                empty = "0"
            nan = (f"count(*) FILTER (WHERE lower(CAST({f.name} AS VARCHAR)) = 'nan')"
                   if isinstance(f.dataType, T.FloatType) else "0")
            parts.append(
                f"SELECT '{n}' AS table_name, '{f.name}' AS column_name, count(*) AS total_rows, "
                f"count(*) FILTER (WHERE {f.name} IS NULL) AS nulls, {empty} AS empties, {nan} AS nans, "
                f"count(*) FILTER (WHERE {f.name} IS NULL) / count(*) AS null_share FROM {n}"
            )
    return " UNION ALL ".join(parts)


COLUMN_NULL_PROFILE_SQL = _profile_sql()


# -- contradictory years ---------------------------------------------------------

def year_consistency_violations(titles: DataFrame, people: DataFrame, current_year: int = 2026) -> DataFrame:
    """Titles ending before they start or starting far ahead; people dying before birth or in the future."""
    t = titles.select("tconst", "start_year", "end_year").distinct()
    p = people.select("nconst", "birth_year", "death_year").distinct()
    now = F.lit(current_year)

    def rule(df, kind, key, name, cond, a, b):
        return df.where(cond).select(
            F.lit(kind).alias("kind"), F.col(key).alias("id"), F.lit(name).alias("rule"),
            a.cast("int").alias("year_a"), b.cast("int").alias("year_b"),
        )

    parts = [
        rule(t, "title", "tconst", "end_before_start", F.col("end_year") < F.col("start_year"),
             F.col("end_year"), F.col("start_year")),
        rule(t, "title", "tconst", "future_start", F.col("start_year") > current_year + 1, F.col("start_year"), now),
        rule(p, "person", "nconst", "death_before_birth", F.col("death_year") < F.col("birth_year"),
             F.col("death_year"), F.col("birth_year")),
        rule(p, "person", "nconst", "death_in_future", F.col("death_year") > current_year, F.col("death_year"), now),
    ]
    return reduce(DataFrame.unionByName, parts)


def year_consistency_violations_job(spark: SparkSession, root: str) -> DataFrame:
    return year_consistency_violations(cat.title_basics(spark, root), cat.name_basics(spark, root))


YEAR_CONSISTENCY_VIOLATIONS_SQL = """
SELECT DISTINCT 'title' AS kind, tconst AS id, 'end_before_start' AS rule, end_year AS year_a, start_year AS year_b
FROM title_basics WHERE end_year < start_year
UNION ALL SELECT DISTINCT 'title', tconst, 'future_start', start_year, 2026 FROM title_basics WHERE start_year > 2027
UNION ALL SELECT DISTINCT 'person', nconst, 'death_before_birth', death_year, birth_year FROM name_basics
          WHERE death_year < birth_year
UNION ALL SELECT DISTINCT 'person', nconst, 'death_in_future', death_year, 2026 FROM name_basics WHERE death_year > 2026
"""


# -- unrated titles -----------------------------------------------------------------

def titles_without_ratings(titles: DataFrame, ratings: DataFrame) -> DataFrame:
    """Per (title_type, start_year): titles, unrated titles and their share; nulls form groups."""
    rows = distinct_titles(titles, ["title_type", "start_year"])
    rated = ratings.select("tconst").distinct().withColumn("rated", F.lit(True))
    flagged = rows.join(rated, "tconst", "left")
    return flagged.groupBy("title_type", "start_year").agg(
        F.count(F.lit(1)).alias("titles"),
        F.count(F.when(F.col("rated").isNull(), 1)).alias("unrated"),
    ).withColumn("unrated_share", F.col("unrated") / F.col("titles"))


def titles_without_ratings_job(spark: SparkSession, root: str) -> DataFrame:
    return titles_without_ratings(cat.title_basics(spark, root), cat.title_ratings(spark, root))


TITLES_WITHOUT_RATINGS_SQL = """
SELECT title_type, start_year, count(*) AS titles,
       count(*) FILTER (WHERE tconst NOT IN (SELECT tconst FROM title_ratings)) AS unrated,
       (count(*) FILTER (WHERE tconst NOT IN (SELECT tconst FROM title_ratings))) / count(*) AS unrated_share
FROM (SELECT DISTINCT tconst, title_type, start_year FROM title_basics) AS t
GROUP BY title_type, start_year
"""


# -- people whose known-for lists name nothing -------------------------------------

def people_without_known_titles(titles: DataFrame, people: DataFrame) -> DataFrame:
    """People none of whose known-for ids names an existing title."""
    persons = people.select("nconst", "primary_name", "known_for_titles").distinct()
    elements = persons.select(
        "nconst", "primary_name",
        F.coalesce(F.size("known_for_titles"), F.lit(0)).alias("list_length"),
        F.explode_outer(F.array_distinct("known_for_titles")).alias("element"),
    )
    keys = titles.select(F.col("tconst").alias("element")).distinct().withColumn("found", F.lit(True))
    matched = join_lookup(elements, keys, "element", "left")
    per_person = matched.groupBy("nconst", "primary_name", "list_length").agg(
        F.count("found").alias("found"),
        F.count(F.when(F.col("element").isNotNull() & F.col("found").isNull(), 1)).alias("missing"),
    )
    return per_person.where(F.col("found") == 0).select(
        "nconst", "primary_name", F.col("list_length").cast("int"), F.col("missing").cast("int")
    )


def people_without_known_titles_job(spark: SparkSession, root: str) -> DataFrame:
    return people_without_known_titles(cat.title_basics(spark, root), cat.name_basics(spark, root))


PEOPLE_WITHOUT_KNOWN_TITLES_SQL = """
WITH p AS (SELECT DISTINCT nconst, primary_name, known_for_titles FROM name_basics),
     tk AS (SELECT DISTINCT tconst FROM title_basics)
SELECT nconst, primary_name, CAST(coalesce(len(known_for_titles), 0) AS INT) AS list_length,
       CAST((SELECT count(*) FROM unnest(list_distinct(p.known_for_titles)) AS u(e)
             WHERE u.e NOT IN (SELECT tconst FROM tk)) AS INT) AS missing
FROM p
WHERE coalesce((SELECT count(*) FROM unnest(p.known_for_titles) AS u(e) WHERE u.e IN (SELECT tconst FROM tk)), 0) = 0
"""


# -- crew coverage ---------------------------------------------------------------

def crew_coverage_by_type(titles: DataFrame, crew: DataFrame) -> DataFrame:
    """Per title type: titles, those with a crew row, with directors and with writers."""
    has_director = F.exists(F.coalesce("directors", F.array()), lambda x: x != "")
    has_writer = F.exists(F.coalesce("writers", F.array()), lambda x: x != "")
    per_title = crew.groupBy("tconst").agg(
        F.lit(True).alias("crew_row"),
        F.max(has_director).alias("has_directors"),
        F.max(has_writer).alias("has_writers"),
    )
    joined = distinct_titles(titles, ["title_type"]).join(per_title, "tconst", "left")
    out = joined.groupBy("title_type").agg(
        F.count(F.lit(1)).alias("titles"),
        F.count("crew_row").alias("with_crew_row"),
        F.count(F.when(F.col("has_directors"), 1)).alias("with_directors"),
        F.count(F.when(F.col("has_writers"), 1)).alias("with_writers"),
    )
    return out.withColumn("director_share", F.col("with_directors") / F.col("titles")).withColumn(
        "writer_share", F.col("with_writers") / F.col("titles")
    )


def crew_coverage_by_type_job(spark: SparkSession, root: str) -> DataFrame:
    return crew_coverage_by_type(cat.title_basics(spark, root), cat.title_crew(spark, root))


CREW_COVERAGE_BY_TYPE_SQL = """
WITH c AS (SELECT tconst, bool_or(len(list_filter(directors, lambda x: x <> '')) > 0) AS d,
                  bool_or(len(list_filter(writers, lambda x: x <> '')) > 0) AS w
           FROM title_crew GROUP BY tconst),
     t AS (SELECT DISTINCT tconst, title_type FROM title_basics)
SELECT title_type, count(*) AS titles, count(c.tconst) AS with_crew_row,
       count(*) FILTER (WHERE c.d) AS with_directors, count(*) FILTER (WHERE c.w) AS with_writers,
       (count(*) FILTER (WHERE c.d)) / count(*) AS director_share,
       (count(*) FILTER (WHERE c.w)) / count(*) AS writer_share
FROM t LEFT JOIN c USING (tconst) GROUP BY title_type
"""
