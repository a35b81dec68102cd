"""The catalogue's four headline questions and their close variants.

* ``genre_runtime_stats`` - average, minimum and maximum runtime per genre;
* ``acclaimed_movies`` - highly rated, widely voted movies of a period;
* ``top_movie_by_decade_genre`` - the best movie of each genre in each decade;
* ``prolific_people`` - people known for several recent titles.

Each query is a function of DataFrames with the thresholds as keyword
arguments; ``*_job`` functions read the tables from a catalogue folder.
The ``*_SQL`` constants state the same results in plain SQL over tables
named as in the catalogue; the tests compare both.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marquee.operators.aggregates import count_list_matches, count_per_person, grouped_stats, having_min_count
from marquee.operators.filters import (
    filter_complete_rows,
    filter_list_length,
    filter_rating_votes,
    filter_title_type,
    filter_year_range,
    rating_is_number,
)
from marquee.operators.joins import join_known_for_titles, join_title_ratings, semi_join_rated_titles
from marquee.operators.ranking import sort_by_decade_genre, top_per_group, utf16_key
from marquee.operators.reshape import bucket_by_decade, explode_genres, project_columns
from marquee.schemas import LAYOUT_BY_TABLE
from marquee.session import folder_tag, output_path
from marquee.sources import catalogue as cat
from marquee.sources.tsv import read_tsv_table, tsv_damage, write_tsv_table


# -- average, minimum and maximum runtime per genre ---------------------------

def genre_runtime_stats(titles: DataFrame) -> DataFrame:
    """Runtime statistics per genre over all title types.

    A title contributes its runtime once per element of its genre list
    (repeats included); null runtimes and null genre lists drop out, a
    runtime of 0 counts.  The average is rounded to a 32-bit float.
    """
    rows = filter_complete_rows(titles, "runtime_minutes", "genres")
    per_genre = grouped_stats(explode_genres(rows, "runtime_minutes"), "genre", "runtime_minutes")
    return per_genre.select(
        F.col("avg_runtime_minutes").alias("avg_runtime"),
        F.col("min_runtime_minutes").alias("min_runtime"),
        F.col("max_runtime_minutes").alias("max_runtime"),
        "genre",
    )


def genre_runtime_stats_job(spark: SparkSession, root: str) -> DataFrame:
    return genre_runtime_stats(cat.title_basics(spark, root))


GENRE_RUNTIME_STATS_SQL = """
SELECT CAST(avg(runtime_minutes) AS FLOAT) AS avg_runtime, min(runtime_minutes) AS min_runtime,
       max(runtime_minutes) AS max_runtime, genre
FROM (SELECT runtime_minutes, unnest(genres) AS genre FROM title_basics
      WHERE runtime_minutes IS NOT NULL AND genres IS NOT NULL) AS g
GROUP BY genre
"""


# -- acclaimed movies -----------------------------------------------------------

def _acclaimed_sides(titles, ratings, years, min_rating, min_votes, title_type):
    movies = filter_year_range(filter_title_type(titles, title_type), years)
    movies = filter_complete_rows(movies, "primary_title").select("tconst", "primary_title")
    good = filter_rating_votes(ratings, min_rating, min_votes).select("tconst")
    return movies, good


def acclaimed_movies(
    titles: DataFrame,
    ratings: DataFrame,
    *,
    years: tuple[int, int] = (1990, 2018),
    min_rating: float = 7.5,
    min_votes: int = 500000,
    title_type: str = "movie",
) -> DataFrame:
    """Titles of movies of a period rated at least ``min_rating`` with ``min_votes`` votes.

    One row per qualifying (title row, rating row) pair: no deduplication, so
    namesakes and repeated rows each give a row.  Bounds are inclusive.
    """
    movies, good = _acclaimed_sides(titles, ratings, years, min_rating, min_votes, title_type)
    return project_columns(join_title_ratings(movies, good), title="primary_title")


def acclaimed_movies_job(spark: SparkSession, root: str) -> DataFrame:
    return acclaimed_movies(cat.title_basics(spark, root), cat.title_ratings(spark, root))


ACCLAIMED_MOVIES_SQL = """
SELECT primary_title AS title
FROM title_basics JOIN title_ratings USING (tconst)
WHERE title_type = 'movie' AND primary_title IS NOT NULL AND start_year BETWEEN 1990 AND 2018
  AND average_rating >= 7.5 AND NOT lower(CAST(average_rating AS VARCHAR)) = 'nan' AND num_votes >= 500000
"""


def acclaimed_movies_semi_join(
    titles: DataFrame,
    ratings: DataFrame,
    *,
    years: tuple[int, int] = (1990, 2018),
    min_rating: float = 7.5,
    min_votes: int = 500000,
    title_type: str = "movie",
) -> DataFrame:
    """Acclaimed movies once per title row, however many ratings qualify."""
    movies, good = _acclaimed_sides(titles, ratings, years, min_rating, min_votes, title_type)
    return semi_join_rated_titles(movies, good).select("tconst", F.col("primary_title").alias("title"))


def acclaimed_movies_semi_join_job(spark: SparkSession, root: str) -> DataFrame:
    return acclaimed_movies_semi_join(cat.title_basics(spark, root), cat.title_ratings(spark, root))


ACCLAIMED_MOVIES_SEMI_JOIN_SQL = """
SELECT tconst, primary_title AS title FROM title_basics t
WHERE title_type = 'movie' AND primary_title IS NOT NULL AND start_year BETWEEN 1990 AND 2018
  AND EXISTS (SELECT 1 FROM title_ratings r WHERE r.tconst = t.tconst AND r.average_rating >= 7.5
              AND NOT lower(CAST(r.average_rating AS VARCHAR)) = 'nan' AND r.num_votes >= 500000)
"""


# -- best movie per decade and genre ------------------------------------------

def top_movie_by_decade_genre(
    titles: DataFrame,
    ratings: DataFrame,
    *,
    years: tuple[int, int] = (1900, 1999),
    title_type: str = "movie",
) -> DataFrame:
    """The best-rated movie of each genre in each decade, sorted by decade and genre.

    The decade is the digit within the century, so ``years`` must lie in one
    century.  Ties on rating go to the smallest title in UTF-16 code-unit
    order; there is no vote threshold and NaN ratings never count.
    """
    low, high = years
    if low // 100 != high // 100:
        raise ValueError(f"years {years} span two centuries; decade digits would collide")
    movies = filter_year_range(filter_title_type(titles, title_type), years)
    movies = filter_complete_rows(movies, "primary_title", "genres").select(
        "tconst", "primary_title", "genres", "start_year"
    )
    rated = ratings.where(rating_is_number()).select("tconst", "average_rating")
    pairs = join_title_ratings(movies, rated)
    facts = bucket_by_decade(explode_genres(pairs, "start_year", "primary_title", "average_rating"))
    best = top_per_group(
        facts,
        ["decade", "genre"],
        [-F.col("average_rating"), utf16_key("primary_title")],
        "primary_title",
        "title",
    )
    # At most ten decade digits times the distinct genres: sorted in one task.
    return sort_by_decade_genre(best)


def top_movie_by_decade_genre_job(spark: SparkSession, root: str) -> DataFrame:
    return top_movie_by_decade_genre(cat.title_basics(spark, root), cat.title_ratings(spark, root))


TOP_MOVIE_BY_DECADE_GENRE_SQL = """
SELECT decade, genre, title
FROM (SELECT *, row_number() OVER (PARTITION BY decade, genre ORDER BY average_rating DESC, title) AS rn
      FROM (SELECT CAST((start_year // 10) % 10 AS INT) AS decade, unnest(genres) AS genre,
                   primary_title AS title, average_rating
            FROM title_basics JOIN title_ratings USING (tconst)
            WHERE title_type = 'movie' AND primary_title IS NOT NULL AND genres IS NOT NULL
              AND start_year BETWEEN 1900 AND 1999 AND NOT lower(CAST(average_rating AS VARCHAR)) = 'nan') AS g) AS ranked
WHERE rn = 1
ORDER BY decade, genre
"""


# -- people known for several recent titles -------------------------------------

def prolific_people(
    titles: DataFrame,
    people: DataFrame,
    *,
    years: tuple[int, int] = (2010, 2021),
    min_titles: int = 2,
) -> DataFrame:
    """People known for at least ``min_titles`` titles that started in ``years``.

    Any title type counts.  Each known-for element matches every title row
    with its id (repeated elements and repeated title rows each count, unknown
    ids count nothing).  Counts are kept per (nconst, primary_name), so
    namesakes stay apart; the id is not returned.
    """
    named = filter_complete_rows(people, "primary_name")
    named = filter_list_length(named, "known_for_titles", min_titles)
    recent = filter_year_range(titles, years).select("tconst")
    matches = join_known_for_titles(named, recent)
    counts = count_per_person(matches, "title_count")
    return having_min_count(counts, "title_count", min_titles).select(
        F.col("primary_name").alias("name"), "title_count"
    )


def prolific_people_job(spark: SparkSession, root: str) -> DataFrame:
    return prolific_people(cat.title_basics(spark, root), cat.name_basics(spark, root))


PROLIFIC_PEOPLE_SQL = """
SELECT primary_name AS name, CAST(count(*) AS INT) AS title_count
FROM (SELECT nconst, primary_name, unnest(known_for_titles) AS tconst FROM name_basics
      WHERE primary_name IS NOT NULL AND len(known_for_titles) >= 2) AS kf
JOIN title_basics USING (tconst)
WHERE start_year BETWEEN 2010 AND 2021
GROUP BY nconst, primary_name
HAVING count(*) >= 2
"""


def known_for_recent_counts(
    titles: DataFrame, people: DataFrame, *, years: tuple[int, int] = (2010, 2021)
) -> DataFrame:
    """For every person with a known-for list, how many elements name a recent title.

    The recent titles form a set of distinct ids, so repeated title rows do not
    inflate a count; repeated elements count each time; zero is a result.
    """
    listed = people.where(F.col("known_for_titles").isNotNull()).select(
        "nconst", "primary_name", "known_for_titles"
    ).distinct()
    recent = filter_year_range(titles, years).select("tconst")
    return count_list_matches(
        listed, recent, "known_for_titles", "tconst", ["nconst", "primary_name"], "recent_count"
    )


def known_for_recent_counts_job(spark: SparkSession, root: str) -> DataFrame:
    return known_for_recent_counts(cat.title_basics(spark, root), cat.name_basics(spark, root))


KNOWN_FOR_RECENT_COUNTS_SQL = """
WITH people AS (SELECT DISTINCT nconst, primary_name, known_for_titles FROM name_basics
                WHERE known_for_titles IS NOT NULL),
     recent AS (SELECT DISTINCT tconst FROM title_basics WHERE start_year BETWEEN 2010 AND 2021)
SELECT p.nconst, p.primary_name,
       CAST((SELECT count(*) FROM unnest(p.known_for_titles) AS u(e) WHERE u.e IN (SELECT tconst FROM recent))
            AS INT) AS recent_count
FROM people p
"""


# -- the four answers in one run ---------------------------------------------

def headline_answers(titles: DataFrame, ratings: DataFrame, people: DataFrame) -> dict[str, DataFrame]:
    """The answer to each of the four headline questions, by the question's name."""
    return {
        "genre_runtime_stats": genre_runtime_stats(titles),
        "acclaimed_movies": acclaimed_movies(titles, ratings),
        "top_movie_by_decade_genre": top_movie_by_decade_genre(titles, ratings),
        "prolific_people": prolific_people(titles, people),
    }


# The columns of all answers together; an answer that lacks one has null there.
ANSWER_COLUMNS = {
    "query": "string",
    "genre": "string",
    "decade": "int",
    "title": "string",
    "name": "string",
    "title_count": "int",
    "avg_runtime": "float",
    "min_runtime": "int",
    "max_runtime": "int",
}


def answer_rows(answers: dict[str, DataFrame]) -> DataFrame:
    """All answers as one table of ``ANSWER_COLUMNS``, each row with its question's name."""
    frames = [
        df.select(*[
            (F.lit(name) if column == "query" else F.col(column) if column in df.columns else F.lit(None)).cast(kind).alias(column)
            for column, kind in ANSWER_COLUMNS.items()
        ])
        for name, df in answers.items()
    ]
    return reduce(DataFrame.unionByName, frames)


def answer_rows_sql(titles: str = "title_basics", ratings: str = "title_ratings", people: str = "name_basics") -> str:
    """``answer_rows`` in SQL, over the tables or common table expressions of these names."""
    statements = {
        "genre_runtime_stats": GENRE_RUNTIME_STATS_SQL,
        "acclaimed_movies": ACCLAIMED_MOVIES_SQL,
        "top_movie_by_decade_genre": TOP_MOVIE_BY_DECADE_GENRE_SQL,
        "prolific_people": PROLIFIC_PEOPLE_SQL,
    }
    own = {
        "genre_runtime_stats": {"genre", "avg_runtime", "min_runtime", "max_runtime"},
        "acclaimed_movies": {"title"},
        "top_movie_by_decade_genre": {"decade", "genre", "title"},
        "prolific_people": {"name", "title_count"},
    }
    kinds = {"string": "VARCHAR", "int": "INTEGER", "float": "FLOAT"}
    parts = []
    for name, statement in statements.items():
        columns = ", ".join(
            f"'{name}' AS query" if column == "query" else column if column in own[name] else f"NULL::{kinds[kind]} AS {column}"
            for column, kind in ANSWER_COLUMNS.items()
        )
        renamed = statement.replace("title_basics", titles).replace("title_ratings", ratings).replace("name_basics", people)
        parts.append(f"SELECT {columns} FROM ({renamed}) AS answer")
    return " UNION ALL ".join(parts)


def catalogue_report(titles: DataFrame, ratings: DataFrame, people: DataFrame) -> DataFrame:
    """The four headline answers from one load, as one table of JSON rows.

    Columns: ``answer`` (the question's name), ``position`` (row order within
    the ordered answer, else null) and ``row`` (the answer row as JSON).
    """
    frames = []
    for name, df in headline_answers(titles, ratings, people).items():
        # The ordered answer has at most ten decades times the genre count rows.
        position = (
            F.row_number().over(Window.orderBy("decade", utf16_key("genre")))
            if name == "top_movie_by_decade_genre"
            else F.lit(None).cast("int")
        )
        frames.append(
            df.select(
                F.lit(name).alias("answer"),
                position.alias("position"),
                F.to_json(F.struct(*df.columns)).alias("row"),
            )
        )
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame)
    return out


def catalogue_report_job(spark: SparkSession, root: str) -> DataFrame:
    return catalogue_report(
        cat.title_basics(spark, root), cat.title_ratings(spark, root), cat.name_basics(spark, root)
    )


# -- the four answers from files ---------------------------------------------------

ANSWER_TABLES = ("title_basics", "title_ratings", "name_basics")


def answers_from_files(spark: SparkSession, paths: dict[str, str], quarantine: str | None = None) -> DataFrame:
    """The four headline answers straight from tab-separated files, named by table in ``paths``.

    Damaged lines don't stop the run; they are left out and, if ``quarantine``
    names a folder, written there by table with their reasons.
    """
    if quarantine:
        for table in ANSWER_TABLES:
            cat.write_table(tsv_damage(spark, paths[table], table), f"{quarantine}/{table}")
    return answer_rows(headline_answers(*[read_tsv_table(spark, paths[table], table, validate=False) for table in ANSWER_TABLES]))


def answers_from_files_job(spark: SparkSession, root: str) -> DataFrame:
    """Write the tables of a folder as text files, and answer the questions from these."""
    base = output_path(spark, "answers-from-files", folder_tag(root))
    paths = {table: f"{base}/{LAYOUT_BY_TABLE[table].source_file}" for table in ANSWER_TABLES}
    for table, path in paths.items():
        write_tsv_table(cat.read_table(spark, root, table), path, table)
    return answers_from_files(spark, paths, f"{base}/quarantine")
