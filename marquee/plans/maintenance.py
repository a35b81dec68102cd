"""Keeping the catalogue current: upserts from the dumps, rating history, TSV export.

An upsert merges the valid lines of every dump into a catalogue table.  Per
id the update with the latest dump date wins, then the larger line number;
arrival time never matters, so a late line still wins when its dump is the
newest.  The merge is one aggregation over the union of base rows and
updates: the max of an ordering struct per id.  Its partial aggregates run
before the shuffle, so an id refreshed in every dump (the hot series) costs
one row per partition.  Rerunning on the same input writes the same table.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marquee.schemas import (
    FILE_LAYOUTS,
    FLOAT,
    INT,
    LIST,
    NAME_BASICS_FILE,
    TITLE_BASICS_FILE,
    TITLE_CREW_FILE,
    TITLE_RATINGS_FILE,
    FileLayout,
)
from marquee.functions.ratings import best_rating_per_title
from marquee.operators.joins import join_lookup
from marquee.plans.dumps import dump_file_sql
from marquee.session import folder_tag, output_path
from marquee.sources import catalogue as cat
from marquee.sources.dumps import load_dump_file, validate_dump_lines
from marquee.sources.tsv import export_lines


def _rating_order() -> F.Column:
    """Among base rating rows: most votes, then highest rating, NaN lowest."""
    return F.when(F.isnan("average_rating"), F.lit(float("-inf")).cast("float")).otherwise(
        F.col("average_rating")
    )


def _candidates(rows: DataFrame, layout: FileLayout) -> DataFrame:
    """Base rows or updates by id, each with ``version``, a struct whose maximum wins.

    A dated update beats the base (null sorts first), a later dump beats an
    earlier one, then the larger line; base rows tie-break among themselves on
    the rating order.
    """
    key = layout.key
    values = [c for c in layout.columns if c != key]
    if layout is TITLE_RATINGS_FILE:
        tie = [F.col("num_votes").alias("_t0"), _rating_order().alias("_t1")]
    else:
        tie = [F.lit(0).alias("_t0"), F.lit(0.0).cast("float").alias("_t1")]
    if "dump_date" in rows.columns:
        dated = [F.col("dump_date"), F.col("line_no").cast("bigint").alias("line_no")]
    else:
        dated = [F.lit(None).cast("date").alias("dump_date"), F.lit(None).cast("bigint").alias("line_no")]
    return rows.select(key, F.struct(*dated, *tie, *values).alias("version"))


def upsert(base: DataFrame, updates: DataFrame, layout: FileLayout) -> DataFrame:
    """Merge typed updates (with dump_date and line_no) into a base table.

    Returns the table's columns plus ``updated_on`` and ``updated_line``: the
    winning dump date and line number, or null where the base row stands.
    """
    key = layout.key
    values = [c for c in layout.columns if c != key]
    merged = _candidates(base.select(*layout.columns), layout).unionByName(_candidates(updates, layout)).groupBy(key).agg(F.max("version").alias("_w"))
    return merged.select(
        key, *[F.col(f"_w.{c}").alias(c) for c in values], F.col("_w.dump_date").alias("updated_on"), F.col("_w.line_no").alias("updated_line")
    )


def before_and_after(base: DataFrame, updates: DataFrame, layout: FileLayout) -> DataFrame:
    """Each id's row before and after the updates.

    Each side is reduced to one row per id before they meet, so a base that
    already lies in place by id is not moved again.

    ``before`` and ``after`` are structs of the table's columns; ``before`` is
    null for an id that only the updates have.  ``updated_on`` is the winning
    dump date, or null where the base row stands.
    """
    key = layout.key
    old = _candidates(base.select(*layout.columns), layout).groupBy(key).agg(F.max("version").alias("old"))
    latest = _candidates(updates, layout).groupBy(key).agg(F.max("version").alias("latest"))
    both = old.join(latest, key, "full").withColumn("new", F.coalesce("latest", "old"))

    def row(version: str) -> F.Column:
        return F.struct(*[F.col(c if c == key else f"{version}.{c}").alias(c) for c in layout.columns])

    return both.select(
        key, F.when(F.col("old").isNotNull(), row("old")).alias("before"), row("new").alias("after"), F.col("new.dump_date").alias("updated_on")
    )


def catalogue_target(spark: SparkSession, root: str, table: str) -> str:
    """Where the maintained copy of a catalogue folder's table lives."""
    return output_path(spark, "catalogue", folder_tag(root), table)


def upsert_job(spark: SparkSession, root: str, layout: FileLayout, target: str | None = None) -> DataFrame:
    """Validate the file's dump lines, quarantine the damaged ones and merge the rest into the table.

    The current base table, the updates that earlier runs stored at ``target``
    and those of this run are merged by dump date and line number, so neither
    the order of runs nor a rerun changes the result, and new base rows appear.
    Each run adds a version below ``target``; readers take the last complete
    one, so a run that dies leaves the table as it was.
    """
    target = target or catalogue_target(spark, root, layout.table)
    lines = cat.dump_lines(spark, root)
    damaged = validate_dump_lines(lines.where(F.col("source_file") == layout.source_file))
    cat.write_table(damaged, output_path(spark, "quarantine", folder_tag(root), layout.table))
    updates = load_dump_file(lines, layout).select("dump_date", "line_no", *layout.columns)
    stored = cat.read_last_version(spark, target)
    if stored is not None:
        dated = stored.where("updated_on IS NOT NULL").withColumnsRenamed({"updated_on": "dump_date", "updated_line": "line_no"})
        updates = updates.unionByName(dated.select(*updates.columns))
    merged = upsert(cat.read_table(spark, root, layout.table), updates, layout)
    return cat.write_version(merged, target).drop("updated_line")


def upsert_title_basics_job(spark: SparkSession, root: str) -> DataFrame:
    return upsert_job(spark, root, TITLE_BASICS_FILE)


def upsert_title_ratings_job(spark: SparkSession, root: str) -> DataFrame:
    return upsert_job(spark, root, TITLE_RATINGS_FILE)


def upsert_title_crew_job(spark: SparkSession, root: str) -> DataFrame:
    return upsert_job(spark, root, TITLE_CREW_FILE)


def upsert_name_basics_job(spark: SparkSession, root: str) -> DataFrame:
    return upsert_job(spark, root, NAME_BASICS_FILE)


def _upsert_sql(layout: FileLayout, loaded_sql: str, date_filter: str = "") -> str:
    key = layout.key
    values = [c for c in layout.columns if c != key]
    if layout is TITLE_RATINGS_FILE:
        base = (
            "SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY tconst ORDER BY num_votes DESC, "
            "CASE WHEN lower(CAST(average_rating AS VARCHAR)) = 'nan' THEN -1 ELSE average_rating END DESC) AS rn "
            "FROM title_ratings) AS b WHERE rn = 1"
        )
    else:
        base = f"SELECT DISTINCT * FROM {layout.table}"
    chosen = ", ".join(f"CASE WHEN u.{key} IS NOT NULL THEN u.{c} ELSE b.{c} END AS {c}" for c in values)
    return f"""
WITH loaded AS ({loaded_sql}),
upd AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY {key} ORDER BY dump_date DESC, line_no DESC) AS rn
        FROM loaded {date_filter}) AS x WHERE rn = 1),
base AS ({base})
SELECT {key}, {chosen}, u.dump_date AS updated_on
FROM base b FULL OUTER JOIN upd u USING ({key})
"""


# The merges stated in SQL over the catalogue tables and their dump lines.
UPSERT_TITLE_BASICS_SQL = _upsert_sql(TITLE_BASICS_FILE, dump_file_sql(TITLE_BASICS_FILE))
UPSERT_TITLE_RATINGS_SQL = _upsert_sql(TITLE_RATINGS_FILE, dump_file_sql(TITLE_RATINGS_FILE))
UPSERT_TITLE_CREW_SQL = _upsert_sql(TITLE_CREW_FILE, dump_file_sql(TITLE_CREW_FILE))
UPSERT_NAME_BASICS_SQL = _upsert_sql(NAME_BASICS_FILE, dump_file_sql(NAME_BASICS_FILE))


# -- rating history ---------------------------------------------------------------

DEFAULT_AS_OF = dt.date(2026, 11, 15)


def ratings_as_of_date(base: DataFrame, updates: DataFrame, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """The rating table as it stood after the dump of ``as_of``.

    Later dumps are ignored even when their lines landed earlier; earlier
    dumps count even when their lines landed later.
    """
    known = updates.where(F.col("dump_date") <= F.lit(as_of))
    return upsert(base, known, TITLE_RATINGS_FILE).drop("updated_line")


def ratings_as_of_date_job(spark: SparkSession, root: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    lines = cat.dump_lines(spark, root)
    return ratings_as_of_date(cat.title_ratings(spark, root), load_dump_file(lines, TITLE_RATINGS_FILE), as_of)


RATINGS_AS_OF_DATE_SQL = _upsert_sql(
    TITLE_RATINGS_FILE, dump_file_sql(TITLE_RATINGS_FILE), "WHERE dump_date <= DATE '2026-11-15'"
)


def rating_versions(base: DataFrame, updates: DataFrame) -> DataFrame:
    """Every version of a title's rating: its base row (without a date), then per dump the update that wins there."""
    base_row = best_rating_per_title(base, drop_nan=False).select(
        "tconst", F.lit(None).cast("date").alias("dump_date"), "average_rating", "num_votes"
    )
    per_dump = updates.groupBy("tconst", "dump_date").agg(
        F.max(F.struct("line_no", "average_rating", "num_votes")).alias("_w")
    ).select("tconst", "dump_date", "_w.average_rating", "_w.num_votes")
    return base_row.unionByName(per_dump)


def ratings_change_log(base: DataFrame, updates: DataFrame) -> DataFrame:
    """Every rating change from one version of a title to the next.

    The window runs over at most one row per dump and title, so even the most
    refreshed title is a short partition.
    """
    versions = rating_versions(base, updates)
    order = Window.partitionBy("tconst").orderBy(F.col("dump_date").asc_nulls_first())
    with_prev = versions.select(
        "*",
        F.lag("average_rating").over(order).alias("prev_rating"),
        F.lag("num_votes").over(order).alias("prev_votes"),
    )
    return with_prev.where(F.col("dump_date").isNotNull()).select(
        "tconst",
        "dump_date",
        "average_rating",
        "num_votes",
        "prev_rating",
        "prev_votes",
        (F.col("average_rating") - F.col("prev_rating")).cast("float").alias("rating_change"),
        (F.col("num_votes").cast("bigint") - F.col("prev_votes")).alias("votes_change"),
    )


def ratings_change_log_job(spark: SparkSession, root: str) -> DataFrame:
    lines = cat.dump_lines(spark, root)
    return ratings_change_log(cat.title_ratings(spark, root), load_dump_file(lines, TITLE_RATINGS_FILE))


RATINGS_CHANGE_LOG_SQL = f"""
WITH loaded AS ({dump_file_sql(TITLE_RATINGS_FILE)}),
base AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY tconst ORDER BY num_votes DESC,
         CASE WHEN lower(CAST(average_rating AS VARCHAR)) = 'nan' THEN -1 ELSE average_rating END DESC) AS rn FROM title_ratings) AS b WHERE rn = 1),
per_dump AS (SELECT tconst, dump_date, average_rating, num_votes FROM (SELECT *, row_number() OVER
             (PARTITION BY tconst, dump_date ORDER BY line_no DESC) AS rn FROM loaded) AS x WHERE rn = 1),
versions AS (SELECT tconst, NULL::DATE AS dump_date, average_rating, num_votes FROM base
             UNION ALL SELECT * FROM per_dump),
lagged AS (SELECT *, lag(average_rating) OVER w AS prev_rating, lag(num_votes) OVER w AS prev_votes
           FROM versions WINDOW w AS (PARTITION BY tconst ORDER BY dump_date ASC NULLS FIRST))
SELECT tconst, dump_date, average_rating, num_votes, prev_rating, prev_votes,
       CAST(average_rating - prev_rating AS FLOAT) AS rating_change,
       CAST(num_votes AS BIGINT) - prev_votes AS votes_change
FROM lagged WHERE dump_date IS NOT NULL
"""


def ratings_at_person_updates(base: DataFrame, rating_updates: DataFrame, person_updates: DataFrame) -> DataFrame:
    """How the titles a person is known for were rated at the time of each update of that person.

    Per dump and person the last line counts; each of its known-for titles gets
    the rating that stood after that dump, or nulls if there was none yet.
    ``rated_on`` is null while the base row stands.

    Many people ask for the same title on the same date.  The window that looks
    back over a title's versions therefore runs over its distinct dates, at
    most two rows for each dump, and people pick up the result by an equality join.
    """
    latest = person_updates.groupBy("dump_date", "nconst").agg(F.max(F.struct("line_no", "known_for_titles")).alias("_w"))
    wanted = latest.select("dump_date", "nconst", F.explode(F.array_distinct("_w.known_for_titles")).alias("tconst"))
    dates = wanted.select("tconst", "dump_date").distinct()
    no_version = F.lit(None).cast("struct<average_rating:float,num_votes:int,rated_on:date>")
    versions = rating_versions(base, rating_updates).select(
        "tconst", "dump_date", F.struct("average_rating", "num_votes", F.col("dump_date").alias("rated_on")).alias("version")
    )
    # A version of the same date comes before the question.
    back = Window.partitionBy("tconst").orderBy(F.col("dump_date").asc_nulls_first(), F.col("version").isNull())
    stood = versions.unionByName(dates.withColumn("version", no_version)).select(
        "tconst", "dump_date", F.col("version").isNull().alias("asked"), F.last("version", ignorenulls=True).over(back).alias("version")
    ).where("asked")
    answer = stood.select(F.struct("tconst", "dump_date").alias("entry"), "version")
    asked = wanted.select("nconst", F.struct("tconst", "dump_date").alias("entry"))
    return join_lookup(asked, answer, "entry").select("entry.dump_date", "nconst", "entry.tconst", "version.*")


def ratings_at_person_updates_job(spark: SparkSession, root: str) -> DataFrame:
    lines = cat.dump_lines(spark, root)
    return ratings_at_person_updates(
        cat.title_ratings(spark, root), load_dump_file(lines, TITLE_RATINGS_FILE), load_dump_file(lines, NAME_BASICS_FILE)
    )


RATINGS_AT_PERSON_UPDATES_SQL = f"""
WITH loaded AS ({dump_file_sql(TITLE_RATINGS_FILE)}),
people AS ({dump_file_sql(NAME_BASICS_FILE)}),
base AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY tconst ORDER BY num_votes DESC,
         CASE WHEN lower(CAST(average_rating AS VARCHAR)) = 'nan' THEN -1 ELSE average_rating END DESC) AS rn FROM title_ratings) AS b WHERE rn = 1),
versions AS (SELECT tconst, average_rating, num_votes, NULL::DATE AS rated_on, -1 AS line_no FROM base
             UNION ALL SELECT tconst, average_rating, num_votes, dump_date, line_no FROM loaded),
latest AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY dump_date, nconst ORDER BY line_no DESC) AS rn FROM people) AS p WHERE rn = 1),
wanted AS (SELECT DISTINCT dump_date, nconst, unnest(known_for_titles) AS tconst FROM latest)
SELECT dump_date, nconst, tconst, average_rating, num_votes, rated_on
FROM (SELECT w.*, average_rating, num_votes, rated_on,
             row_number() OVER (PARTITION BY w.dump_date, w.nconst, w.tconst ORDER BY rated_on DESC NULLS LAST, line_no DESC) AS rn
      FROM wanted AS w LEFT JOIN versions AS v ON v.tconst = w.tconst AND (rated_on IS NULL OR rated_on <= w.dump_date)) AS r
WHERE rn = 1
"""


# -- export back to the dump format ---------------------------------------------

def export_catalogue_tsv(tables: dict[str, DataFrame]) -> DataFrame:
    """All four catalogue tables as (file, line) rows in the dump format, no header."""
    frames = [export_lines(tables[layout.table], layout) for layout in FILE_LAYOUTS.values()]
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame)
    return out


def export_catalogue_tsv_job(spark: SparkSession, root: str) -> DataFrame:
    """Write one headerless text file set per table and return the exported lines."""
    tables = {layout.table: cat.read_table(spark, root, layout.table) for layout in FILE_LAYOUTS.values()}
    for layout in FILE_LAYOUTS.values():
        lines = export_lines(tables[layout.table], layout).select("line")
        lines.write.mode("overwrite").text(output_path(spark, "export", folder_tag(root), layout.source_file))
    return export_catalogue_tsv(tables)


def _export_sql() -> str:
    parts = []
    for layout in FILE_LAYOUTS.values():
        fields = []
        for c, k in zip(layout.columns, layout.kinds):
            if k == INT:
                f = f"CAST({c} AS VARCHAR)"
            elif k == FLOAT:
                f = f"CASE WHEN lower(CAST({c} AS VARCHAR)) = 'nan' THEN 'NaN' ELSE printf('%.1f', {c}) END"
            elif k == LIST:
                f = f"CASE WHEN {c} IS NOT NULL THEN coalesce(nullif(array_to_string({c}, ','), ''), ',') END"
            else:
                f = c
            fields.append(f"coalesce({f}, '\\N')")
        parts.append(f"SELECT '{layout.source_file}' AS file, concat_ws(chr(9), {', '.join(fields)}) AS line "
                     f"FROM {layout.table}")
    return " UNION ALL ".join(parts)


EXPORT_CATALOGUE_TSV_SQL = _export_sql()
