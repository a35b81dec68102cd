"""What a refresh changes: in the catalogue's rows, and in the answers drawn from them.

Before and after are the tables as the upserts leave them without any dump and
with all dumps, so repeated ids are collapsed on both sides.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.operators.compare import bag_changes, changed_fields
from marquee.operators.joins import probable_matches
from marquee.plans.core import ANSWER_COLUMNS, answer_rows, answer_rows_sql, headline_answers
from marquee.plans.maintenance import (
    UPSERT_NAME_BASICS_SQL,
    UPSERT_TITLE_BASICS_SQL,
    UPSERT_TITLE_CREW_SQL,
    UPSERT_TITLE_RATINGS_SQL,
    before_and_after,
)
from marquee.schemas import FILE_LAYOUTS, NAME_BASICS_FILE, TITLE_BASICS_FILE, TITLE_RATINGS_FILE, FileLayout
from marquee.session import folder_tag, output_path
from marquee.sources import catalogue as cat
from marquee.sources.dumps import load_dump_file


# -- changed rows -------------------------------------------------------------------

def table_changes(base: DataFrame, updates: DataFrame, layout: FileLayout) -> DataFrame:
    """Ids that the updates add to a table or whose row they change, with the columns that differ.

    Only base rows that an update names are compared.  Most others are left out
    before any row is moved, however many updates there are.
    """
    key = layout.key
    versions = before_and_after(probable_matches(base, updates, key), updates, layout).where("updated_on IS NOT NULL")
    values = [c for c in layout.columns if c != key]
    added = F.col("before").isNull()
    rows = versions.select(
        F.lit(layout.table).alias("table_name"),
        F.col(key).alias("id"),
        F.when(added, "added").otherwise("changed").alias("change"),
        F.when(~added, changed_fields("before", "after", values)).alias("changed_columns"),
        "updated_on",
    )
    return rows.where(F.col("changed_columns").isNull() | (F.size("changed_columns") > 0))


def catalogue_change_feed(tables: dict[str, DataFrame], lines: DataFrame) -> DataFrame:
    """Every row of the four tables that the dump lines add or really change.

    An update that repeats the row it replaces gives no row.  Arrival order and
    repeated lines make no difference.
    """
    # Only the last update of an id counts, so repeated lines need not be found first.
    feeds = [table_changes(tables[layout.table], load_dump_file(lines, layout, keep_repeats=True), layout) for layout in FILE_LAYOUTS.values()]
    return reduce(DataFrame.unionByName, feeds)


def catalogue_change_feed_job(spark: SparkSession, root: str) -> DataFrame:
    tables = {layout.table: cat.read_table(spark, root, layout.table) for layout in FILE_LAYOUTS.values()}
    return catalogue_change_feed(tables, cat.dump_lines(spark, root))


def _before_sql(layout: FileLayout) -> str:
    """The table without any update: one row for each id."""
    if layout is TITLE_RATINGS_FILE:
        return """SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY tconst ORDER BY num_votes DESC,
            CASE WHEN lower(CAST(average_rating AS VARCHAR)) = 'nan' THEN -1 ELSE average_rating END DESC) AS rn
            FROM title_ratings) AS b WHERE rn = 1"""
    return f"SELECT DISTINCT * FROM {layout.table}"


_AFTER_SQL = {
    "title_basics": UPSERT_TITLE_BASICS_SQL,
    "title_ratings": UPSERT_TITLE_RATINGS_SQL,
    "title_crew": UPSERT_TITLE_CREW_SQL,
    "name_basics": UPSERT_NAME_BASICS_SQL,
}


def _change_feed_sql() -> str:
    parts = []
    for layout in FILE_LAYOUTS.values():
        differ = ", ".join(
            f"CASE WHEN CAST(b.{c} AS VARCHAR) IS DISTINCT FROM CAST(a.{c} AS VARCHAR) THEN '{c}' END" if kind == "float"
            else f"CASE WHEN b.{c} IS DISTINCT FROM a.{c} THEN '{c}' END"
            for c, kind in zip(layout.columns, layout.kinds) if c != layout.key
        )
        parts.append(f"""
SELECT '{layout.table}' AS table_name, a.{layout.key} AS id, CASE WHEN b.{layout.key} IS NULL THEN 'added' ELSE 'changed' END AS change,
       CASE WHEN b.{layout.key} IS NOT NULL THEN list_filter([{differ}], lambda x: x IS NOT NULL) END AS changed_columns, a.updated_on
FROM ({_AFTER_SQL[layout.table]}) AS a LEFT JOIN ({_before_sql(layout)}) AS b USING ({layout.key})
WHERE a.updated_on IS NOT NULL""")
    return "SELECT * FROM (" + " UNION ALL ".join(parts) + ") AS feed WHERE changed_columns IS NULL OR len(changed_columns) > 0"


CATALOGUE_CHANGE_FEED_SQL = _change_feed_sql()


# -- changed answers ------------------------------------------------------------------

ANSWER_LAYOUTS = (TITLE_BASICS_FILE, TITLE_RATINGS_FILE, NAME_BASICS_FILE)


def refreshed_answer_changes(before: list[DataFrame], after: list[DataFrame]) -> DataFrame:
    """Rows of the four headline answers that appear or vanish between two catalogues.

    Each catalogue is its title, rating and person table.  The answers before,
    without the vanished rows and with those that appeared, are the answers after.
    """
    changes = bag_changes(answer_rows(headline_answers(*before)), answer_rows(headline_answers(*after)))
    first, *others = ANSWER_COLUMNS
    return changes.select(first, "change", *others)


def refreshed_answer_changes_job(spark: SparkSession, root: str) -> DataFrame:
    """Apply all dumps and compare the answers.

    The answers read the titles eight times, so each table's rows before and
    after are merged once and stored.
    """
    lines = cat.dump_lines(spark, root)
    before, after = [], []
    for layout in ANSWER_LAYOUTS:
        versions = before_and_after(cat.read_table(spark, root, layout.table), load_dump_file(lines, layout), layout)
        stored = cat.write_version(versions, output_path(spark, "refreshed", folder_tag(root), layout.table))
        before.append(stored.where("before IS NOT NULL").select("before.*"))
        after.append(stored.select("after.*"))
    return refreshed_answer_changes(before, after)


REFRESHED_ANSWER_CHANGES_SQL = f"""
WITH {", ".join(f"old_{layout.table} AS ({_before_sql(layout)}), new_{layout.table} AS ({_AFTER_SQL[layout.table]})" for layout in ANSWER_LAYOUTS)},
weighed AS (SELECT *, -1 AS n FROM ({answer_rows_sql("old_title_basics", "old_title_ratings", "old_name_basics")}) AS b
            UNION ALL SELECT *, 1 AS n FROM ({answer_rows_sql("new_title_basics", "new_title_ratings", "new_name_basics")}) AS a),
changed AS (SELECT {", ".join(ANSWER_COLUMNS)}, sum(n) AS n FROM weighed GROUP BY ALL HAVING sum(n) <> 0)
SELECT query, CASE WHEN n > 0 THEN 'appeared' ELSE 'vanished' END AS change, {", ".join(list(ANSWER_COLUMNS)[1:])}
FROM (SELECT *, unnest(range(CAST(abs(n) AS BIGINT))) AS copy FROM changed) AS c
"""
