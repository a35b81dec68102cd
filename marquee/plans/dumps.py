"""Jobs over the weekly dumps: loading, validation, deduplication and arrival report.

The dump lines arrive as one table of raw lines (``dump_lines``).  These jobs
turn them into typed rows per file, quarantine damaged lines with a reason,
collapse repeated deliveries and report how each dump arrived.  Jobs whose
result is a table write it below the session's output root.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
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
from marquee.session import folder_tag, output_path
from marquee.sources import catalogue as cat
from marquee.sources.dumps import (
    LINE_KEY,
    classify_lines,
    distinct_lines,
    load_dump_file,
    validate_dump_lines,
)


# -- typed loads ------------------------------------------------------------------

def load_file_job(spark: SparkSession, root: str, layout: FileLayout) -> DataFrame:
    """Parse one file's dump lines into typed rows and write them as a table."""
    rows = load_dump_file(cat.dump_lines(spark, root), layout)
    return cat.write_table(rows, output_path(spark, "loaded", folder_tag(root), layout.table))


def load_title_basics_job(spark: SparkSession, root: str) -> DataFrame:
    return load_file_job(spark, root, TITLE_BASICS_FILE)


def load_title_ratings_job(spark: SparkSession, root: str) -> DataFrame:
    return load_file_job(spark, root, TITLE_RATINGS_FILE)


def load_title_crew_job(spark: SparkSession, root: str) -> DataFrame:
    return load_file_job(spark, root, TITLE_CREW_FILE)


def load_name_basics_job(spark: SparkSession, root: str) -> DataFrame:
    return load_file_job(spark, root, NAME_BASICS_FILE)


def validate_dump_lines_job(spark: SparkSession, root: str) -> DataFrame:
    """Quarantine every damaged line of the four files, with its reason."""
    damaged = validate_dump_lines(cat.dump_lines(spark, root))
    return cat.write_table(damaged, output_path(spark, "quarantine", folder_tag(root), "dump_lines"))


def _sql_checks(layout: FileLayout) -> tuple[str, str, str]:
    """SQL for the damage reason and the typed columns of one file's lines."""
    fields = "string_split(regexp_replace(line, '\\t+\\z', ''), chr(9))"
    idx = {c: i + 1 for i, c in enumerate(layout.columns)}
    missing = " OR ".join(f"fs[{idx[c]}] = '\\N'" for c in layout.required)
    bad = []
    typed = []
    for column, kind in zip(layout.columns, layout.kinds):
        f = f"fs[{idx[column]}]"
        if kind == INT:
            bad.append(f"({f} <> '\\N' AND NOT (regexp_full_match({f}, '[+-]?[0-9]+') "
                       f"AND TRY_CAST({f} AS INTEGER) IS NOT NULL))")
            value = f"TRY_CAST({f} AS INTEGER)"
        elif kind == FLOAT:
            bad.append(f"({f} <> '\\N' AND NOT (regexp_full_match({f}, '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)') "
                       f"AND TRY_CAST({f} AS FLOAT) IS NOT NULL))")
            value = f"TRY_CAST({f} AS FLOAT)"
        elif kind == LIST:
            trimmed = f"regexp_replace({f}, ',+\\z', '')"
            value = f"CASE WHEN {trimmed} = '' THEN []::VARCHAR[] ELSE string_split({trimmed}, ',') END"
        else:
            value = f
        typed.append(f"CASE WHEN {f} = '\\N' THEN NULL ELSE {value} END AS {column}")
    bad_sql = " OR ".join(bad) if bad else "FALSE"
    reason = (
        f"CASE WHEN len(fs) <> {layout.width} THEN 'field_count' "
        f"WHEN {missing} THEN 'missing_required' WHEN {bad_sql} THEN 'bad_number' END"
    )
    return fields, reason, ", ".join(typed)


def dump_file_sql(layout: FileLayout) -> str:
    fields, reason, typed = _sql_checks(layout)
    return f"""
WITH u AS (SELECT DISTINCT dump_date, line_no, line FROM dump_lines WHERE source_file = '{layout.source_file}'),
     f AS (SELECT *, {fields} AS fs FROM u WHERE line <> '{layout.header}')
SELECT dump_date, line_no, {typed} FROM f WHERE ({reason}) IS NULL
"""


def _validate_sql() -> str:
    parts = []
    for layout in FILE_LAYOUTS.values():
        fields, reason, _ = _sql_checks(layout)
        parts.append(f"""
SELECT source_file, dump_date, line_no, line, {reason} AS reason
FROM (SELECT *, {fields} AS fs FROM (SELECT DISTINCT source_file, dump_date, line_no, line FROM dump_lines
      WHERE source_file = '{layout.source_file}') AS u WHERE line <> '{layout.header}') AS f""")
    return "SELECT * FROM (" + " UNION ALL ".join(parts) + ") AS v WHERE reason IS NOT NULL"


# The same parsing rules stated in SQL, generated from the file layouts.
LOAD_TITLE_BASICS_SQL = dump_file_sql(TITLE_BASICS_FILE)
LOAD_TITLE_RATINGS_SQL = dump_file_sql(TITLE_RATINGS_FILE)
LOAD_TITLE_CREW_SQL = dump_file_sql(TITLE_CREW_FILE)
LOAD_NAME_BASICS_SQL = dump_file_sql(NAME_BASICS_FILE)
VALIDATE_DUMP_LINES_SQL = _validate_sql()


# -- repeated deliveries and arrival ---------------------------------------------

def dedupe_dump_lines(lines: DataFrame) -> DataFrame:
    """One row per dump line with its first arrival and number of deliveries."""
    return distinct_lines(lines).select(
        *LINE_KEY, "first_landed_at", "deliveries", "line"
    )


def dedupe_dump_lines_job(spark: SparkSession, root: str) -> DataFrame:
    deduped = dedupe_dump_lines(cat.dump_lines(spark, root))
    return cat.write_table(deduped, output_path(spark, "deduped", folder_tag(root), "dump_lines"))


DEDUPE_DUMP_LINES_SQL = """
SELECT source_file, dump_date, line_no, min(landed_at) AS first_landed_at,
       CAST(count(*) AS INT) AS deliveries, line
FROM dump_lines GROUP BY source_file, dump_date, line_no, line
"""


def dump_arrival_report(lines: DataFrame, late_after_days: int = 7) -> DataFrame:
    """Per dump and file: deliveries, distinct and repeated lines, damage and lateness.

    A line is late when its first delivery lands on or after the next dump's
    date (``late_after_days`` after its own), which starts at midnight UTC.
    Files without a known layout are reported too, with no damaged lines.
    """
    per_line = lines.groupBy(*LINE_KEY, "line").agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.min("landed_at").alias("first_landed_at"),
        F.max("landed_at").alias("last_landed_at"),
    )
    classified = classify_lines(per_line, keep_unknown=True)
    late = F.unix_seconds("first_landed_at") >= (F.unix_date("dump_date") + late_after_days) * 86400
    return classified.groupBy("dump_date", "source_file").agg(
        F.sum("deliveries").alias("deliveries"),
        F.count(F.lit(1)).alias("distinct_lines"),
        (F.sum("deliveries") - F.count(F.lit(1))).alias("repeated_deliveries"),
        F.count("reason").alias("damaged_lines"),
        F.count(F.when(late, 1)).alias("late_lines"),
        F.min("first_landed_at").alias("first_landed_at"),
        F.max("last_landed_at").alias("last_landed_at"),
    )


def dump_arrival_report_job(spark: SparkSession, root: str) -> DataFrame:
    return dump_arrival_report(cat.dump_lines(spark, root))


DUMP_ARRIVAL_REPORT_SQL = f"""
WITH per_line AS (
  SELECT source_file, dump_date, line_no, line, count(*) AS deliveries,
         min(landed_at) AS first_landed_at, max(landed_at) AS last_landed_at
  FROM dump_lines GROUP BY source_file, dump_date, line_no, line),
damaged AS ({VALIDATE_DUMP_LINES_SQL})
SELECT p.dump_date, p.source_file, sum(deliveries)::BIGINT AS deliveries, count(*) AS distinct_lines,
       (sum(deliveries) - count(*))::BIGINT AS repeated_deliveries,
       count(d.reason) AS damaged_lines,
       count(*) FILTER (WHERE p.first_landed_at >= timezone('UTC', p.dump_date + INTERVAL 7 DAY)) AS late_lines,
       min(p.first_landed_at) AS first_landed_at, max(p.last_landed_at) AS last_landed_at
FROM per_line p LEFT JOIN damaged d USING (source_file, dump_date, line_no)
GROUP BY p.dump_date, p.source_file
"""
