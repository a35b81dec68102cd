"""Parsing and validating the raw tab-separated lines of the weekly dumps.

Each dump line is one row of one of the four catalogue files.  The rules:

* fields are separated by tabs, with no quoting or escaping;
* trailing empty fields are dropped before the fields are counted, so extra
  trailing tabs pass while a missing last field fails (an empty line is one
  empty field);
* a field that is exactly ``\\N`` is null, an empty field stays ``''`` and
  text is otherwise kept byte for byte, a trailing carriage return included;
* integers are an optional sign and ASCII digits within the 32-bit range;
  ratings are an optional sign, ASCII digits and at most one decimal point
  with digits on at least one side, read as the nearest 32-bit float;
* lists are comma-separated and keep order, repeats and inner empty
  elements; trailing empty elements are dropped;
* a line equal to its file's header is neither data nor damage.

A damaged line gets the first matching reason of ``field_count``,
``missing_required`` and ``bad_number``.  Everything here is expressed with
built-in column functions, so the whole parse runs inside whole-stage codegen.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.schemas import FILE_LAYOUTS, FLOAT, INT, LIST, STRING_LIST, FileLayout

NULL_TOKEN = "\\N"

# Patterns are anchored with \A and \z: Java's ``$`` would also match before a
# trailing carriage return, which must make a number invalid.
INT_PATTERN = r"\A[+-]?[0-9]+\z"
FLOAT_PATTERN = r"\A[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)\z"

FIELD_COUNT, MISSING_REQUIRED, BAD_NUMBER = "field_count", "missing_required", "bad_number"

# The key of one dump line and the columns describing one line.
LINE_KEY = ["source_file", "dump_date", "line_no"]


def split_fields(line: Column) -> Column:
    """Tab-split a line after dropping its trailing empty fields."""
    return F.split(F.regexp_replace(line, r"\t+\z", ""), "\t", -1)


FIELDS = "_fields"


def with_fields(lines: DataFrame) -> DataFrame:
    """Add the split fields of ``line`` as column ``_fields``, computed once per row.

    The field checks refer to the fields a dozen times.  Produced by a
    generator (``inline`` of a one-element array), the column cannot be
    substituted back into the filters above it, so every line is split once
    instead of once per check.
    """
    return lines.select("*", F.inline(F.array(F.struct(split_fields(F.col("line")).alias(FIELDS)))))


def split_list(field: Column) -> Column:
    """Comma-split a list field, dropping trailing empty elements."""
    trimmed = F.regexp_replace(field, r",+\z", "")
    return F.when(trimmed == "", F.array().cast(STRING_LIST)).otherwise(F.split(trimmed, ",", -1))


def is_int(field: Column) -> Column:
    return field.rlike(INT_PATTERN) & field.try_cast("int").isNotNull()


def is_float(field: Column) -> Column:
    return field.rlike(FLOAT_PATTERN) & field.try_cast("float").isNotNull()


def _field(fields: Column, layout: FileLayout, column: str) -> Column:
    return F.get(fields, layout.columns.index(column))


def damage_reason(line: Column, layout: FileLayout, fields: Column | None = None) -> Column:
    """The reason a line of ``layout``'s file is damaged, or null when it is valid.

    ``fields`` may pass the line's already split fields (``split_fields``).
    """
    fields = split_fields(line) if fields is None else fields
    missing = reduce(
        lambda a, b: a | b, [_field(fields, layout, c) == NULL_TOKEN for c in layout.required]
    )
    bad_numbers = []
    for column, kind in zip(layout.columns, layout.kinds):
        if kind not in (INT, FLOAT):
            continue
        value = _field(fields, layout, column)
        valid = is_int(value) if kind == INT else is_float(value)
        bad_numbers.append((value != NULL_TOKEN) & ~valid)
    bad = reduce(lambda a, b: a | b, bad_numbers) if bad_numbers else F.lit(False)
    return (
        F.when(F.size(fields) != layout.width, F.lit(FIELD_COUNT))
        .when(missing, F.lit(MISSING_REQUIRED))
        .when(bad, F.lit(BAD_NUMBER))
    )


def typed_fields(line: Column, layout: FileLayout, fields: Column | None = None) -> list[Column]:
    """The typed columns of a valid line, named and typed as the catalogue table."""
    fields = split_fields(line) if fields is None else fields
    out = []
    for column, kind, field in zip(layout.columns, layout.kinds, layout.schema.fields):
        raw = _field(fields, layout, column)
        if kind == INT:
            value = raw.try_cast("int")
        elif kind == FLOAT:
            value = raw.try_cast("float")
        elif kind == LIST:
            value = split_list(raw)
        else:
            value = raw
        out.append(F.when(raw == NULL_TOKEN, F.lit(None)).otherwise(value).cast(field.dataType).alias(column))
    return out


def distinct_lines(lines: DataFrame) -> DataFrame:
    """One row per dump line (source_file, dump_date, line_no) with its first arrival.

    Repeated deliveries of a line carry the same text, so the text is part of
    the grouping key; that keeps the aggregate a hash aggregate with map-side
    partial counts, which absorbs hot lines before the shuffle.
    """
    return lines.groupBy(*LINE_KEY, "line").agg(
        F.min("landed_at").alias("first_landed_at"),
        F.count(F.lit(1)).cast("int").alias("deliveries"),
    )


def classify_lines(lines: DataFrame, keep_unknown: bool = False) -> DataFrame:
    """Add ``is_header``, ``reason`` and the split ``_fields`` to dump lines of the four known files.

    Lines of other files drop out, or stay with neither set if ``keep_unknown``.
    """
    layouts = list(FILE_LAYOUTS.values())
    source = F.col("source_file")
    header = reduce(
        lambda acc, lay: acc.when(source == lay.source_file, F.col("line") == lay.header),
        layouts[1:],
        F.when(source == layouts[0].source_file, F.col("line") == layouts[0].header),
    )
    fields = F.col(FIELDS)
    reason = reduce(
        lambda acc, lay: acc.when(source == lay.source_file, damage_reason(F.col("line"), lay, fields)),
        layouts[1:],
        F.when(source == layouts[0].source_file, damage_reason(F.col("line"), layouts[0], fields)),
    )
    known = source.isin([lay.source_file for lay in layouts])
    return (
        with_fields(lines if keep_unknown else lines.where(known))
        .withColumn("is_header", header)
        .withColumn("reason", F.when(~F.col("is_header"), reason))
    )


def validate_dump_lines(lines: DataFrame) -> DataFrame:
    """Every damaged line of the four files, once per line, with its reason."""
    unique = lines.select(*LINE_KEY, "line").distinct()
    return (
        classify_lines(unique)
        .where(F.col("reason").isNotNull())
        .select(*LINE_KEY, "line", "reason")
    )


def load_dump_file(lines: DataFrame, layout: FileLayout, keep_repeats: bool = False) -> DataFrame:
    """Typed rows of the valid, non-header lines of one dump file.

    One row per (dump_date, line_no): a line delivered twice gives one row,
    or two with ``keep_repeats``, which moves no lines.
    """
    unique = lines.where(F.col("source_file") == layout.source_file).select("dump_date", "line_no", "line")
    if not keep_repeats:
        unique = unique.distinct()
    line, fields = F.col("line"), F.col(FIELDS)
    split = with_fields(unique.where(line != layout.header))
    return split.where(damage_reason(line, layout, fields).isNull()).select(
        "dump_date", "line_no", *typed_fields(line, layout, fields)
    )
