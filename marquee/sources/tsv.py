"""Reading catalogue tables from tab-separated text files.

The catalogue files are plain TSV with the dump rules of ``marquee.sources.dumps``:
no quoting, ``\\N`` for null, comma-separated lists, trailing empty fields
dropped, header lines ignored.  ``spark.read.csv`` cannot read this format
faithfully (it strips quotes, turns empty fields into nulls and skips blank
lines), so files are read as text and split with column functions.

``read_tsv_table`` fails on the first damaged line by default, naming the
line and the reason; ``validate=False`` skips that check (one extra scan)
for files that were validated already, and ``tsv_damage`` returns every
damaged line with its reason instead of failing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.schemas import FLOAT, INT, LAYOUT_BY_TABLE, LIST, FileLayout
from marquee.sources.dumps import FIELDS, NULL_TOKEN, damage_reason, typed_fields, with_fields


class DamagedLineError(ValueError):
    """A catalogue file holds a line that breaks the format rules."""


def _layout(table: str | FileLayout) -> FileLayout:
    return table if isinstance(table, FileLayout) else LAYOUT_BY_TABLE[table]


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """The lines of the text files at ``path`` (a file, folder or glob), unchanged."""
    return spark.read.option("lineSep", "\n").text(path).withColumnRenamed("value", "line")


def tsv_damage(spark: SparkSession, path: str, table: str | FileLayout) -> DataFrame:
    """Every damaged line of the files at ``path`` with its reason (header lines excluded)."""
    layout = _layout(table)
    line = F.col("line")
    lines = with_fields(read_lines(spark, path).where(line != layout.header))
    return lines.select("line", damage_reason(line, layout, F.col(FIELDS)).alias("reason")).where(
        F.col("reason").isNotNull()
    )


def validate_table(spark: SparkSession, path: str, table: str | FileLayout) -> DataFrame:
    """Lines of a catalogue file with a wrong field count, a missing required value or a bad number."""
    return tsv_damage(spark, path, table)


def read_tsv_table(spark: SparkSession, path: str, table: str | FileLayout, validate: bool = True) -> DataFrame:
    """A catalogue table typed from TSV files, with its declared column names and types."""
    layout = _layout(table)
    if validate:
        bad = tsv_damage(spark, path, layout).first()
        if bad is not None:
            raise DamagedLineError(f"{layout.source_file}: {bad['reason']} in line {bad['line']!r}")
    line, fields = F.col("line"), F.col(FIELDS)
    rows = with_fields(read_lines(spark, path).where(line != layout.header))
    return rows.where(damage_reason(line, layout, fields).isNull()).select(*typed_fields(line, layout, fields))


def _export_field(column: str, kind: str) -> F.Column:
    col = F.col(column)
    if kind == INT:
        text = col.cast("string")
    elif kind == FLOAT:
        text = F.when(F.isnan(col), F.lit("NaN")).otherwise(F.format_string("%.1f", col))
    elif kind == LIST:
        # A lone comma loads as an empty list; an empty last field would be dropped.
        joined = F.concat_ws(",", col)
        text = F.when(col.isNotNull(), F.when(joined == "", ",").otherwise(joined))
    else:
        text = col
    return F.coalesce(text, F.lit(NULL_TOKEN))


def export_lines(table: DataFrame, layout: FileLayout) -> DataFrame:
    """Each row of a catalogue table as one line of its dump file."""
    fields = [_export_field(c, k) for c, k in zip(layout.columns, layout.kinds)]
    return table.select(F.lit(layout.source_file).alias("file"), F.concat_ws("\t", *fields).alias("line"))


def write_tsv_table(df: DataFrame, path: str, table: str | FileLayout) -> None:
    """Write a catalogue table as headerless TSV text files in the dump format."""
    export_lines(df, _layout(table)).select("line").write.mode("overwrite").text(path)
