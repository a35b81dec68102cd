"""TSV files: a written table reads back unchanged, and damaged files are refused."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from marquee.plans import core
from marquee.sources import catalogue as cat
from marquee.sources.dumps import split_list
from marquee.sources.tsv import DamagedLineError, read_tsv_table, tsv_damage, write_tsv_table
from tests.conftest import rows_of


def _plain(df):
    """Rows whose text survives the format: no tabs, line breaks or lone null tokens."""
    cond = F.lit(True)
    for field in df.schema.fields:
        if field.dataType.simpleString() == "string":
            c = F.col(field.name)
            cond = cond & (c.isNull() | (~c.contains("\t") & ~c.contains("\n") & ~c.contains("\r") & (c != "\\N")))
    return df.where(cond)


def _representable(df):
    """Rows whose lists survive the format, which drops empty elements at the end of a list."""
    lists = [f.name for f in df.schema.fields if f.dataType.simpleString().startswith("array")]
    keep = F.lit(True)
    for c in lists:
        keep = keep & (F.col(c).isNull() | (F.size(c) == 0) | (F.element_at(c, -1) != ""))
    # NaN is written as 'NaN', which is not a valid rating on reading.
    for f in df.schema.fields:
        if f.dataType.simpleString() == "float":
            keep = keep & ~F.isnan(f.name)
    return df.where(keep)


@pytest.mark.parametrize("table", ["title_basics", "title_ratings", "title_crew", "name_basics"])
def test_round_trip(spark, odd, table):
    original = _representable(_plain(cat.read_table(spark, odd, table)))
    folder = tempfile.mkdtemp(prefix="tsv-")
    path = os.path.join(folder, table)
    write_tsv_table(original, path, table)
    back = read_tsv_table(spark, path, table)
    assert back.columns == original.columns
    assert rows_of(back) == rows_of(original)


@pytest.mark.parametrize("folder", ["sf0001", "odd"])
def test_answers_from_files_match_those_from_the_tables(spark, folder, request):
    root = request.getfixturevalue(folder)
    titles, ratings, people = (cat.read_table(spark, root, table) for table in ("title_basics", "title_ratings", "name_basics"))
    # The format loses empty elements at the end of a list.
    titles = titles.withColumn("genres", F.when(F.col("genres").isNotNull(), split_list(F.concat_ws(",", "genres"))))
    found = core.answers_from_files_job(spark, root)
    assert found.columns == list(core.ANSWER_COLUMNS)
    assert rows_of(found) == rows_of(core.answer_rows(core.headline_answers(titles, ratings, people)))


def test_damaged_file_is_refused_with_the_line(spark):
    folder = tempfile.mkdtemp(prefix="tsv-bad-")
    path = os.path.join(folder, "ratings.tsv")
    with open(path, "w", encoding="utf-8", newline="") as out:
        # Made-up rating lines: one good, one with a bad vote count.
        out.write("tt1\t7.0\t10\ntt2\t7.0\t1x\n")
    with pytest.raises(DamagedLineError, match="bad_number"):
        read_tsv_table(spark, path, "title_ratings")
    assert [tuple(r) for r in tsv_damage(spark, path, "title_ratings").collect()] == [("tt2\t7.0\t1x", "bad_number")]
    assert [tuple(r) for r in read_tsv_table(spark, path, "title_ratings", validate=False).collect()] == [
        ("tt1", 7.0, 10)
    ]


def test_table_rewritten_from_itself(spark, sf0001):
    folder = tempfile.mkdtemp(prefix="inplace-")
    path = os.path.join(folder, "ratings")
    original = cat.read_table(spark, sf0001, "title_ratings")
    cat.write_table(original, path)
    current = spark.read.parquet(path)
    bumped = current.withColumn("num_votes", F.col("num_votes") + 1)
    back = cat.write_table(bumped, path)
    assert rows_of(back) == rows_of(original.withColumn("num_votes", F.col("num_votes") + 1))
