"""Declared schemas of the catalogue tables and of the raw dump lines.

The catalogue is never inferred: every read passes one of these schemas.  The
``FileLayout`` objects describe the tab-separated dump files: their header line,
the column order, which fields are required and how each field is typed.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

STRING_LIST = T.ArrayType(T.StringType())

TITLE_BASICS = T.StructType(
    [
        T.StructField("tconst", T.StringType(), False),
        T.StructField("title_type", T.StringType()),
        T.StructField("primary_title", T.StringType()),
        T.StructField("original_title", T.StringType()),
        T.StructField("is_adult", T.IntegerType(), False),
        T.StructField("start_year", T.IntegerType()),
        T.StructField("end_year", T.IntegerType()),
        T.StructField("runtime_minutes", T.IntegerType()),
        T.StructField("genres", STRING_LIST),
    ]
)

TITLE_RATINGS = T.StructType(
    [
        T.StructField("tconst", T.StringType(), False),
        T.StructField("average_rating", T.FloatType(), False),
        T.StructField("num_votes", T.IntegerType(), False),
    ]
)

TITLE_CREW = T.StructType(
    [
        T.StructField("tconst", T.StringType(), False),
        T.StructField("directors", STRING_LIST),
        T.StructField("writers", STRING_LIST),
    ]
)

NAME_BASICS = T.StructType(
    [
        T.StructField("nconst", T.StringType(), False),
        T.StructField("primary_name", T.StringType()),
        T.StructField("birth_year", T.IntegerType()),
        T.StructField("death_year", T.IntegerType()),
        T.StructField("primary_profession", STRING_LIST),
        T.StructField("known_for_titles", STRING_LIST),
    ]
)

TITLE_EPISODE = T.StructType(
    [
        T.StructField("tconst", T.StringType(), False),
        T.StructField("parent_tconst", T.StringType()),
        T.StructField("season_number", T.IntegerType()),
        T.StructField("episode_number", T.IntegerType()),
    ]
)

DUMP_LINES = T.StructType(
    [
        T.StructField("source_file", T.StringType(), False),
        T.StructField("dump_date", T.DateType(), False),
        T.StructField("line_no", T.LongType(), False),
        T.StructField("landed_at", T.TimestampType(), False),
        T.StructField("line", T.StringType(), False),
    ]
)

CATALOGUE_SCHEMAS = {
    "title_basics": TITLE_BASICS,
    "title_ratings": TITLE_RATINGS,
    "title_crew": TITLE_CREW,
    "name_basics": NAME_BASICS,
    "title_episode": TITLE_EPISODE,
    "dump_lines": DUMP_LINES,
}

# How a dump field is decoded: free text, a required id, a 32-bit integer,
# a float, or a comma-separated list.
TEXT, INT, FLOAT, LIST = "text", "int", "float", "list"


@dataclass(frozen=True)
class FileLayout:
    """One tab-separated dump file: where it lands and how its fields parse."""

    source_file: str
    table: str
    header: str
    columns: tuple[str, ...]
    kinds: tuple[str, ...]
    required: tuple[str, ...]
    key: str

    @property
    def width(self) -> int:
        return len(self.columns)

    @property
    def schema(self) -> T.StructType:
        return CATALOGUE_SCHEMAS[self.table]

    @property
    def number_columns(self) -> tuple[str, ...]:
        return tuple(c for c, k in zip(self.columns, self.kinds) if k in (INT, FLOAT))


# The four dump files.  Headers are the files' first lines, with the
# camel-case column names the dumps use.
TITLE_BASICS_FILE = FileLayout(
    source_file="title.basics.tsv",
    table="title_basics",
    header="tconst\ttitleType\tprimaryTitle\toriginalTitle\tisAdult\tstartYear\tendYear\truntimeMinutes\tgenres",
    columns=tuple(f.name for f in TITLE_BASICS.fields),
    kinds=(TEXT, TEXT, TEXT, TEXT, INT, INT, INT, INT, LIST),
    required=("tconst", "is_adult"),
    key="tconst",
)

TITLE_RATINGS_FILE = FileLayout(
    source_file="title.ratings.tsv",
    table="title_ratings",
    header="tconst\taverageRating\tnumVotes",
    columns=tuple(f.name for f in TITLE_RATINGS.fields),
    kinds=(TEXT, FLOAT, INT),
    required=("tconst", "average_rating", "num_votes"),
    key="tconst",
)

TITLE_CREW_FILE = FileLayout(
    source_file="title.crew.tsv",
    table="title_crew",
    header="tconst\tdirectors\twriters",
    columns=tuple(f.name for f in TITLE_CREW.fields),
    kinds=(TEXT, LIST, LIST),
    required=("tconst",),
    key="tconst",
)

NAME_BASICS_FILE = FileLayout(
    source_file="name.basics.tsv",
    table="name_basics",
    header="nconst\tprimaryName\tbirthYear\tdeathYear\tprimaryProfession\tknownForTitles",
    columns=tuple(f.name for f in NAME_BASICS.fields),
    kinds=(TEXT, TEXT, INT, INT, LIST, LIST),
    required=("nconst",),
    key="nconst",
)

FILE_LAYOUTS = {
    layout.source_file: layout
    for layout in (TITLE_BASICS_FILE, TITLE_RATINGS_FILE, TITLE_CREW_FILE, NAME_BASICS_FILE)
}
LAYOUT_BY_TABLE = {layout.table: layout for layout in FILE_LAYOUTS.values()}
