"""Small hand-built catalogue tables for the tests.

Rows are written as TSV-like tuples: ``None`` is null and lists are Python
lists.  All ids, titles and names are made up for the tests.
"""

from __future__ import annotations

from marquee.schemas import NAME_BASICS, TITLE_BASICS, TITLE_CREW, TITLE_RATINGS


def _split(value):
    return None if value is None else value.split(",")


def titles(spark, rows):
    data = [
        (t, ty, pt, ot, ad, sy, ey, rt, _split(g)) for t, ty, pt, ot, ad, sy, ey, rt, g in rows
    ]
    return spark.createDataFrame(data, TITLE_BASICS)


def ratings(spark, rows):
    return spark.createDataFrame([(t, float(r), v) for t, r, v in rows], TITLE_RATINGS)


def crew(spark, rows):
    return spark.createDataFrame([(t, _split(d), _split(w)) for t, d, w in rows], TITLE_CREW)


def people(spark, rows):
    data = [(n, pn, by, dy, _split(pp), _split(kf)) for n, pn, by, dy, pp, kf in rows]
    return spark.createDataFrame(data, NAME_BASICS)


# A small made-up catalogue: two rated films of the nineties, later series and one film without a genre.
EXAMPLE_TITLES = [
    ("f10", "movie", "Harbour Lights", "Luces", 0, 1994, None, 90, "Crime,Romance"),
    ("f20", "movie", "The Long Orchard", None, 0, 1997, None, 120, "Romance"),
    ("f30", "tvSeries", "Tidewater", None, 0, 2012, 2015, 45, "Crime"),
    ("f40", "tvSeries", "Glass Hours", None, 0, 2016, None, 30, None),
    ("f50", "movie", "Nine Bells", None, 0, 2021, None, None, "Crime,Romance"),
]
EXAMPLE_RATINGS = [("f10", 8.4, 730000), ("f20", 7.1, 910000)]
EXAMPLE_PEOPLE = [
    ("a1", "Ines Calder", 1970, None, "writer", "f30,f40,f50"),
    ("a2", "Tomas Reed", None, None, "actor,director", "f10,f50"),
    ("a3", "Odile Marsh", None, None, None, "f20,f40,f30"),
]

# Edge rows: zero and null runtimes, non-movies, bound years, rating ties,
# repeated names, unrated titles, repeated and dangling known-for ids.
EDGE_TITLES = [
    ("e01", "movie", "Alpha", None, 0, 1990, None, 0, "Drama"),
    ("e02", "movie", "Alpha", None, 0, 2018, None, 100, "Drama,Comedy"),
    ("e03", "movie", "Late", None, 0, 2019, None, None, "Comedy"),
    ("e04", "movie", "Zulu", None, 0, 1900, None, 1, "Drama"),
    ("e05", "movie", "alpha", None, 0, 1909, None, None, "Drama"),
    ("e06", "movie", "Century", None, 0, 2000, None, None, "Drama"),
    ("e07", "tvMovie", "Tele", None, 0, 2010, None, 51, "Comedy"),
    ("e08", "short", "Brief", None, 0, 2021, None, 7, None),
    ("e09", "movie", "Future", None, 0, 2022, None, None, None),
    ("e10", "movie", None, None, 0, 1995, None, None, "Drama"),
    ("e11", "movie", "Unrated", None, 0, 1955, None, None, "Western"),
    ("e12", "movie", "Zero", None, 0, 1965, None, None, "Horror"),
]
EDGE_RATINGS = [
    ("e01", 7.5, 500000),
    ("e02", 9.0, 600000),
    ("e03", 9.0, 600000),
    ("e04", 8.0, 10),
    ("e05", 8.0, 10),
    ("e06", 9.9, 499999),
    ("e07", 9.9, 900000),
    ("e10", 10.0, 900000),
    ("e12", 0.0, 5),
]
EDGE_PEOPLE = [
    ("p1", "Sam", None, None, None, "e07,e08"),
    ("p2", "Sam", None, None, None, "e02,e03"),
    ("p3", "Twice", None, None, None, "e02,e02"),
    ("p4", "Once", None, None, None, "e08,e09,e99"),
    ("p5", None, None, None, None, "e02,e03"),
    ("p6", "Nobody", None, None, None, None),
]
