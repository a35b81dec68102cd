"""Genre, year and type breakdowns of the catalogue.

Runtime statistics and percentiles, rating bands, genre pairs, yearly counts
with shares, running totals, moving averages and growth, roll-ups and cubes,
series run lengths.  Windows run only over already-aggregated rows (one per
genre and year, or per genre and distinct value), never over raw titles, so a
genre holding a large share of the catalogue never lands whole in one task.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marquee.functions.facts import distinct_titles, per_genre, rated_titles
from marquee.functions.ratings import BEST_RATING_SQL
from marquee.operators.filters import filter_complete_rows, rating_is_number
from marquee.operators.reshape import decade_start, explode_genres
from marquee.sources import catalogue as cat


def _titles(spark, root):
    return cat.title_basics(spark, root)


def _titles_ratings(spark, root):
    return cat.title_basics(spark, root), cat.title_ratings(spark, root)


# -- runtime --------------------------------------------------------------------------

def genre_runtime_stats_by_type(titles: DataFrame) -> DataFrame:
    """Runtime count, mean, minimum and maximum per (title_type, genre), every row counting."""
    rows = filter_complete_rows(titles, "genres", "runtime_minutes", "title_type")
    exploded = explode_genres(rows, "title_type", "runtime_minutes")
    return exploded.groupBy("title_type", "genre").agg(
        F.count(F.lit(1)).alias("titles"),
        F.avg("runtime_minutes").alias("avg_runtime"),
        F.min("runtime_minutes").alias("min_runtime"),
        F.max("runtime_minutes").alias("max_runtime"),
    )


def genre_runtime_stats_by_type_job(spark: SparkSession, root: str) -> DataFrame:
    return genre_runtime_stats_by_type(_titles(spark, root))


GENRE_RUNTIME_STATS_BY_TYPE_SQL = """
SELECT title_type, genre, count(*) AS titles, avg(runtime_minutes) AS avg_runtime,
       min(runtime_minutes) AS min_runtime, max(runtime_minutes) AS max_runtime
FROM (SELECT title_type, runtime_minutes, unnest(genres) AS genre FROM title_basics
      WHERE genres IS NOT NULL AND runtime_minutes IS NOT NULL AND title_type IS NOT NULL) AS g
GROUP BY title_type, genre
"""


def _runtime_values(titles: DataFrame) -> DataFrame:
    rows = filter_complete_rows(titles, "genres", "runtime_minutes")
    return explode_genres(rows, "runtime_minutes")


def nearest_rank_percentiles(values: DataFrame, key: str, value: str, percentiles: dict[str, Fraction]) -> DataFrame:
    """Exact nearest-rank percentiles per key: v_k with k = ceil(p * n), at least 1.

    Values are first counted per (key, value) - a runtime repeats across many
    titles, so this shrinks the data to the distinct values before the window
    that accumulates ranks.  Ranks are computed in exact integer arithmetic.
    """
    counts = values.groupBy(key, value).agg(F.count(F.lit(1)).alias("_n"))
    running = Window.partitionBy(key).orderBy(value).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    whole = Window.partitionBy(key)
    ranked = counts.select(
        key, value,
        F.sum("_n").over(running).alias("_upto"),
        (F.sum("_n").over(running) - F.col("_n")).alias("_before"),
        F.sum("_n").over(whole).alias("_total"),
    )
    picks = []
    for name, p in percentiles.items():
        p = Fraction(p)
        k = F.greatest(F.lit(1), F.expr(f"(_total * {p.numerator} + {p.denominator - 1}) div {p.denominator}"))
        picks.append(F.min(F.when((F.col("_before") < k) & (F.col("_upto") >= k), F.col(value))).alias(name))
    return ranked.groupBy(key).agg(F.max("_total").alias("values_n"), *picks)


def runtime_percentiles_by_genre(titles: DataFrame) -> DataFrame:
    """Exact median and 90th percentile (nearest rank) of runtime per genre."""
    out = nearest_rank_percentiles(
        _runtime_values(titles), "genre", "runtime_minutes",
        {"median_runtime": Fraction(1, 2), "p90_runtime": Fraction(9, 10)},
    )
    return out.select("genre", "values_n", "median_runtime", "p90_runtime")


def runtime_percentiles_by_genre_job(spark: SparkSession, root: str) -> DataFrame:
    return runtime_percentiles_by_genre(_titles(spark, root))


RUNTIME_PERCENTILES_BY_GENRE_SQL = """
WITH v AS (SELECT unnest(genres) AS genre, runtime_minutes AS r FROM title_basics
           WHERE genres IS NOT NULL AND runtime_minutes IS NOT NULL),
     o AS (SELECT genre, r, row_number() OVER (PARTITION BY genre ORDER BY r) AS k,
                  count(*) OVER (PARTITION BY genre) AS n FROM v)
SELECT genre, max(n) AS values_n,
       max(r) FILTER (WHERE k = greatest(1, (n * 1 + 1) // 2)) AS median_runtime,
       max(r) FILTER (WHERE k = greatest(1, (n * 9 + 9) // 10)) AS p90_runtime
FROM o GROUP BY genre
"""


def approx_runtime_quantiles_by_genre(titles: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate quartiles and 99th percentile of runtime per genre.

    ``percentile_approx`` keeps a mergeable quantile summary per genre with
    rank error about ``1 / accuracy`` of the count; the default keeps it far
    inside one percent.  Every returned value occurs among the genre's runtimes.
    """
    values = _runtime_values(titles)
    q = F.percentile_approx("runtime_minutes", [0.25, 0.5, 0.75, 0.99], accuracy)
    return values.groupBy("genre").agg(F.count(F.lit(1)).alias("values_n"), q.alias("_q")).select(
        "genre", "values_n",
        F.col("_q")[0].alias("q25"), F.col("_q")[1].alias("q50"),
        F.col("_q")[2].alias("q75"), F.col("_q")[3].alias("q99"),
    )


def approx_runtime_quantiles_by_genre_job(spark: SparkSession, root: str) -> DataFrame:
    return approx_runtime_quantiles_by_genre(_titles(spark, root))


# -- ratings -------------------------------------------------------------------------

def rating_histogram_by_type(titles: DataFrame, ratings: DataFrame) -> DataFrame:
    """Rated (title row, rating row) pairs per title type and whole-point band 1-9."""
    pairs = titles.select("tconst", "title_type").join(
        ratings.where(rating_is_number()).select("tconst", "average_rating", "num_votes"), "tconst"
    )
    band = F.least(F.floor("average_rating"), F.lit(9)).cast("int")
    return pairs.groupBy("title_type", band.alias("band")).agg(
        F.count(F.lit(1)).alias("pairs"), F.sum("num_votes").cast("bigint").alias("votes")
    )


def rating_histogram_by_type_job(spark: SparkSession, root: str) -> DataFrame:
    return rating_histogram_by_type(*_titles_ratings(spark, root))


RATING_HISTOGRAM_BY_TYPE_SQL = """
SELECT title_type, CAST(least(floor(average_rating), 9) AS INT) AS band, count(*) AS pairs,
       CAST(sum(num_votes) AS BIGINT) AS votes
FROM title_basics JOIN title_ratings USING (tconst)
WHERE NOT lower(CAST(average_rating AS VARCHAR)) = 'nan'
GROUP BY 1, 2
"""


def vote_weighted_genre_rating(titles: DataFrame, ratings: DataFrame) -> DataFrame:
    """Per genre: titles, plain mean rating, vote-weighted mean rating, total votes."""
    facts = per_genre(rated_titles(titles, ratings, ["genres"], required=("genres",)))
    r = F.col("average_rating").cast("double")
    return facts.groupBy("genre").agg(
        F.count(F.lit(1)).alias("titles"),
        F.avg(r).alias("plain_mean"),
        F.try_divide(F.sum(r * F.col("num_votes")), F.sum("num_votes")).alias("weighted_mean"),
        F.sum("num_votes").cast("bigint").alias("total_votes"),
    )


def vote_weighted_genre_rating_job(spark: SparkSession, root: str) -> DataFrame:
    return vote_weighted_genre_rating(*_titles_ratings(spark, root))


VOTE_WEIGHTED_GENRE_RATING_SQL = f"""
WITH f AS (SELECT DISTINCT t.tconst, unnest(list_distinct(t.genres)) AS genre, r.average_rating, r.num_votes
           FROM (SELECT DISTINCT tconst, genres FROM title_basics WHERE genres IS NOT NULL) AS t
           JOIN ({BEST_RATING_SQL}) AS r USING (tconst))
SELECT genre, count(*) AS titles, avg(average_rating::DOUBLE) AS plain_mean,
       sum(average_rating::DOUBLE * num_votes) / sum(num_votes) AS weighted_mean,
       CAST(sum(num_votes) AS BIGINT) AS total_votes
FROM f GROUP BY genre
"""


def rating_vote_correlation_by_genre(titles: DataFrame, ratings: DataFrame, min_facts: int = 3) -> DataFrame:
    """Per genre with enough facts: sample Pearson correlation of rating and log10(votes).

    It is put together from covariance and deviations, as ``corr`` fails in ANSI
    mode where all ratings or all votes of a genre are equal.
    """
    facts = per_genre(rated_titles(titles, ratings, ["genres"], required=("genres",)))
    x = F.col("average_rating").cast("double")
    y = F.log10("num_votes")
    out = facts.groupBy("genre").agg(
        F.count(F.lit(1)).alias("facts"),
        F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y)).alias("_r"),
        (F.min(x) == F.max(x)).alias("_flat_x"),
        (F.min("num_votes") == F.max("num_votes")).alias("_flat_y"),
    )
    return out.where(F.col("facts") >= min_facts).select(
        "genre", "facts", F.when(~F.col("_flat_x") & ~F.col("_flat_y"), F.col("_r")).alias("pearson")
    )


def rating_vote_correlation_by_genre_job(spark: SparkSession, root: str) -> DataFrame:
    return rating_vote_correlation_by_genre(*_titles_ratings(spark, root))


RATING_VOTE_CORRELATION_BY_GENRE_SQL = f"""
WITH f AS (SELECT DISTINCT t.tconst, unnest(list_distinct(t.genres)) AS genre, r.average_rating, r.num_votes
           FROM (SELECT DISTINCT tconst, genres FROM title_basics WHERE genres IS NOT NULL) AS t
           JOIN ({BEST_RATING_SQL}) AS r USING (tconst))
SELECT genre, count(*) AS facts,
       CASE WHEN min(average_rating) = max(average_rating) OR min(num_votes) = max(num_votes) THEN NULL
            ELSE corr(average_rating::DOUBLE, log10(num_votes)) END AS pearson
FROM f GROUP BY genre HAVING count(*) >= 3
"""


def genre_decade_rating_cube(titles: DataFrame, ratings: DataFrame) -> DataFrame:
    """Mean rating and votes over all 8 groupings of (decade, genre, title_type)."""
    facts = per_genre(rated_titles(
        titles, ratings, ["start_year", "title_type", "genres"], required=("start_year", "title_type", "genres")
    )).withColumn("decade", decade_start())
    dims = ["decade", "genre", "title_type"]
    cube = facts.cube(*dims).agg(
        F.count(F.lit(1)).alias("facts"),
        F.avg(F.col("average_rating").cast("double")).alias("mean_rating"),
        F.sum("num_votes").cast("bigint").alias("total_votes"),
        *[F.grouping(d).alias(f"_g_{d}") for d in dims],
    )
    rolled = F.concat_ws(",", *[F.when(F.col(f"_g_{d}") == 1, F.lit(d)) for d in sorted(dims)])
    return cube.select(rolled.alias("rolled_up"), *dims, "facts", "mean_rating", "total_votes")


def genre_decade_rating_cube_job(spark: SparkSession, root: str) -> DataFrame:
    return genre_decade_rating_cube(*_titles_ratings(spark, root))


GENRE_DECADE_RATING_CUBE_SQL = f"""
WITH f AS (SELECT DISTINCT t.tconst, CAST((t.start_year // 10) * 10 AS INT) AS decade, t.title_type,
                  unnest(list_distinct(t.genres)) AS genre, r.average_rating, r.num_votes
           FROM (SELECT DISTINCT tconst, start_year, title_type, genres FROM title_basics
                 WHERE start_year IS NOT NULL AND title_type IS NOT NULL AND genres IS NOT NULL) AS t
           JOIN ({BEST_RATING_SQL}) AS r USING (tconst))
SELECT concat_ws(',', CASE WHEN grouping(decade) = 1 THEN 'decade' END, CASE WHEN grouping(genre) = 1 THEN 'genre' END,
                 CASE WHEN grouping(title_type) = 1 THEN 'title_type' END) AS rolled_up,
       decade, genre, title_type, count(*) AS facts, avg(average_rating::DOUBLE) AS mean_rating,
       CAST(sum(num_votes) AS BIGINT) AS total_votes
FROM f GROUP BY CUBE (decade, genre, title_type)
"""


# -- counts per genre and year ----------------------------------------------------------

def _genre_year_counts(titles: DataFrame) -> DataFrame:
    facts = per_genre(distinct_titles(titles, ["start_year", "genres"], required=("start_year", "genres")))
    return facts.groupBy("genre", "start_year").agg(F.count(F.lit(1)).alias("titles"))


def titles_per_genre_year(titles: DataFrame) -> DataFrame:
    """Distinct titles per (genre, start_year) and that year's share of the genre."""
    counts = _genre_year_counts(titles)
    return counts.withColumn("genre_share", F.col("titles") / F.sum("titles").over(Window.partitionBy("genre")))


def titles_per_genre_year_job(spark: SparkSession, root: str) -> DataFrame:
    return titles_per_genre_year(_titles(spark, root))


GENRE_YEAR_COUNTS_SQL = """
SELECT genre, start_year, count(*) AS titles
FROM (SELECT DISTINCT tconst, start_year, unnest(list_distinct(genres)) AS genre
      FROM (SELECT DISTINCT tconst, start_year, genres FROM title_basics
            WHERE start_year IS NOT NULL AND genres IS NOT NULL) AS d) AS g
GROUP BY genre, start_year
"""

TITLES_PER_GENRE_YEAR_SQL = f"""
SELECT genre, start_year, titles, titles / sum(titles) OVER (PARTITION BY genre) AS genre_share
FROM ({GENRE_YEAR_COUNTS_SQL}) AS c
"""


def genre_running_title_counts(titles: DataFrame) -> DataFrame:
    """Titles per (genre, start_year) and the running total up to that year."""
    counts = _genre_year_counts(titles)
    upto = Window.partitionBy("genre").orderBy("start_year").rowsBetween(Window.unboundedPreceding, 0)
    return counts.withColumn("cumulative_titles", F.sum("titles").over(upto))


def genre_running_title_counts_job(spark: SparkSession, root: str) -> DataFrame:
    return genre_running_title_counts(_titles(spark, root))


GENRE_RUNNING_TITLE_COUNTS_SQL = f"""
SELECT genre, start_year, titles,
       CAST(sum(titles) OVER (PARTITION BY genre ORDER BY start_year) AS BIGINT) AS cumulative_titles
FROM ({GENRE_YEAR_COUNTS_SQL}) AS c
"""


def genre_year_over_year_growth(titles: DataFrame) -> DataFrame:
    """Per (genre, start_year): titles, the previous year's titles, change and growth."""
    counts = _genre_year_counts(titles)
    previous = counts.select(
        "genre", (F.col("start_year") + 1).alias("start_year"), F.col("titles").alias("prev_titles")
    )
    joined = counts.join(previous, ["genre", "start_year"], "left").withColumn(
        "prev_titles", F.coalesce("prev_titles", F.lit(0)).cast("bigint")
    )
    change = F.col("titles") - F.col("prev_titles")
    return joined.select(
        "genre", "start_year", "titles", "prev_titles",
        change.alias("change"),
        F.when(F.col("prev_titles") != 0, change / F.col("prev_titles")).alias("growth"),
    )


def genre_year_over_year_growth_job(spark: SparkSession, root: str) -> DataFrame:
    return genre_year_over_year_growth(_titles(spark, root))


GENRE_YEAR_OVER_YEAR_GROWTH_SQL = f"""
WITH c AS ({GENRE_YEAR_COUNTS_SQL})
SELECT c.genre, c.start_year, c.titles, coalesce(p.titles, 0) AS prev_titles,
       c.titles - coalesce(p.titles, 0) AS change,
       CASE WHEN coalesce(p.titles, 0) <> 0 THEN (c.titles - p.titles) / p.titles END AS growth
FROM c LEFT JOIN c AS p ON p.genre = c.genre AND p.start_year = c.start_year - 1
"""


def genre_rating_moving_average(titles: DataFrame, ratings: DataFrame, years: int = 5) -> DataFrame:
    """Per genre and year: movies, mean rating, and the mean over the last ``years`` present years."""
    facts = per_genre(rated_titles(
        titles, ratings, ["start_year", "genres"], where=F.col("title_type") == "movie", required=("start_year",)
    ))
    yearly = facts.groupBy("genre", "start_year").agg(
        F.count(F.lit(1)).alias("movies"), F.avg(F.col("average_rating").cast("double")).alias("mean_rating")
    )
    span = Window.partitionBy("genre").orderBy("start_year").rangeBetween(-(years - 1), 0)
    return yearly.withColumn("moving_avg", F.avg("mean_rating").over(span))


def genre_rating_moving_average_job(spark: SparkSession, root: str) -> DataFrame:
    return genre_rating_moving_average(*_titles_ratings(spark, root))


GENRE_RATING_MOVING_AVERAGE_SQL = f"""
WITH f AS (SELECT DISTINCT t.tconst, t.start_year, unnest(list_distinct(t.genres)) AS genre, r.average_rating
           FROM (SELECT DISTINCT tconst, start_year, genres FROM title_basics
                 WHERE title_type = 'movie' AND start_year IS NOT NULL) AS t
           JOIN ({BEST_RATING_SQL}) AS r USING (tconst)),
y AS (SELECT genre, start_year, count(*) AS movies, avg(average_rating::DOUBLE) AS mean_rating FROM f
      GROUP BY genre, start_year)
SELECT genre, start_year, movies, mean_rating,
       avg(mean_rating) OVER (PARTITION BY genre ORDER BY start_year RANGE BETWEEN 4 PRECEDING AND CURRENT ROW)
         AS moving_avg
FROM y
"""


def title_counts_rollup(titles: DataFrame) -> DataFrame:
    """Title counts by type and decade, with per-type subtotals and a grand total."""
    facts = distinct_titles(titles, ["title_type", "start_year", "is_adult"]).withColumn("decade", decade_start())
    rolled = facts.rollup("title_type", "decade").agg(
        F.count(F.lit(1)).alias("titles"),
        F.count(F.when(F.col("is_adult") == 1, 1)).alias("adult_titles"),
        F.grouping_id().alias("_gid"),
    )
    level = F.when(F.col("_gid") == 0, "detail").when(F.col("_gid") == 1, "type").otherwise("all")
    return rolled.select(level.alias("level"), "title_type", "decade", "titles", "adult_titles")


def title_counts_rollup_job(spark: SparkSession, root: str) -> DataFrame:
    return title_counts_rollup(_titles(spark, root))


TITLE_COUNTS_ROLLUP_SQL = """
SELECT CASE grouping(title_type, decade) WHEN 0 THEN 'detail' WHEN 1 THEN 'type' ELSE 'all' END AS level,
       title_type, decade, count(*) AS titles, count(*) FILTER (WHERE is_adult = 1) AS adult_titles
FROM (SELECT DISTINCT tconst, title_type, CAST((start_year // 10) * 10 AS INT) AS decade, is_adult
      FROM title_basics) AS t
GROUP BY ROLLUP (title_type, decade)
"""


def adult_share_by_year(titles: DataFrame) -> DataFrame:
    """Share of adult titles among the distinct titles of each start year."""
    facts = distinct_titles(titles, ["start_year", "is_adult"], required=("start_year",))
    return facts.groupBy("start_year").agg(
        F.count(F.lit(1)).alias("titles"), F.count(F.when(F.col("is_adult") == 1, 1)).alias("adult_titles")
    ).withColumn("adult_share", F.col("adult_titles") / F.col("titles"))


def adult_share_by_year_job(spark: SparkSession, root: str) -> DataFrame:
    return adult_share_by_year(_titles(spark, root))


ADULT_SHARE_BY_YEAR_SQL = """
SELECT start_year, count(*) AS titles, count(*) FILTER (WHERE is_adult = 1) AS adult_titles,
       (count(*) FILTER (WHERE is_adult = 1)) / count(*) AS adult_share
FROM (SELECT DISTINCT tconst, start_year, is_adult FROM title_basics WHERE start_year IS NOT NULL) AS t
GROUP BY start_year
"""


def genre_pair_counts(titles: DataFrame) -> DataFrame:
    """How many titles carry each unordered pair of different genres."""
    facts = distinct_titles(titles, ["genres"], required=("genres",)).select(
        "tconst", F.array_sort(F.array_distinct(F.filter("genres", lambda g: g != F.lit("")))).alias("g")
    )
    a = facts.select("tconst", "g", F.posexplode("g").alias("i", "genre_a"))
    pairs = a.select("tconst", "genre_a", F.explode(F.slice("g", F.col("i") + 2, F.lit(1 << 30))).alias("genre_b"))
    return pairs.groupBy("genre_a", "genre_b").agg(F.count(F.lit(1)).alias("titles"))


def genre_pair_counts_job(spark: SparkSession, root: str) -> DataFrame:
    return genre_pair_counts(_titles(spark, root))


GENRE_PAIR_COUNTS_SQL = """
WITH g AS (SELECT DISTINCT tconst, unnest(list_distinct(list_filter(genres, lambda x: x <> ''))) AS genre
           FROM (SELECT DISTINCT tconst, genres FROM title_basics WHERE genres IS NOT NULL) AS t)
SELECT a.genre AS genre_a, b.genre AS genre_b, count(*) AS titles
FROM g AS a JOIN g AS b ON a.tconst = b.tconst AND a.genre < b.genre
GROUP BY 1, 2
"""


def series_run_length_stats(titles: DataFrame, types: tuple[str, ...] = ("tvSeries", "tvMiniSeries")) -> DataFrame:
    """How long series run, per (title_type, genre); running series are counted apart."""
    series = per_genre(distinct_titles(
        titles, ["title_type", "start_year", "end_year", "genres"],
        where=F.col("title_type").isin(list(types)), required=("start_year", "genres"),
    ))
    run = F.col("end_year") - F.col("start_year") + 1
    valid = F.col("end_year").isNotNull() & (run >= 1)
    return series.groupBy("title_type", "genre").agg(
        F.count(F.lit(1)).alias("series"),
        F.count(F.when(F.col("end_year").isNull(), 1)).alias("running"),
        F.count(F.when(valid, 1)).alias("ended_valid"),
        F.avg(F.when(valid, run)).alias("mean_run"),
        F.max(F.when(valid, run)).cast("int").alias("max_run"),
    )


def series_run_length_stats_job(spark: SparkSession, root: str) -> DataFrame:
    return series_run_length_stats(_titles(spark, root))


SERIES_RUN_LENGTH_STATS_SQL = """
WITH s AS (SELECT DISTINCT tconst, title_type, start_year, end_year, unnest(list_distinct(genres)) AS genre
           FROM (SELECT DISTINCT * FROM title_basics WHERE title_type IN ('tvSeries', 'tvMiniSeries')
                 AND start_year IS NOT NULL AND genres IS NOT NULL) AS t)
SELECT title_type, genre, count(*) AS series, count(*) FILTER (WHERE end_year IS NULL) AS running,
       count(*) FILTER (WHERE end_year - start_year + 1 >= 1) AS ended_valid,
       avg(end_year - start_year + 1) FILTER (WHERE end_year - start_year + 1 >= 1) AS mean_run,
       CAST(max(end_year - start_year + 1) FILTER (WHERE end_year - start_year + 1 >= 1) AS INT) AS max_run
FROM s GROUP BY title_type, genre
"""


def hidden_gem_movies(titles: DataFrame, ratings: DataFrame, min_rating: float = 8.0,
                      votes: tuple[int, int] = (1000, 20000)) -> DataFrame:
    """Highly rated movies with modest vote counts, once per genre."""
    movies = rated_titles(
        titles, ratings, ["primary_title", "start_year", "genres"],
        where=F.col("title_type") == "movie", required=("primary_title", "genres"),
    )
    gems = movies.where(
        (F.col("average_rating") >= F.lit(min_rating).cast("float")) & F.col("num_votes").between(*votes)
    )
    return per_genre(gems).select(
        "genre", "tconst", F.col("primary_title").alias("title"), "start_year", "average_rating", "num_votes"
    )


def hidden_gem_movies_job(spark: SparkSession, root: str) -> DataFrame:
    return hidden_gem_movies(*_titles_ratings(spark, root))


HIDDEN_GEM_MOVIES_SQL = f"""
SELECT DISTINCT unnest(list_distinct(t.genres)) AS genre, t.tconst, t.primary_title AS title, t.start_year,
       r.average_rating, r.num_votes
FROM (SELECT DISTINCT tconst, primary_title, start_year, genres FROM title_basics
      WHERE title_type = 'movie' AND primary_title IS NOT NULL AND genres IS NOT NULL) AS t
JOIN ({BEST_RATING_SQL}) AS r USING (tconst)
WHERE r.average_rating >= 8.0 AND r.num_votes BETWEEN 1000 AND 20000
"""


def movie_rank_within_genre(titles: DataFrame, ratings: DataFrame) -> DataFrame:
    """Every rated movie's competition rank, dense rank and percentile within each genre.

    Ranks come from counts per (genre, rating), which are few (ratings have
    one decimal); the running sums run over those, and each movie picks its
    rank up by an equi-join on (genre, rating).  No window ever spans a whole
    genre of movies.
    """
    facts = per_genre(rated_titles(titles, ratings, ["genres"], where=F.col("title_type") == "movie"),
                      nonempty=True).select("genre", "tconst", "average_rating")
    per_value = facts.groupBy("genre", "average_rating").agg(F.count(F.lit(1)).alias("_n"))
    higher = Window.partitionBy("genre").orderBy(F.desc("average_rating"))
    whole = Window.partitionBy("genre")
    ranks = per_value.select(
        "genre", "average_rating",
        (F.sum("_n").over(higher.rowsBetween(Window.unboundedPreceding, 0)) - F.col("_n") + 1)
        .cast("int").alias("rank_in_genre"),
        F.row_number().over(higher).cast("int").alias("dense_rank_in_genre"),
        F.sum("_n").over(whole).alias("_total"),
    )
    ranked = facts.join(ranks, ["genre", "average_rating"])
    pct = F.when(F.col("_total") == 1, F.lit(0.0)).otherwise(
        (F.col("rank_in_genre") - 1) / (F.col("_total") - 1)
    )
    return ranked.select("genre", "tconst", "average_rating", "rank_in_genre", "dense_rank_in_genre",
                         pct.alias("percentile"))


def movie_rank_within_genre_job(spark: SparkSession, root: str) -> DataFrame:
    return movie_rank_within_genre(*_titles_ratings(spark, root))


MOVIE_RANK_WITHIN_GENRE_SQL = f"""
WITH f AS (SELECT DISTINCT t.tconst, unnest(list_distinct(list_filter(t.genres, lambda x: x <> ''))) AS genre,
                  r.average_rating
           FROM (SELECT DISTINCT tconst, genres FROM title_basics WHERE title_type = 'movie') AS t
           JOIN ({BEST_RATING_SQL}) AS r USING (tconst))
SELECT genre, tconst, average_rating,
       CAST(rank() OVER w AS INT) AS rank_in_genre, CAST(dense_rank() OVER w AS INT) AS dense_rank_in_genre,
       CASE WHEN count(*) OVER (PARTITION BY genre) = 1 THEN 0.0
            ELSE (rank() OVER w - 1) / (count(*) OVER (PARTITION BY genre) - 1) END AS percentile
FROM f WINDOW w AS (PARTITION BY genre ORDER BY average_rating DESC)
"""
