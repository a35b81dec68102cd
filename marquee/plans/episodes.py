"""Series and their episodes: missing numbers, seasons compared, totals per series, series running at once.

A few series have very many episodes.  Totals are partially aggregated before
the shuffle, and windows run over seasons or over short ranges of numbers, never
over all episodes of a series.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marquee.functions.facts import distinct_titles
from marquee.functions.ratings import BEST_RATING_SQL, best_rating_per_title
from marquee.sources import catalogue as cat

# Numbers of one season are compared in ranges of this width.
RANGE_WIDTH = 1 << 16


# -- missing episodes -----------------------------------------------------------------

def missing_episodes(episodes: DataFrame) -> DataFrame:
    """The episode numbers missing from each season, as ranges with both ends included.

    A gap is found between two neighbouring numbers, so its length doesn't
    matter.  Neighbours within a range of numbers are compared in one window
    for each range; the ends of successive ranges in another.
    """
    season = ["parent_tconst", "season_number"]
    present = episodes.where("parent_tconst IS NOT NULL AND season_number IS NOT NULL AND episode_number >= 1").select(
        *season, F.col("episode_number").alias("number"), F.floor(F.col("episode_number") / RANGE_WIDTH).alias("range")
    ).distinct()
    in_range = Window.partitionBy(*season, "range").orderBy("number")
    inner = present.select(*season, F.lag("number").over(in_range).alias("before"), "number")
    ends = present.groupBy(*season, "range").agg(F.min("number").alias("number"), F.max("number").alias("last"))
    between = Window.partitionBy(*season).orderBy("range")
    outer = ends.select(*season, F.coalesce(F.lag("last").over(between), F.lit(0)).alias("before"), "number")
    gaps = inner.unionByName(outer).where("number - before > 1")
    return gaps.select(*season, (F.col("before") + 1).alias("first_missing"), (F.col("number") - 1).alias("last_missing"))


def missing_episodes_job(spark: SparkSession, root: str) -> DataFrame:
    return missing_episodes(cat.title_episode(spark, root))


MISSING_EPISODES_SQL = """
SELECT parent_tconst, season_number, before + 1 AS first_missing, episode_number - 1 AS last_missing
FROM (SELECT *, coalesce(lag(episode_number) OVER (PARTITION BY parent_tconst, season_number ORDER BY episode_number), 0) AS before
      FROM (SELECT DISTINCT parent_tconst, season_number, episode_number FROM title_episode
            WHERE parent_tconst IS NOT NULL AND season_number IS NOT NULL AND episode_number >= 1) AS e) AS p
WHERE episode_number - before > 1
"""


# -- seasons compared -------------------------------------------------------------------

def series_season_ratings(episodes: DataFrame, ratings: DataFrame, titles: DataFrame) -> DataFrame:
    """How each season's episodes are rated, and the change from the last season that has a rating.

    The mean counts every rated episode alike.  Season 0 holds specials and is
    left out, as are seasons without any rated episode.
    """
    season = ["parent_tconst", "season_number"]
    own = episodes.where("parent_tconst IS NOT NULL AND season_number >= 1").select("tconst", *season).distinct()
    rated = own.join(best_rating_per_title(ratings), "tconst", "left")
    seasons = rated.groupBy(*season).agg(
        F.count("*").alias("episodes"),
        F.count("average_rating").alias("rated_episodes"),
        F.avg("average_rating").alias("mean_rating"),
        F.sum("num_votes").alias("total_votes"),
    ).where("rated_episodes > 0")
    order = Window.partitionBy("parent_tconst").orderBy("season_number")
    compared = seasons.withColumns({
        "prev_season": F.lag("season_number").over(order),
        "rating_change": F.col("mean_rating") - F.lag("mean_rating").over(order),
    })
    parents = distinct_titles(titles, ["primary_title"]).select(F.col("tconst").alias("parent_tconst"), F.col("primary_title").alias("series_title"))
    return compared.join(parents, "parent_tconst", "left").select(
        *season, "series_title", "episodes", "rated_episodes", "mean_rating", "total_votes", "prev_season", "rating_change"
    )


def series_season_ratings_job(spark: SparkSession, root: str) -> DataFrame:
    return series_season_ratings(cat.title_episode(spark, root), cat.title_ratings(spark, root), cat.title_basics(spark, root))


SERIES_SEASON_RATINGS_SQL = f"""
WITH s AS (
  SELECT parent_tconst, season_number, count(*) AS episodes, count(average_rating) AS rated_episodes,
         avg(average_rating::DOUBLE) AS mean_rating, CAST(sum(num_votes) AS BIGINT) AS total_votes
  FROM (SELECT DISTINCT tconst, parent_tconst, season_number FROM title_episode
        WHERE parent_tconst IS NOT NULL AND season_number >= 1) AS e
  LEFT JOIN ({BEST_RATING_SQL}) AS r USING (tconst)
  GROUP BY parent_tconst, season_number HAVING count(average_rating) > 0)
SELECT parent_tconst, season_number, primary_title AS series_title, episodes, rated_episodes, mean_rating, total_votes,
       lag(season_number) OVER w AS prev_season, mean_rating - lag(mean_rating) OVER w AS rating_change
FROM s LEFT JOIN (SELECT DISTINCT tconst AS parent_tconst, primary_title FROM title_basics) AS t USING (parent_tconst)
WINDOW w AS (PARTITION BY parent_tconst ORDER BY season_number)
"""


# -- totals per series ----------------------------------------------------------------------

def episode_rollup_by_series(episodes: DataFrame, titles: DataFrame) -> DataFrame:
    """Seasons, episodes and runtime of each series that an episode names as its parent.

    Unnumbered episodes and those without a title row count, the latter with unknown runtime.
    """
    own = episodes.where("parent_tconst IS NOT NULL").select("tconst", "parent_tconst", "season_number").distinct()
    runtimes = distinct_titles(titles, ["runtime_minutes"])
    per_season = own.join(runtimes, "tconst", "left").groupBy("parent_tconst", "season_number").agg(
        F.count("*").alias("episodes"), F.count("runtime_minutes").alias("timed_episodes"), F.sum("runtime_minutes").alias("total_runtime")
    )
    series = per_season.groupBy("parent_tconst").agg(
        F.count("season_number").alias("seasons"), *[F.sum(c).alias(c) for c in ("episodes", "timed_episodes", "total_runtime")]
    )
    parents = distinct_titles(titles, ["primary_title"]).select(F.col("tconst").alias("parent_tconst"), F.col("primary_title").alias("series_title"))
    mean = F.when(F.col("timed_episodes") > 0, F.col("total_runtime") / F.col("timed_episodes"))
    return series.join(parents, "parent_tconst", "left").select(
        "parent_tconst", "series_title", "seasons", "episodes", "timed_episodes", "total_runtime", mean.alias("mean_runtime")
    )


def episode_rollup_by_series_job(spark: SparkSession, root: str) -> DataFrame:
    return episode_rollup_by_series(cat.title_episode(spark, root), cat.title_basics(spark, root))


EPISODE_ROLLUP_BY_SERIES_SQL = """
SELECT parent_tconst, any_value(p.primary_title) AS series_title, count(DISTINCT season_number) AS seasons, count(*) AS episodes,
       count(t.runtime_minutes) AS timed_episodes, CAST(sum(t.runtime_minutes) AS BIGINT) AS total_runtime,
       sum(t.runtime_minutes) / nullif(count(t.runtime_minutes), 0) AS mean_runtime
FROM (SELECT DISTINCT tconst, parent_tconst, season_number FROM title_episode WHERE parent_tconst IS NOT NULL) AS e
LEFT JOIN (SELECT DISTINCT tconst, runtime_minutes FROM title_basics) AS t USING (tconst)
LEFT JOIN (SELECT DISTINCT tconst AS parent_tconst, primary_title FROM title_basics) AS p USING (parent_tconst)
GROUP BY parent_tconst
"""


# -- series running at once --------------------------------------------------------------------

def series_running_at_once(titles: DataFrame, current_year: int = 2026) -> DataFrame:
    """How many series of each genre were running at once, in periods of equal number.

    Series count under each distinct genre from their first year to their last,
    or to ``current_year`` if they still run.  Their starts and ends are added
    up by genre and year first; the running sum then passes over one row for
    each year in which a number changes.
    """
    last = F.least(F.coalesce("end_year", F.lit(current_year)), F.lit(current_year))
    series = distinct_titles(titles, ["start_year", "end_year", "genres"], F.col("title_type").isin("tvSeries", "tvMiniSeries"), ("start_year", "genres"))
    running = series.where((F.col("start_year") <= last) & (F.col("end_year").isNull() | (F.col("start_year") <= F.col("end_year"))))
    events = F.array(F.struct(F.col("start_year").alias("year"), F.lit(1).alias("step")), F.struct((last + 1).alias("year"), F.lit(-1).alias("step")))
    steps = running.select(F.explode(F.array_distinct("genres")).alias("genre"), events.alias("events")).select("genre", F.inline("events"))
    changes = steps.groupBy("genre", "year").agg(F.sum("step").alias("step")).where("step != 0")
    in_order = Window.partitionBy("genre").orderBy("year")
    periods = changes.select(
        "genre",
        F.col("year").alias("first_year"),
        (F.lead("year").over(in_order) - 1).alias("last_year"),
        F.sum("step").over(in_order).alias("running"),
    ).where("running > 0")
    return periods.withColumn("is_peak", F.col("running") == F.max("running").over(Window.partitionBy("genre")))


def series_running_at_once_job(spark: SparkSession, root: str) -> DataFrame:
    return series_running_at_once(cat.title_basics(spark, root))
