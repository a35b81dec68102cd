"""A known-for id held by a third of all list entries: results stay exact and the join is split."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from marquee.operators.joins import frequent_values, join_spread_lookup
from marquee.plans import core, people, quality
from tests.conftest import rows_of, sort_rows


def _skewed(spark, n=30000):
    # Made-up catalogue: every third person lists the hot title first.
    titles = spark.range(1000).select(
        F.concat(F.lit("tt"), F.col("id").cast("string")).alias("tconst"), F.lit("movie").alias("title_type"),
        F.lit("T").alias("primary_title"), F.lit(None).cast("string").alias("original_title"),
        F.lit(0).alias("is_adult"), (F.lit(2000) + F.col("id") % 20).cast("int").alias("start_year"),
        F.lit(None).cast("int").alias("end_year"), F.lit(90).alias("runtime_minutes"),
        F.array(F.lit("Drama")).alias("genres"),
    )
    persons = spark.range(n).select(
        F.concat(F.lit("nm"), F.col("id").cast("string")).alias("nconst"),
        F.concat(F.lit("P"), (F.col("id") % 997).cast("string")).alias("primary_name"),
        F.lit(None).cast("int").alias("birth_year"), F.lit(None).cast("int").alias("death_year"),
        F.array(F.lit("actor")).alias("primary_profession"),
        F.when(F.col("id") % 3 == 0, F.array(F.lit("tt0"), F.concat(F.lit("tt"), (F.col("id") % 1000).cast("string"))))
        .otherwise(F.array(F.concat(F.lit("tt"), (F.col("id") % 1000).cast("string")),
                           F.concat(F.lit("tt"), ((F.col("id") * 7) % 1000).cast("string"))))
        .alias("known_for_titles"),
    )
    return titles, persons


def test_hot_known_for_title_keeps_results_exact(spark):
    titles, persons = _skewed(spark)
    got = rows_of(core.prolific_people(titles, persons))
    years = {r["tconst"]: r["start_year"] for r in titles.collect()}
    expected = []
    for r in persons.collect():
        count = sum(1 for t in r["known_for_titles"] if 2010 <= years.get(t, 0) <= 2021)
        if count >= 2:
            expected.append((r["primary_name"], count))
    assert got == sort_rows(expected)
    details = people.known_for_title_details(titles, persons)
    assert details.count() == sum(len(r["known_for_titles"]) for r in persons.collect())


JOBS = {
    "recent_counts": core.known_for_recent_counts,
    "details": people.known_for_title_details,
    "career_span": people.person_career_span,
    "ages": people.age_at_known_for_titles,
    "genre_top_people": people.genre_top_people,
    "no_known_titles": quality.people_without_known_titles,
    "prolific_people": core.prolific_people,
}


@pytest.fixture
def small_partitions(spark):
    """Joins shuffle into partitions so small that the hot title stands out.

    Small partitions are not merged: rows that come from one task cannot be split.
    """
    settings = {
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    }
    saved = {k: spark.conf.get(k, None) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    yield
    for k, v in saved.items():
        if v is None:
            spark.conf.unset(k)
        else:
            spark.conf.set(k, v)


def _final_plan(df) -> str:
    execution = df._jdf.queryExecution()
    execution.toRdd().count()
    plan = execution.executedPlan().toString()
    assert "isFinalPlan=true" in plan
    return plan.split("Initial Plan")[0]


@pytest.mark.parametrize("name", JOBS)
def test_the_hot_title_is_split(spark, small_partitions, name):
    titles, persons = _skewed(spark, n=30000)
    persons = persons.withColumn("birth_year", F.lit(1980))
    assert "SortMergeJoin(skew=true)" in _final_plan(JOBS[name](titles, persons))


def test_a_frequent_title_is_spread_without_being_split(spark, small_partitions):
    titles, persons = _skewed(spark, n=3000)
    entries = people.known_for_pairs(persons)
    frequent = frequent_values(entries, "tconst")
    assert "tt0" in frequent and len(frequent) <= 50
    spark.conf.set("spark.sql.adaptive.skewJoin.enabled", "false")
    try:
        joined = join_spread_lookup(entries, titles.select("tconst", "genres"), "tconst", frequent, by="nconst")
        hot = joined.withColumn("task", F.spark_partition_id()).where("tconst = 'tt0'").groupBy("task").count().collect()
        assert joined.count() == joined.select("nconst", "tconst").distinct().count() == entries.count()
    finally:
        spark.conf.unset("spark.sql.adaptive.skewJoin.enabled")
    assert len(hot) > 2 and max(r["count"] for r in hot) < 0.6 * sum(r["count"] for r in hot)


def test_tasks_that_count_genres_grow_in_number_with_the_people(spark):
    titles, persons = _skewed(spark, n=3000)
    found = people.genre_top_people(titles, persons, people_per_task=100)
    assert [(r["place"], r["titles"]) for r in found.orderBy("place").collect()] == [(i, 2) for i in range(1, 11)]
    assert ", 30), REPARTITION_BY_NUM" in _final_plan(found)
