"""Quality rules with risk-controlled thresholds.

Texts are described by a few ratios.  Labelled documents decide where to cut
each ratio, separately for short, middling and long texts: the strictest cutoff
is taken for which an exact binomial test shows that it rejects at most a small
share of good documents.  The tests are corrected for their number, so all
chosen cutoffs hold together with the stated confidence.  The share holds for
each ratio: a text is rejected if one of the four exceeds its cutoff, so together
they may reject up to four times that share.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marquee.llm.text import read_documents
from marquee.session import stored
from marquee.session import checkpoint_root

SPACE = r"[ \t-\r]"
STRATUM_STARTS = (200, 1000)
LEVELS = 50
# Ratios that rise as quality falls.
RATIOS = {
    "symbol_ratio": "n_symbols / greatest(word_chars, 1)",
    "line_ratio": "n_dup_lines / greatest(n_lines, 1)",
    "repeat_ratio": "n_repeat_words / greatest(n_words, 1)",
    "capital_ratio": "n_capitals / greatest(word_chars, 1)",
}
COUNTS = ("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_capitals", "n_repeat_words")


def bind(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often ``use`` mentions it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def repeated_window_words(words: Column) -> Column:
    """Words covered by runs of three words that occur at least twice in the array.

    Runs are sorted by hash to find equal ones; their positions, sorted, each
    cover three words less what the next one covers too.
    """
    hashes = F.transform(F.sequence(F.lit(0), F.size(words) - 3), lambda i: F.xxhash64(F.get(words, i), F.get(words, i + 1), F.get(words, i + 2)))

    def covered(hashes: Column) -> Column:
        runs = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        twice = bind(runs, lambda own: F.filter(own, lambda run, k: (run["h"] == F.get(own, k + 1)["h"]) | (run["h"] == F.get(own, k - 1)["h"])))
        return F.aggregate(
            F.sort_array(F.transform(twice, lambda run: run["i"])),
            F.struct(F.lit(0).alias("n"), F.lit(-3).alias("last")),
            lambda total, i: F.struct((total["n"] + F.least(i - total["last"], F.lit(3))).alias("n"), i.alias("last")),
            lambda total: total["n"],
        )

    # Most texts repeat no run, which the cheaper distinct count shows.
    return F.when(F.size(words) < 4, 0).otherwise(bind(hashes, lambda own: F.when(F.size(F.array_distinct(own)) == F.size(own), 0).otherwise(covered(own))))


def text_counts(docs: DataFrame) -> DataFrame:
    """``doc_id`` and word, line and character counts for each row of ``docs`` (doc_id, text).

    Null texts count as empty.  Character counts are in code points.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    # The one-row explode keeps the arrays from being built again for every count.
    split = docs.select(
        "doc_id",
        F.inline(
            F.array(
                F.struct(
                    F.array_remove(F.split(text, SPACE + "+"), "").alias("words"),
                    F.filter(F.split(text, "\n"), lambda line: F.length(F.ltrim(F.translate(line, "\t\x0b\x0c\r", "    "))) > 0).alias("lines"),
                    F.regexp_replace(text, SPACE + "+", "").alias("solid"),
                )
            )
        ),
    )
    return split.select(
        "doc_id",
        F.size("words").cast("long").alias("n_words"),
        F.length("solid").cast("long").alias("word_chars"),
        F.length(F.regexp_replace("solid", r"[^#*$%&|<>]+", "")).cast("long").alias("n_symbols"),
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.length(F.regexp_replace("solid", r"[^A-Z]+", "")).cast("long").alias("n_capitals"),
        repeated_window_words(F.col("words")).cast("long").alias("n_repeat_words"),
    )


def fails_base_rules() -> Column:
    """Fewer than 50 words, or over half of the words in repeated runs."""
    return (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))


def stratum() -> Column:
    """0 for short, 1 for middling and 2 for long texts."""
    return sum((F.col("n_words") >= start).cast("int") for start in STRATUM_STARTS)


def log_gamma(x: Column) -> Column:
    """Logarithm of the gamma function for x >= 1 (Stirling's series from x + 7 on)."""
    y = x + 7
    series = (y - 0.5) * F.log(y) - y + 0.9189385332046727 + 1 / (12 * y) - 1 / (360 * y**3) + 1 / (1260 * y**5)
    return series - sum(F.log(x + i) for i in range(7))


def binomial_tail(failures: Column, trials: Column, rate: float) -> Column:
    """Probability of at most ``failures`` in ``trials`` at the given rate, at most 1.

    Terms fall from the last one down, each a known ratio of the one before, so
    the sum starts there.  Above the expected number the result is 1, which is
    all that a test needs.
    """
    odds = rate / (1 - rate)
    last = F.exp(
        log_gamma(trials + 1) - log_gamma(failures + 1) - log_gamma(trials - failures + 1)
        + failures * F.log(F.lit(rate)) + (trials - failures) * F.log(F.lit(1 - rate))
    )
    terms = F.aggregate(
        F.sequence(F.lit(0).cast("long"), failures),
        F.struct(F.lit(0.0).alias("total"), F.lit(1.0).alias("term")),
        lambda state, i: F.struct(
            (state["total"] + state["term"]).alias("total"),
            (state["term"] * (failures - i) / ((trials - failures + i + 1) * odds)).alias("term"),
        ),
        lambda state: state["total"],
    )
    return F.when(failures >= trials * rate, 1.0).otherwise(F.least(last * terms, F.lit(1.0)))


def ratio_level(ratio: Column) -> Column:
    """The step of a ratio from 1 (at most 2 percent) to ``LEVELS``."""
    return F.greatest(F.lit(1), F.least(F.lit(LEVELS), F.ceil(ratio * LEVELS))).cast("int")


def choose_cutoffs(labelled: DataFrame, most_rejected: float = 0.02, risk: float = 0.05) -> DataFrame:
    """One row for each stratum with the chosen level of each ratio, null where none is safe.

    ``labelled`` has the counts of ``text_counts`` and ``quality`` (1 is good).
    Texts above the level are rejected.  A level is safe if the chance to see so
    few good texts above it, were a share of ``most_rejected`` there, is at most
    ``risk`` divided by the number of ratios, levels and strata.  Of the safe
    levels that one is taken whose shares of rejected bad and rejected good
    texts differ most, and of equals the highest.
    """
    tests = len(RATIOS) * LEVELS * (len(STRATUM_STARTS) + 1)
    levels = F.array(*(F.struct(F.lit(name).alias("ratio"), ratio_level(F.expr(ratio)).alias("level")) for name, ratio in RATIOS.items()))
    counted = (
        labelled.filter(F.col("quality").isin(0, 1))
        .select(stratum().alias("stratum"), "quality", F.inline(levels))
        .groupBy("stratum", "ratio", "level")
        .agg(F.count_if(F.col("quality") == 1).alias("good"), F.count_if(F.col("quality") == 0).alias("bad"))
    )
    every = Window.partitionBy("stratum", "ratio")
    above = every.orderBy("level").rowsBetween(1, Window.unboundedFollowing)
    tried = counted.select(
        "stratum",
        "ratio",
        "level",
        *(F.sum(kind).over(every).alias(kind) for kind in ("good", "bad")),
        *(F.coalesce(F.sum(kind).over(above), F.lit(0)).alias(f"{kind}_above") for kind in ("good", "bad")),
    )
    gain = F.col("bad_above") / F.greatest("bad", F.lit(1)) - F.col("good_above") / F.greatest("good", F.lit(1))
    safe = tried.filter(binomial_tail(F.col("good_above"), F.col("good"), most_rejected) <= risk / tests).withColumn("gain", F.struct(gain, "level"))
    return safe.groupBy("stratum").agg(*(F.max_by(F.when(F.col("ratio") == name, F.col("level")), F.when(F.col("ratio") == name, F.col("gain"))).alias(f"{name}_cutoff") for name in RATIOS))


def apply_rules(counts: DataFrame, cutoffs: DataFrame) -> DataFrame:
    """``counts`` with ``base_failed`` and ``kept``.

    A text is kept if it passes the base rules and no ratio exceeds its
    stratum's cutoff.  Strata without a safe cutoff reject nothing more.
    """
    # At most three rows, one for each stratum.
    joined = counts.withColumn("stratum", stratum()).join(F.broadcast(cutoffs), "stratum", "left")
    exceeded = F.lit(False)
    for name, ratio in RATIOS.items():
        exceeded = exceeded | F.coalesce(ratio_level(F.expr(ratio)) > F.col(f"{name}_cutoff"), F.lit(False))
    return joined.withColumn("base_failed", fails_base_rules()).withColumn("kept", ~F.col("base_failed") & ~exceeded)


def judge_texts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id``, counts, ``base_failed`` and ``kept`` for each row of ``docs`` (doc_id, text).

    ``labels`` holds ``doc_id`` and ``quality``.  The counts are written to the
    checkpoint folder once and serve both the choice of cutoffs and the verdicts.
    """
    checkpoint_root(docs.sparkSession)
    counts = text_counts(docs).checkpoint()
    labelled = counts.join(labels.select("doc_id", "quality"), "doc_id")
    return apply_rules(counts, choose_cutoffs(labelled)).select("doc_id", *COUNTS, "base_failed", "kept")


def keep_sound_texts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` (doc_id, text and others), columns unchanged, that the rules keep.

    Rows are stored once with their counts, which serve both the choice of
    cutoffs and the verdicts; only ids and counts move to meet the labels.  Null
    and empty texts are rejected, as they have too few words; repeated rows stay.
    """
    counted = stored(text_counts(docs.select(F.struct(*docs.columns).alias("doc_id"), "text")), "counted-texts")
    labelled = counted.select("doc_id.doc_id", *COUNTS).join(labels.select("doc_id", "quality"), "doc_id")
    cutoffs = choose_cutoffs(labelled).checkpoint()
    return apply_rules(counted, cutoffs).filter("kept").select("doc_id.*")


def document_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and verdict of the quality rules for every document."""
    judged = judge_texts(read_documents(spark, folder), read_documents(spark, folder, "labels"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")
