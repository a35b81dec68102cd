"""Text quality classifier: a factorisation machine.

Each text becomes hashed words, statistics of its structure and its length.
The model adds a weight for each feature and, for every pair of features, the
product of two short vectors; the sum over all pairs is found in linear time as
half the square of the sum minus the sum of the squares.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm.text import byte_texts, id_remainder, read_documents, text_blocks, word_hashes

WORD_SLOTS = 4096
THRESHOLD = 0.3
# Bytes counted as one kind each: white space, lines, digits, capitals, small letters, sentence marks, other ASCII, the rest.
_KINDS = np.full(256, 7, dtype=np.int64)
_KINDS[:128] = 6
_KINDS[[9, 11, 12, 13, 32]] = 0
_KINDS[10] = 1
_KINDS[48:58] = 2
_KINDS[65:91] = 3
_KINDS[97:123] = 4
_KINDS[[33, 39, 44, 46, 58, 59, 63]] = 5
N_KINDS = 8
N_STATISTICS = N_KINDS + 7


@dataclass(frozen=True)
class FactorisationMachine:
    """Bias, weights and factor vectors; the last rows belong to the scaled statistics."""

    bias: float
    weights: np.ndarray
    factors: np.ndarray
    centre: np.ndarray
    scale: np.ndarray


def hashed_words(hashes: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text number, slot and value of every hashed word; the values of a text have length one."""
    owner = np.repeat(np.arange(len(counts)), counts)
    keys, repeats = np.unique(owner * WORD_SLOTS + (hashes % np.uint64(WORD_SLOTS)).astype(np.int64), return_counts=True)
    owner, slots = np.divmod(keys, WORD_SLOTS)
    values = np.log1p(repeats)
    norms = np.sqrt(np.bincount(owner, values**2, minlength=len(counts)))
    return owner, slots, (values / norms[owner]).astype(np.float32)


def text_statistics(texts: list[bytes], hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Shares of byte kinds, length, word length, repetition of words, of neighbours and of lines."""
    sizes = np.fromiter(map(len, texts), dtype=np.int64, count=len(texts))
    kinds = np.zeros((len(texts), N_KINDS))
    for i, text in enumerate(texts):
        kinds[i] = np.bincount(_KINDS[np.frombuffer(text, dtype=np.uint8)], minlength=N_KINDS)
    owner = np.repeat(np.arange(len(counts)), counts)
    ordered = np.lexsort((hashes, owner))
    same = (hashes[ordered][1:] == hashes[ordered][:-1]) & (owner[ordered][1:] == owner[ordered][:-1])
    repeated = np.bincount(owner[ordered][1:][same], minlength=len(counts))
    neighbours = np.bincount(owner[1:][(hashes[1:] == hashes[:-1]) & (owner[1:] == owner[:-1])], minlength=len(counts))
    lines = [text.split(b"\n") for text in texts]
    same_lines = np.array([1 - len(set(own)) / len(own) for own in lines])
    solid = np.maximum(sizes - kinds[:, 0] - kinds[:, 1], 1)[:, None]
    words = np.maximum(counts, 1)
    return np.column_stack(
        [
            kinds / solid,
            np.log1p(sizes),
            np.log1p(counts),
            solid[:, 0] / words,
            repeated / words,
            neighbours / words,
            same_lines,
            counts / np.array([max(len(own), 1) for own in lines]),
        ]
    ).astype(np.float32)


def labelled_features(labelled: DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Dense word values, statistics and labels of the texts."""

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_blocks(batches):
            texts = byte_texts(batch)
            hashes, counts = word_hashes(texts)
            owner, slots, values = hashed_words(hashes, counts)
            ends = np.searchsorted(owner, np.arange(batch.num_rows + 1)).astype(np.int32)
            statistics = text_statistics(texts, hashes, counts)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("label"),
                    pa.ListArray.from_arrays(ends, pa.array(slots.astype(np.int32))),
                    pa.ListArray.from_arrays(ends, pa.array(values)),
                    pa.array(list(statistics), pa.list_(pa.float32())),
                ],
                names=["label", "slots", "values", "statistics"],
            )

    found = labelled.mapInArrow(features, "label double, slots array<int>, values array<float>, statistics array<float>").toArrow()
    words = np.zeros((found.num_rows, WORD_SLOTS), dtype=np.float32)
    for i, (slots, values) in enumerate(zip(found["slots"], found["values"])):
        words[i, slots.values.to_numpy()] = values.values.to_numpy()
    statistics = np.array(found["statistics"].to_pylist(), dtype=np.float32).reshape(-1, N_STATISTICS)
    return words, statistics, found["label"].to_numpy().astype(np.float32)


def fit_quality(labelled: DataFrame, rank: int = 6, steps: int = 250, rate: float = 0.03, decay: float = 1e-4) -> FactorisationMachine | None:
    """Fit on the rows of ``labelled`` (text, label 0 or 1), a sample of bounded size such as ``labelled_texts`` draws.

    Both labels weigh the same in the fit up to the square root of their ratio.
    Rows without a label are left out; returns None if none is left.
    """
    words, statistics, labels = labelled_features(labelled.filter("label is not null").select("text", F.col("label").cast("double").alias("label")))
    if not len(labels):
        return None
    centre, scale = statistics.mean(axis=0), statistics.std(axis=0) + 1e-3
    x = np.hstack([words, np.clip((statistics - centre) / scale, -5, 5)])
    squares = x**2
    rng = np.random.default_rng(3)
    parameters = [np.zeros(1, np.float32), np.zeros(x.shape[1], np.float32), rng.normal(0, 0.01, (x.shape[1], rank)).astype(np.float32)]
    moments = [(np.zeros_like(p), np.zeros_like(p)) for p in parameters]
    share = np.clip(labels.mean(), 0.01, 0.99)
    importance = np.where(labels > 0.5, np.sqrt((1 - share) / share), np.sqrt(share / (1 - share))) / len(labels)
    for step in range(1, steps + 1):
        bias, weights, factors = parameters
        sums = x @ factors
        margin = bias + x @ weights + 0.5 * (sums**2 - squares @ factors**2).sum(axis=1)
        error = ((1 / (1 + np.exp(-np.clip(margin, -30, 30))) - labels) * importance).astype(np.float32)
        slopes = [
            error.sum(keepdims=True),
            x.T @ error + decay * weights,
            x.T @ (error[:, None] * sums) - (squares.T @ error)[:, None] * factors + decay * factors,
        ]
        for parameter, slope, (first, second) in zip(parameters, slopes, moments):
            first += 0.1 * (slope - first)
            second += 0.01 * (slope**2 - second)
            parameter -= rate * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.99**step)) + 1e-8)
    return FactorisationMachine(float(parameters[0][0]), parameters[1], parameters[2], centre, scale)


def quality_scores(model: FactorisationMachine, texts: list[bytes]) -> np.ndarray:
    """Probability of label 1 for each text."""
    hashes, counts = word_hashes(texts)
    owner, slots, values = hashed_words(hashes, counts)
    extra = np.clip((text_statistics(texts, hashes, counts) - model.centre) / model.scale, -5, 5)
    weights, factors = model.weights, model.factors
    margin = model.bias + extra @ weights[WORD_SLOTS:] + np.bincount(owner, weights[slots] * values, minlength=len(texts))
    for own in factors.T:
        products = own[slots] * values
        sums = np.bincount(owner, products, minlength=len(texts)) + extra @ own[WORD_SLOTS:]
        squares = np.bincount(owner, products**2, minlength=len(texts)) + extra**2 @ own[WORD_SLOTS:] ** 2
        margin += 0.5 * (sums**2 - squares)
    return 1 / (1 + np.exp(-np.clip(margin, -30, 30)))


def score_quality(docs: DataFrame, model: FactorisationMachine | None) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1, higher is better) for each row of ``docs`` (doc_id, text).

    Null texts are scored as empty ones; without a model every score is 0.5.
    """
    if model is None:
        return docs.select("doc_id", F.lit(0.5).alias("score"))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_blocks(batches):
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(quality_scores(model, byte_texts(batch)), pa.float64())], names=["doc_id", "score"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(score, f"doc_id {kind}, score double")


def keep_good_texts(docs: DataFrame, model: FactorisationMachine | None, threshold: float = THRESHOLD) -> DataFrame:
    """The rows of ``docs``, all columns unchanged, whose text scores at least ``threshold``."""
    if model is None:
        return docs

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_blocks(batches):
            yield batch.filter(pa.array(quality_scores(model, byte_texts(batch)) >= threshold))

    return docs.mapInArrow(keep, docs.schema)


def labelled_texts(docs: DataFrame, labels: DataFrame, rows: int = 4000) -> DataFrame:
    """``doc_id``, ``text`` and ``label`` of about ``rows`` documents that have a quality label.

    The sample is drawn from the ids alone, by their hash.  It is small enough to
    be sent to where the texts are, so no text moves to meet its label.  One
    text is taken of those that share an id.
    """
    known = labels.filter("quality is not null").select("doc_id", F.col("quality").alias("label")).dropDuplicates(["doc_id"])
    known = known.join(docs.select("doc_id"), "doc_id", "left_semi")
    share = min(1.0, rows / max(1, known.count()))
    drawn = known.filter(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < round(share * (1 << 20)))
    return docs.select("doc_id", "text").join(F.broadcast(drawn), "doc_id").dropDuplicates(["doc_id"])


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document; one fifth of the ids is held out of training."""
    docs = read_documents(spark, folder)
    held_out = id_remainder("doc_id", 5) == 0
    labels = read_documents(spark, folder, "labels").filter(~held_out)
    model = fit_quality(labelled_texts(docs, labels))
    scores = score_quality(docs, model)
    return scores.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
