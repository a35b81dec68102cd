"""Language identification with string kernels.

Texts are compared by the byte n-grams (one to three bytes) that they contain,
not by how often (a blended-spectrum presence kernel), in windows of fixed size
so that long and short texts are alike.  A bounded sample of labelled windows
serves as Nystroem landmarks and as training rows of one ridge regression per
language.  Because the kernel is an inner product, landmarks and regression
fold into one weight per n-gram and language, and whole batches of windows are
scored by one matrix product.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm.text import byte_texts, id_remainder, read_documents, text_blocks

WINDOW = 1024
UNKNOWN = "und"


@dataclass(frozen=True)
class LanguageModel:
    """Languages, the n-gram codes in use and one weight per n-gram and language."""

    languages: list[str]
    grams: np.ndarray
    weights: np.ndarray


def text_windows(texts: list[bytes], window: int = WINDOW) -> tuple[np.ndarray, np.ndarray]:
    """Texts cut into rows of ``window`` bytes, padded with zeros, and each row's text number."""
    counts = np.array([max(1, -(-len(text) // window)) for text in texts], dtype=np.int64)
    joined = b"".join(text.ljust(count * window, b"\0") for text, count in zip(texts, counts))
    return np.frombuffer(joined, dtype=np.uint8).reshape(-1, window), np.repeat(np.arange(len(texts)), counts)


def gram_codes(rows: np.ndarray) -> np.ndarray:
    """Codes of all n-grams of one to three bytes in each row; n-grams with padding get code 0."""
    one = rows.astype(np.int32)
    two = (one[:, :-1] << 8) | one[:, 1:]
    three = (two[:, :-1] << 8) | one[:, 2:]
    two = np.where((one[:, :-1] > 0) & (one[:, 1:] > 0), two, 0)
    three = np.where((two[:, :-1] > 0) & (one[:, 2:] > 0), three, 0)
    return np.concatenate([one, two, three], axis=1)


def presence(rows: np.ndarray, lookup: np.ndarray, size: int) -> np.ndarray:
    """Unit-length presence vectors over the known n-grams."""
    found = np.zeros((len(rows), size + 1), dtype=np.float32)
    found[np.arange(len(rows))[:, None], lookup[gram_codes(rows)]] = 1
    found = found[:, :size]
    return found / np.sqrt(np.maximum(found.sum(axis=1, keepdims=True), 1))


def gram_lookup(grams: np.ndarray) -> np.ndarray:
    """Table from n-gram code to column; unknown codes point one past the last column."""
    lookup = np.full(1 << 24, len(grams), dtype=np.int16)
    lookup[grams] = np.arange(len(grams), dtype=np.int16)
    return lookup


def sample_windows(labelled: DataFrame, per_language: int, seed: int = 7) -> list[tuple[str, bytes]]:
    """About ``per_language`` windows of each language, one from each sampled text."""
    counts = {row[0]: row[1] for row in labelled.groupBy("lang").count().collect()}
    fractions = {lang: min(1.0, per_language / count) for lang, count in counts.items()}
    if not fractions:
        return []

    def one_window(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rng = np.random.default_rng(seed)
        for batch in text_blocks(batches):
            rows, owner = text_windows(byte_texts(batch))
            first = np.searchsorted(owner, np.arange(batch.num_rows))
            last = np.append(first[1:], len(owner))
            chosen = rows[first + (rng.random(len(first)) * (last - first)).astype(np.int64)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("lang").cast(pa.string()), pa.array([row.tobytes() for row in chosen], pa.binary())], names=["lang", "sample"]
            )

    sampled = labelled.sampleBy("lang", fractions, seed).select("lang", "text")
    return sorted((row[0], bytes(row[1])) for row in sampled.mapInArrow(one_window, "lang string, sample binary").collect())


def fit_languages(
    labelled: DataFrame, per_language: int = 600, landmarks: int = 400, max_grams: int = 8192, ridge: float = 0.1
) -> LanguageModel | None:
    """Fit on a bounded sample of ``labelled`` (text, lang), or return None if it has no usable row.

    ``per_language`` bounds the training texts of each language, ``landmarks``
    the Nystroem landmarks and ``max_grams`` (below 32768) the n-grams kept.
    """
    usable = labelled.filter(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    sample = sample_windows(usable, per_language)
    if not sample:
        return None
    languages = sorted({lang for lang, _ in sample})
    rows = np.frombuffer(b"".join(text for _, text in sample), dtype=np.uint8).reshape(-1, WINDOW)
    order = np.random.default_rng(11).permutation(len(rows))[:landmarks]
    codes = gram_codes(rows[order])
    codes.sort(axis=1)
    fresh = np.concatenate([np.ones((len(codes), 1), bool), codes[:, 1:] != codes[:, :-1]], axis=1)
    grams, seen = np.unique(codes[fresh & (codes > 0)], return_counts=True)
    grams = np.sort(grams[np.argsort(-seen, kind="stable")[:max_grams]])
    vectors = presence(rows, gram_lookup(grams), len(grams))
    marks = vectors[order]
    values, axes = np.linalg.eigh(marks @ marks.T)
    keep = values > 1e-5 * values.max()
    to_features = marks.T @ (axes[:, keep] / np.sqrt(values[keep]))
    features = vectors @ to_features
    targets = np.array([[lang == known for known in languages] for lang, _ in sample], dtype=np.float32)
    shares = targets.sum(axis=0) / len(targets)
    balance = (1 / (shares @ targets.T))[:, None]
    gram_matrix = features.T @ (features * balance) + ridge * np.eye(features.shape[1])
    solved = np.linalg.solve(gram_matrix, features.T @ (targets * balance))
    return LanguageModel(languages, grams, (to_features @ solved).astype(np.float32))


def identify_languages(docs: DataFrame, model: LanguageModel | None) -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score`` (0 to 1) for each row of ``docs`` (doc_id, text).

    Every window of a text counts equally.  Texts that are null or have no
    letter, and all texts if there is no model, get ``und`` and score 0.
    Repeated rows and null ids are scored like any others.
    """
    readable = docs.select("doc_id", F.when(F.col("text").rlike(r"\p{L}"), F.col("text")).alias("text"))
    if model is None:
        return readable.select("doc_id", F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"))

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lookup, size = gram_lookup(model.grams), len(model.grams)
        for batch in text_blocks(batches, max_bytes=1 << 20):
            rows, owner = text_windows(byte_texts(batch))
            totals = np.zeros((batch.num_rows, len(model.languages)))
            for start in range(0, len(rows), 512):
                part = slice(start, start + 512)
                np.add.at(totals, owner[part], presence(rows[part], lookup, size) @ model.weights)
            means = totals / np.bincount(owner, minlength=batch.num_rows)[:, None]
            best = means.argmax(axis=1)
            empty = batch.column("text").is_null().to_numpy(zero_copy_only=False)
            names = [UNKNOWN if none else model.languages[i] for none, i in zip(empty, best)]
            score = np.where(empty, 0.0, np.clip(means.max(axis=1), 0, 1))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(names), pa.array(score)], names=["doc_id", "lang_pred", "score"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return readable.mapInArrow(predict, f"doc_id {kind}, lang_pred string, score double")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document; one quarter of the ids is held out of training."""
    docs = read_documents(spark, folder)
    held_out = id_remainder("doc_id", 4) == 2
    model = fit_languages(docs.filter(~held_out).select("text", "lang"))
    return identify_languages(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
