"""Shared helpers for jobs that read whole document texts in Arrow batches.

A word is a run of bytes other than space and the control characters tab to
carriage return, which is what ``bytes.split`` yields.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

BLOCK_BYTES = 4 << 20


def read_documents(spark: SparkSession, folder: str, table: str = "documents") -> DataFrame:
    """The named table of a folder of Parquet tables."""
    return spark.read.parquet(f"{folder}/{table}.parquet")


def id_remainder(column: str, divisor: int) -> Column:
    """CRC-32 of an id written as text, modulo ``divisor``; a stable way to split rows into folds.

    Null ids count as the empty text.
    """
    return F.crc32(F.coalesce(F.col(column).cast("string"), F.lit("")).cast("binary")) % divisor


def text_blocks(batches: Iterator[pa.RecordBatch], column: str = "text", max_bytes: int = BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
    """Slice batches so that each slice holds about ``max_bytes`` of text, and at least one row."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        ends = np.cumsum(sizes, dtype=np.int64)
        start = 0
        while start < batch.num_rows:
            before = ends[start - 1] if start else 0
            end = max(start + 1, int(np.searchsorted(ends, before + max_bytes, side="right")))
            yield batch.slice(start, end - start)
            start = end


def byte_texts(batch: pa.RecordBatch, column: str = "text") -> list[bytes]:
    """The UTF-8 texts of a batch; null becomes empty."""
    values = batch.column(column)
    kind = pa.large_binary() if pa.types.is_large_string(values.type) else pa.binary()
    return [text or b"" for text in values.cast(kind).to_pylist()]


def word_hashes(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of all words, and the number of words of each text."""
    words = [text.split() for text in texts]
    counts = np.fromiter(map(len, words), dtype=np.int64, count=len(words))
    flat = np.empty(int(counts.sum()), dtype=object)
    at = 0
    for own in words:
        flat[at : at + len(own)] = own
        at += len(own)
    hashes = pd.util.hash_array(flat, categorize=False) if len(flat) else np.empty(0, dtype=np.uint64)
    return hashes, counts


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers one to one (the finaliser of SplitMix64)."""
    with np.errstate(over="ignore"):
        values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
        values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
        return values ^ (values >> np.uint64(31))


def name_windows(hashes: np.ndarray, width: int) -> np.ndarray:
    """One 64-bit name for each run of ``width`` consecutive values.

    Names double: a pair is named from two single names, a pair of pairs from
    two pair names, and so on; the last step joins two overlapping names.
    """
    if len(hashes) < width:
        return np.empty(0, dtype=np.uint64)
    names, length = hashes, 1
    with np.errstate(over="ignore"):
        while length < width:
            step = min(length, width - length)
            left, right = names[: len(names) - step], names[step:]
            names = mix(left * np.uint64(0x9E3779B97F4A7C15) + (right ^ np.uint64(length + step)))
            length += step
    return names
