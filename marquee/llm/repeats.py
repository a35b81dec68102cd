"""Removal of word sequences that repeat across documents.

Every run of words gets a name: pairs of words are named from the names of the
words, pairs of pairs from those, and so on, so equal runs have equal names in
all documents.  In every window of the wanted length one short run inside it,
the one with the least name, stands for the window.  Equal windows hold the
same run, so a shuffle by its name brings them together, and neighbouring
windows usually share it and travel as one row.  There the names of whole
windows tell which of them an earlier document has.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm.text import byte_texts, name_windows, read_documents, text_blocks, word_hashes

NAME_BYTES = 6
_WORD = re.compile(rb"[^\x20\x09-\x0D]+")


def sliding_least(values: np.ndarray, width: int) -> np.ndarray:
    """The least of each ``width`` consecutive values."""
    if len(values) < width:
        return values[:0]
    length = 1
    while length < width:
        step = min(length, width - length)
        values = np.minimum(values[: len(values) - step], values[step:])
        length += step
    return values


def short_names(names: np.ndarray) -> np.ndarray:
    """Names of which only the upper 48 bits count, for they travel as six bytes.

    Windows are compared among those with the same inner run, whose 32 bits tell them apart as well.
    """
    return names & ~np.uint64(0xFFFF)


def packed(names: np.ndarray, ends: np.ndarray) -> pa.Array:
    """Short names as one binary entry for each stretch that ``ends`` closes."""
    offsets = np.concatenate([[0], ends * NAME_BYTES]).astype(np.int32)
    upper = np.ascontiguousarray(names.astype("<u8").view(np.uint8).reshape(-1, 8)[:, 8 - NAME_BYTES :])
    return pa.Array.from_buffers(pa.binary(), len(ends), [None, pa.py_buffer(offsets), pa.py_buffer(upper)])


def unpacked(entries: list[bytes]) -> np.ndarray:
    """The short names of all entries, one after the other."""
    upper = np.frombuffer(b"".join(entries), np.uint8).reshape(-1, NAME_BYTES)
    return np.pad(upper, ((0, 0), (8 - NAME_BYTES, 0))).view("<u8").ravel()


def window_groups(docs: DataFrame, width: int) -> DataFrame:
    """Rows of ``inner`` (name of the run that stands for them), ``doc_id`` and ``windows``, their packed names."""
    inner_width = min(8, (width + 1) // 3)

    def group(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_blocks(batches):
            hashes, counts = word_hashes(byte_texts(batch))
            windows = short_names(name_windows(hashes, width))
            inner = sliding_least(name_windows(hashes, inner_width), width - inner_width + 1)
            owner = np.repeat(np.arange(len(counts)), counts)
            # A window that runs on into the next text of the batch is none.
            inside = owner[: len(windows)] == owner[width - 1 :][: len(windows)]
            windows, inner, owner = windows[inside], inner[inside], owner[: len(inside)][inside]
            if not len(windows):
                continue
            last = np.append((inner[1:] != inner[:-1]) | (owner[1:] != owner[:-1]), True)
            yield pa.RecordBatch.from_arrays(
                [pa.array((inner[last] >> np.uint64(32)).astype(np.uint32).view(np.int32)), batch.column("doc_id").take(pa.array(owner[last])).cast(pa.int64()), packed(windows, np.flatnonzero(last) + 1)],
                names=["inner", "doc_id", "windows"],
            )

    return docs.filter("doc_id is not null").select("doc_id", "text").mapInArrow(group, "inner int, doc_id long, windows binary")


def later_windows(groups: DataFrame) -> DataFrame:
    """``doc_id`` and packed ``windows`` that also occur in a document with a smaller id."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Distinct windows of the last group seen, each with its first document, as the group may go on.
        open_group, open_windows, open_docs = None, np.empty(0, np.uint64), np.empty(0, np.int64)
        for batch in batches:
            if not batch.num_rows:
                continue
            inner, ids = batch.column("inner").to_numpy(), batch.column("doc_id").to_numpy()
            column = batch.column("windows")
            sizes = np.diff(np.frombuffer(column.buffers()[1], np.int32)[column.offset : column.offset + len(column) + 1]) // NAME_BYTES
            own = unpacked(column.to_pylist())
            row = np.repeat(np.arange(len(sizes)), sizes)
            if inner[0] != open_group:
                open_windows, open_docs = open_windows[:0], open_docs[:0]
            windows, docs = np.concatenate([open_windows, own]), np.concatenate([open_docs, ids[row]])
            # Rows come in order of group and document, so the first of equal windows has the smallest id.
            distinct, first, number = np.unique(windows, return_index=True, return_inverse=True)
            later = (docs > docs[first][number])[len(open_windows) :]
            in_last = np.concatenate([np.full(len(open_windows), inner[0]), inner[row]])[first] == inner[-1]
            open_group, open_windows, open_docs = inner[-1], distinct[in_last], docs[first][in_last]
            if later.any():
                rows = row[later]
                last = np.append(ids[rows[1:]] != ids[rows[:-1]], True)
                yield pa.RecordBatch.from_arrays([pa.array(ids[rows[last]]), packed(own[later], np.flatnonzero(last) + 1)], names=["doc_id", "windows"])

    together = groups.repartition("inner").sortWithinPartitions("inner", "doc_id")
    return together.mapInArrow(find, "doc_id long, windows binary")


def with_repeats(docs: DataFrame, width: int) -> DataFrame:
    """``docs`` as a column ``doc`` of all its columns, and the packed ``repeats`` of each row."""
    repeats = later_windows(window_groups(docs, width)).groupBy("doc_id").agg(F.collect_list("windows").alias("repeats"))
    rows = docs.select(F.struct(*docs.columns).alias("doc"), F.col("doc_id").cast("long").alias("doc_id"))
    return rows.join(repeats, "doc_id", "left").select("doc", "repeats")


def repeated_words(text: bytes, repeats: list[bytes], width: int) -> np.ndarray:
    """Whether each word of a text lies in one of the repeated windows."""
    hashes, _ = word_hashes([text])
    starts = np.flatnonzero(np.isin(short_names(name_windows(hashes, width)), unpacked(repeats)))
    change = np.zeros(len(hashes) + 1, dtype=np.int64)
    np.add.at(change, starts, 1)
    np.add.at(change, starts + width, -1)
    return np.cumsum(change[:-1]) > 0


def without_words(text: bytes, removed: np.ndarray) -> bytes:
    """The text without the marked words and the white space after them."""
    spans = [match.start() for match in _WORD.finditer(text)] + [len(text)]
    cut = np.flatnonzero(np.diff(np.concatenate([[0], removed.astype(np.int8), [0]])))
    kept, at = [], 0
    for start, end in cut.reshape(-1, 2):
        kept.append(text[at : spans[start]])
        at = spans[end]
    return b"".join([*kept, text[at:]])


def _map_rows(docs: DataFrame, width: int, schema, make: Callable[[pa.RecordBatch, list[bytes], list[np.ndarray | None]], pa.RecordBatch]) -> DataFrame:
    """Apply ``make`` to batches of rows, their texts and marks of repeated words (None if there is none)."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                part = batch.slice(start, 500)
                rows = pa.RecordBatch.from_struct_array(part.column("doc"))
                texts = byte_texts(rows)
                marks = [repeated_words(text, own, width) if own else None for text, own in zip(texts, part.column("repeats").to_pylist())]
                yield make(rows, texts, marks)

    return with_repeats(docs, width).mapInArrow(work, schema)


def remove_repeats(docs: DataFrame, width: int = 50) -> DataFrame:
    """``docs`` without words that lie in a window of ``width`` words which a smaller ``doc_id`` has too.

    ``docs`` has ``doc_id`` (integer), ``text`` and any other columns, which
    stay as they are, except that ``n_chars``, if there is one, is counted
    anew where the text changes.  Windows are judged on the texts given, so the
    document with the smallest id keeps the passage.  Rows with the same id
    never count as repeats of each other; null ids and texts are left alone.
    """

    def clean(rows: pa.RecordBatch, texts: list[bytes], marks: list[np.ndarray | None]) -> pa.RecordBatch:
        changed = {i: without_words(texts[i], mark).decode() for i, mark in enumerate(marks) if mark is not None}
        columns = dict(zip(rows.schema.names, rows.columns))
        own = columns["text"].to_pylist()
        columns["text"] = pa.array([changed.get(i, text) for i, text in enumerate(own)], columns["text"].type)
        if "n_chars" in columns:
            sizes = columns["n_chars"].to_pylist()
            columns["n_chars"] = pa.array([len(changed[i]) if i in changed else size for i, size in enumerate(sizes)], columns["n_chars"].type)
        return pa.RecordBatch.from_arrays(list(columns.values()), names=list(columns))

    return _map_rows(docs, width, docs.schema, clean)


def repeat_digests(docs: DataFrame, width: int = 13) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_removed`` and a digest of the words kept, for each row of ``docs``."""

    def digest(rows: pa.RecordBatch, texts: list[bytes], marks: list[np.ndarray | None]) -> pa.RecordBatch:
        counts, removed, digests = [], [], []
        for text, mark in zip(texts, marks):
            words = text.split()
            counts.append(len(words))
            removed.append(0 if mark is None else int(mark.sum()))
            kept = words if mark is None else [word for word, gone in zip(words, mark) if not gone]
            digests.append(hashlib.sha256(b" ".join(kept)).hexdigest())
        return pa.RecordBatch.from_arrays(
            [rows.column("doc_id"), pa.array(counts, pa.int64()), pa.array(removed, pa.int64()), pa.array(digests, pa.string())],
            names=["doc_id", "n_words", "n_removed", "kept_sha256"],
        )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return _map_rows(docs.select("doc_id", "text"), width, f"doc_id {kind}, n_words long, n_removed long, kept_sha256 string", digest)


def document_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Words of every document that lie in 13-word sequences of earlier documents."""
    return repeat_digests(read_documents(spark, folder))
