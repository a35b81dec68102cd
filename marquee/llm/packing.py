"""Packing of tokenised documents into sequences of bounded length.

Documents are cut into full sequences and a remainder.  Remainders are gathered
into groups, and each group is divided whole among windows by Karmarkar-Karp
multiway differencing, which gives near-equal windows; if one exceeds the
capacity, the group is divided again among more windows.  The emptiest windows
are then taken apart, and their documents are cut to fill the others, which adds
at most one piece to a window.  Every task packs what it reads, so nothing is
shuffled.
"""

from __future__ import annotations

import heapq
import json
import os
import zlib
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from marquee.llm.bytebpe import byte_characters
from marquee.llm.text import read_documents, text_blocks

CAPACITY = 1024
GROUP_WINDOWS = 16
# The same matches as the usual byte-level pattern, written so that the matcher never backtracks.
SPLIT_PATTERN = r"""'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"""


def load_encoding(path: str) -> tiktoken.Encoding:
    """The tokens of a byte-level BPE file of the tokenizers library, for the faster tiktoken."""
    with open(path, encoding="utf-8") as file:
        content = json.load(file)
    special = {token["content"]: token["id"] for token in content["added_tokens"]}
    byte_of = {character: byte for byte, character in byte_characters().items()}
    ranks = {bytes(byte_of[c] for c in token): i for token, i in content["model"]["vocab"].items() if token not in special}
    return tiktoken.Encoding("packing", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens=special)


def difference(sizes: list[int], ways: int) -> list[list[int]]:
    """Divide items among ``ways`` near-equal sets (largest differencing method).

    Each item starts as a partial partition of its own.  The two partitions
    with the largest imbalance are merged, the fullest set of one with the
    emptiest of the other, until one is left.  Returns item numbers.
    """
    empty = [(0, ())] * (ways - 1)
    heap = [(-size, i, [(size, (i,)), *empty]) for i, size in enumerate(sizes)]
    heapq.heapify(heap)
    while len(heap) > 1:
        (_, order, one), (_, _, two) = heapq.heappop(heap), heapq.heappop(heap)
        merged = sorted(((a + b, own + other) for (a, own), (b, other) in zip(one, reversed(two))), reverse=True)
        heapq.heappush(heap, (merged[-1][0] - merged[0][0], order, merged))
    return [list(items) for _, items in heap[0][2] if items] if heap else []


def pack_group(sizes: list[int], capacity: int = CAPACITY) -> list[list[int]]:
    """Windows of items within ``capacity``; their number rises until all of them fit."""
    ways = max(1, -(-sum(sizes) // capacity))
    while True:
        windows = difference(sizes, ways)
        if all(sum(sizes[i] for i in window) <= capacity for window in windows):
            return windows
        ways += 1


def full_windows(sizes: list[int], capacity: int = CAPACITY) -> tuple[list[list[tuple[int, int, int]]], list[tuple[int, int, int]]]:
    """As many full windows as the items allow, and what is left over, less than a window.

    Both hold cuts (item, start, length).
    """
    windows = sorted(pack_group(sizes, capacity), key=lambda window: -sum(sizes[i] for i in window))
    number = sum(sizes) // capacity
    loose = [(i, 0, sizes[i]) for window in windows[number:] for i in window]
    full = []
    for window in windows[:number]:
        cuts = [(i, 0, sizes[i]) for i in window]
        gap = capacity - sum(sizes[i] for i in window)
        while gap:
            item, start, length = loose.pop()
            taken = min(gap, length)
            cuts.append((item, start, taken))
            gap -= taken
            if taken < length:
                loose.append((item, start + taken, length - taken))
        full.append(cuts)
    return full, loose


def pack_documents(docs: DataFrame, path: str, capacity: int = CAPACITY, end_id: int = 0) -> DataFrame:
    """Pieces of documents and their places in sequences of at most ``capacity`` tokens.

    One row for each piece of ``docs`` (doc_id, text): ``start`` and ``length``
    in its document, the CRC-32 of its ids, the document's token count with
    ``end_id``, which closes it, and ``sequence_id`` and ``offset``.  Null
    texts are empty and hold ``end_id`` alone; repeated rows are packed each.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"
    names = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"]

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = load_encoding(path)
        numbers = count(TaskContext.get().partitionId() << 36)
        rows: list[tuple] = []
        # Parts of documents (doc_id, doc_tokens, start, ids) that no sequence holds yet.
        waiting: list[tuple] = []

        def place(parts: list[tuple]) -> None:
            number, offset = next(numbers), 0
            for doc_id, doc_tokens, start, ids in parts:
                rows.append((doc_id, start, len(ids), zlib.crc32(ids), doc_tokens, number, offset))
                offset += len(ids)

        def place_waiting() -> None:
            def part(item: int, start: int, length: int) -> tuple:
                doc_id, doc_tokens, first, ids = waiting[item]
                return doc_id, doc_tokens, first + start, ids[start : start + length]

            full, loose = full_windows([len(ids) for *_, ids in waiting], capacity)
            for cuts in full:
                place([part(*cut) for cut in cuts])
            waiting[:] = [part(*cut) for cut in loose]

        def written(id_type: pa.DataType) -> pa.RecordBatch:
            columns = list(zip(*rows)) or [()] * len(names)
            rows.clear()
            return pa.RecordBatch.from_arrays([pa.array(columns[0], id_type), *(pa.array(own, pa.int64()) for own in columns[1:])], names=names)

        id_type, waiting_tokens = None, 0
        for batch in text_blocks(batches):
            id_type = batch.schema.field("doc_id").type
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist()):
                ids = np.append(encoding.encode_to_numpy(text or "", allowed_special="all"), end_id).astype("<u4")
                rest = len(ids) % capacity
                for start in range(0, len(ids) - rest, capacity):
                    place([(doc_id, len(ids), start, ids[start : start + capacity])])
                if rest:
                    # A copy, so that long documents don't stay in memory for their last few tokens.
                    waiting.append((doc_id, len(ids), len(ids) - rest, ids[-rest:].copy()))
                    waiting_tokens += rest
                if waiting_tokens >= GROUP_WINDOWS * capacity:
                    place_waiting()
                    waiting_tokens = sum(len(ids) for *_, ids in waiting)
            yield written(id_type)
        if waiting:
            place_waiting()
            if waiting:
                place(waiting)
            yield written(id_type)

    return docs.select("doc_id", "text").mapInArrow(pack, schema)


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into sequences of at most 1024 tokens."""
    return pack_documents(read_documents(spark, folder), os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
