"""Byte-level BPE encoding and decoding with sentencepiece.

A sentencepiece BPE model is written directly from a vocabulary of ranks: each
token's bytes become printable characters, its score is its negative rank, and
normalisation is the identity.  Texts are split by a pattern first and every
match is encoded on its own.
"""

from __future__ import annotations

import base64
import hashlib
import os
import struct
from collections.abc import Iterator

import pyarrow as pa
import regex
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm.text import read_documents, text_blocks

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
CACHED_MATCHES = 200_000
LONGEST_CACHED = 64


def byte_characters() -> dict[int, str]:
    """A printable character for each byte: itself where it is printable, else one from 256 on."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = [byte for byte in range(256) if byte not in printable]
    return {byte: chr(byte) for byte in printable} | {byte: chr(256 + i) for i, byte in enumerate(others)}


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and ranks from a file of base64 tokens and numbers."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in lines if line.strip())}


def _varint(number: int) -> bytes:
    out = bytearray()
    while number > 127:
        out.append(number & 127 | 128)
        number >>= 7
    return bytes([*out, number])


def _message(field: int, body: bytes) -> bytes:
    return _varint(field << 3 | 2) + _varint(len(body)) + body


def _number(field: int, number: int) -> bytes:
    return _varint(field << 3) + _varint(number)


def sentencepiece_model(ranks: dict[bytes, int]) -> bytes:
    """A serialised sentencepiece BPE model whose piece ids are positions in rank order.

    Fields follow sentencepiece's public protocol buffer: pieces, then the
    trainer settings that select BPE, then an identity normaliser.
    """
    characters = byte_characters()
    pieces = [
        _message(1, _message(1, "".join(characters[byte] for byte in token).encode()) + _varint(2 << 3 | 5) + struct.pack("<f", -float(rank)))
        for token, rank in sorted(ranks.items(), key=lambda item: item[1])
    ]
    unknown = _message(1, _message(1, b"<unk>") + _number(3, 2))
    trainer = _message(2, _number(3, 2) + _number(40, len(ranks)))
    normaliser = _message(3, _message(1, b"identity") + _number(3, 0) + _number(4, 0) + _number(5, 0))
    return b"".join([*pieces, unknown, trainer, normaliser])


class ByteCodec:
    """Encodes texts to token ids and decodes ids to bytes."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN):
        self.ranks = ranks
        self.processor = sentencepiece.SentencePieceProcessor(model_proto=sentencepiece_model(ranks))
        self.ids = sorted(ranks.values())
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.pattern = regex.compile(pattern)
        self.characters = {byte: ord(character) for byte, character in byte_characters().items()}
        self.cache: dict[str, tuple[int, ...]] = {}

    def encode_matches(self, matches: list[str]) -> None:
        """Put the ids of matches in the cache."""
        mapped = [match.encode("utf-8", "surrogatepass").decode("latin-1").translate(self.characters) for match in matches]
        for match, pieces in zip(matches, self.processor.encode(mapped, num_threads=1)):
            whole = self.ranks.get(match.encode("utf-8", "surrogatepass")) if len(pieces) > 1 else None
            self.cache[match] = (whole,) if whole is not None else tuple(self.ids[piece] for piece in pieces)

    def encode(self, text: str) -> list[int]:
        matches = self.pattern.findall(text)
        missing = [match for match in dict.fromkeys(matches) if match not in self.cache]
        if missing:
            self.encode_matches(missing)
        ids = [token for match in matches for token in self.cache[match]]
        for match in missing:
            if len(match) > LONGEST_CACHED:
                del self.cache[match]
        if len(self.cache) > CACHED_MATCHES:
            self.cache.clear()
        return ids

    def decode(self, ids: list[int]) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids))


def encode_texts(docs: DataFrame, ranks_path: str, pattern: str = SPLIT_PATTERN) -> DataFrame:
    """``doc_id`` and ``ids`` (array of int) for each row of ``docs`` (doc_id, text).

    Null and empty texts give an empty array; repeated rows are encoded each.
    ``ranks_path`` must be readable where tasks run.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = ByteCodec(read_ranks(ranks_path), pattern)
        for batch in text_blocks(batches):
            ids = [codec.encode(text or "") for text in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(ids, pa.list_(pa.int32()))], names=["doc_id", "ids"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(encode, f"doc_id {kind}, ids array<int>")


def decode_ids(encoded: DataFrame, ranks_path: str) -> DataFrame:
    """``encoded`` (doc_id, ids) with the decoded bytes as ``decoded``; null ids decode to nothing."""

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = {rank: token for token, rank in read_ranks(ranks_path).items()}
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                part = batch.slice(start, 256)
                decoded = [b"".join(map(tokens.__getitem__, ids or ())) for ids in part.column("ids").to_pylist()]
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(decoded, pa.binary())], names=[*part.schema.names, "decoded"])

    kind = encoded.schema["doc_id"].dataType.simpleString()
    return encoded.select("doc_id", "ids").mapInArrow(decode, f"doc_id {kind}, ids array<int>, decoded binary")


def round_trip_digests(docs: DataFrame, ranks_path: str, pattern: str = SPLIT_PATTERN) -> DataFrame:
    """Token count and digests of the ids and of the text decoded from them, for each row.

    Encodes and decodes in one pass, so that ids never leave the task.
    """

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = ByteCodec(read_ranks(ranks_path), pattern)
        for batch in text_blocks(batches):
            counts, ids_digests, text_digests = [], [], []
            for text in batch.column("text").to_pylist():
                ids = codec.encode(text or "")
                counts.append(len(ids))
                ids_digests.append(hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest())
                text_digests.append(hashlib.sha256(codec.decode(ids)).hexdigest())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(counts, pa.int64()), pa.array(ids_digests, pa.string()), pa.array(text_digests, pa.string())],
                names=["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"],
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(digest, f"doc_id {kind}, n_tokens long, ids_sha256 string, decoded_sha256 string")


def document_round_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Encode every document and decode it again, with digests of both."""
    ranks_path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return round_trip_digests(read_documents(spark, folder), ranks_path)
