"""SentencePiece BPE encoding and decoding by backtracking.

A text's encoding is the one sequence of pieces in which every two neighbours
are compatible: merging the characters of both again gives just these two.
The encoder therefore takes the longest piece at each position (an Aho-Corasick
automaton lists them), falls back to shorter ones while neighbours are not
compatible, and steps back where nothing fits.  Positions that failed are
marked, so none is tried twice and the work stays in proportion to the text.

Texts are first cut wherever no piece of the vocabulary can span, mostly before
spaces, so that the ids of frequent words are found once.
"""

from __future__ import annotations

import codecs
import hashlib
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession

from marquee.llm.text import read_documents, text_blocks

SPACE = "▁"
UNKNOWN_TEXT = " ⁇ "
CACHED_PARTS = 200_000
CACHED_PAIRS = 1_000_000
LONGEST_CACHED = 64

codecs.register_error("each_byte", lambda error: ("�", error.start + 1))


class PartCache(dict):
    """Packed ids of text parts; a part that is missing is encoded on first use."""

    def __init__(self, encode):
        super().__init__()
        self.encode = encode

    def __missing__(self, part: str) -> bytes:
        ids = self.encode(part)
        if len(part) <= LONGEST_CACHED:
            if len(self) >= CACHED_PARTS:
                self.clear()
            self[part] = ids
        return ids


class PieceCodec:
    """Encodes and decodes with a BPE model that has byte pieces and leaves texts as they are.

    Ids are packed as little-endian unsigned 32-bit integers.
    """

    def __init__(self, model_path: str):
        with open(model_path, "rb") as file:
            model = sentencepiece.SentencePieceProcessor(model_proto=file.read())
        self.begin, self.end, self.unknown = model.bos_id(), model.eos_id(), model.unk_id()
        self.ids, self.scores, self.byte_ids, self.texts = {}, {}, {}, []
        for i in range(model.get_piece_size()):
            name = model.id_to_piece(i)
            if model.is_control(i):
                self.texts.append(b"")
            elif model.is_unknown(i):
                self.texts.append(UNKNOWN_TEXT.encode())
            elif model.is_byte(i):
                self.byte_ids[int(name[1:-1], 16)] = i
                self.texts.append(bytes([int(name[1:-1], 16)]))
            else:
                self.ids[name], self.scores[name] = i, model.get_score(i)
                self.texts.append(name.replace(SPACE, " ").encode())
        self.starts_with_space = {i for name, i in self.ids.items() if name.startswith(SPACE)}
        self._prepare_units()
        self.parts = PartCache(self._encode_part)

    def _prepare_units(self) -> None:
        """Tables by unit: a piece, or a character that has none but occurs in a longer one.

        Unit 0 is the empty text before the first piece.
        """
        long_names = [name for name in self.ids if len(name) > 1]
        joined = {character for name in long_names for character in name}
        self.units = ["", *self.ids, *sorted(joined - self.ids.keys())]
        self.packed = [b"", *map(self.pack, self.units[1:])]
        self.lengths = list(map(len, self.units))
        numbers = {unit: number for number, unit in enumerate(self.units)}
        self.shorter = [next((numbers[unit[:n]] for n in range(len(unit) - 1, 0, -1) if unit[:n] in numbers), 0) for unit in self.units]
        self.fits: dict[int, bool] = {}
        self.automaton = ahocorasick.Automaton()
        for unit, number in numbers.items():
            if unit:
                self.automaton.add_word(unit, number)
        self.automaton.make_automaton()
        # A part holds only characters that longer pieces consist of, or is a single character.
        inner = any(SPACE in name.lstrip(SPACE) for name in long_names)
        letters = "".join(map(re.escape, sorted(joined - {SPACE})))
        self.pattern = re.compile(f"[{SPACE}{letters}]+|." if inner else f"{SPACE}+[{letters}]*|[{letters}]+|.", re.DOTALL)

    def pack(self, piece: str) -> bytes:
        """The id of a piece, or those of the bytes of a character without a piece."""
        known = self.ids.get(piece)
        ids = [self.byte_ids.get(byte, self.unknown) for byte in piece.encode()] if known is None else [known]
        return np.array(ids, "<u4").tobytes()

    def merge(self, text: str) -> list[str]:
        """Characters merged by falling score, the leftmost pair first among equals."""
        symbols, score = list(text), self.scores.get
        scores = [score(a + b) for a, b in zip(symbols, symbols[1:])]
        while found := [value for value in scores if value is not None]:
            at = scores.index(max(found))
            symbols[at : at + 2] = [symbols[at] + symbols[at + 1]]
            del scores[at]
            if at:
                scores[at - 1] = score(symbols[at - 1] + symbols[at])
            if at < len(scores):
                scores[at] = score(symbols[at] + symbols[at + 1])
        return symbols

    def compatible(self, left: int, right: int) -> bool:
        """Whether merging the characters of two units gives exactly these two again."""
        if len(self.fits) >= CACHED_PAIRS:
            self.fits.clear()
        pair = [self.units[unit] for unit in (left, right) if unit]
        fits = self.fits[left * len(self.units) + right] = self.merge("".join(pair)) == pair
        return fits

    def _encode_part(self, part: str) -> bytes:
        if len(part) == 1:
            return self.pack(part)
        lengths, shorter, fits, size = self.lengths, self.shorter, self.fits, len(self.units)
        longest = [0] * (len(part) + 1)
        for end, unit in self.automaton.iter(part):
            longest[end - lengths[unit] + 1] = unit
        failed = bytearray(len(part) + 1)
        chosen, at, unit = [0], 0, longest[0]
        while at < len(part):
            left = chosen[-1]
            while unit:
                if not failed[at + lengths[unit]]:
                    fit = fits.get(left * size + unit)
                    if fit or fit is None and self.compatible(left, unit):
                        break
                unit = shorter[unit]
            if unit:
                chosen.append(unit)
                at += lengths[unit]
                unit = longest[at]
            else:
                failed[at] = 1
                unit = chosen.pop()
                at -= lengths[unit]
        return b"".join([self.packed[unit] for unit in chosen])

    def encode(self, text: str) -> bytes:
        """Packed ids of a text, without begin and end."""
        if not text:
            return b""
        spaced = SPACE + text.replace(" ", SPACE)
        return b"".join(map(self.parts.__getitem__, self.pattern.findall(spaced)))

    def decode(self, packed: bytes) -> str:
        """The text of packed ids; begin and end give nothing, nor does the space put before a text."""
        ids = np.frombuffer(packed, "<u4").tolist()
        text = b"".join(map(self.texts.__getitem__, ids))
        first = next((i for i in ids if self.texts[i]), None)
        return text[first in self.starts_with_space :].decode("utf-8", "each_byte")


@lru_cache(maxsize=2)
def load_codec(model_path: str) -> PieceCodec:
    """The codec of a model file, built once in each worker process."""
    return PieceCodec(model_path)


def _with_ends(codec: PieceCodec, text: str | None) -> bytes:
    return np.uint32(codec.begin).tobytes() + codec.encode(text or "") + np.uint32(codec.end).tobytes()


def encode_texts(docs: DataFrame, model_path: str) -> DataFrame:
    """``doc_id`` and ``ids`` (array of int, with begin and end) for each row of ``docs`` (doc_id, text).

    Null and empty texts give begin and end alone; repeated rows are encoded
    each, other columns are left out.  ``model_path`` must be readable where
    tasks run.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = load_codec(model_path)
        for batch in text_blocks(batches):
            packed = [_with_ends(codec, text) for text in batch.column("text").to_pylist()]
            ends = np.cumsum([0, *(len(own) // 4 for own in packed)]).astype(np.int32)
            ids = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.frombuffer(b"".join(packed), "<i4")))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), ids], names=["doc_id", "ids"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(encode, f"doc_id {kind}, ids array<int>")


def decode_ids(encoded: DataFrame, model_path: str) -> DataFrame:
    """``doc_id`` and ``text`` for each row of ``encoded`` (doc_id, ids); null ids give an empty text."""

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = load_codec(model_path)
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                part = batch.slice(start, 256)
                texts = [codec.decode(np.array(ids or (), "<u4").tobytes()) for ids in part.column("ids").to_pylist()]
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(texts, pa.string())], names=["doc_id", "text"])

    kind = encoded.schema["doc_id"].dataType.simpleString()
    return encoded.select("doc_id", "ids").mapInArrow(decode, f"doc_id {kind}, text string")


def round_trip_digests(docs: DataFrame, model_path: str) -> DataFrame:
    """Token count and digests of the packed ids and of the text decoded from them, for each row.

    Encodes and decodes in one pass, so that ids never leave the task.  Null and
    empty texts have two tokens, begin and end; repeated rows give a row each.
    """

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = load_codec(model_path)
        for batch in text_blocks(batches):
            counts, ids_digests, text_digests = [], [], []
            for text in batch.column("text").to_pylist():
                packed = _with_ends(codec, text)
                counts.append(len(packed) // 4)
                ids_digests.append(hashlib.sha256(packed).hexdigest())
                text_digests.append(hashlib.sha256(codec.decode(packed).encode()).hexdigest())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(counts, pa.int64()), pa.array(ids_digests, pa.string()), pa.array(text_digests, pa.string())],
                names=["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"],
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(digest, f"doc_id {kind}, n_tokens long, ids_sha256 string, decoded_sha256 string")


def document_piece_round_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Encode every document into pieces and decode it again, with digests of both."""
    return round_trip_digests(read_documents(spark, folder), os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
