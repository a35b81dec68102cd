"""Exact token counts, with huge texts encoded in overlapping chunks.

A chunk's tokens near its end may differ from those of the whole text.  The
next chunk therefore starts earlier, and the two are spliced where both put a
token boundary at a place that no token can span: a space between two other
characters, or a change between letters, digits and punctuation.  If the overlap
holds no such place, it is widened.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator

import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from marquee.llm.text import read_documents, text_blocks

CHUNK = 32_768
OVERLAP = 256
CACHED_RUNS = 200_000
LONGEST_CACHED = 64
# What str.isspace and re count as white space but Unicode's property does not.
_SOLID = r"[\S\x1c-\x1f]"
_RUNS = re.compile(rf" ?{_SOLID}+|[^\S\x1c-\x1f]+(?!{_SOLID})|[^\S\x1c-\x1f]+")
# An apostrophe may belong to the letters after it.
_BREAK = regex.compile(
    rf"(?<={_SOLID}) (?={_SOLID})"
    r"|(?<=\p{L})(?=[\p{N}\p{P}\p{S}])|(?<=\p{N})(?=[\p{L}\p{P}\p{S}])|(?<=[\p{P}\p{S}])(?<!')(?=[\p{L}\p{N}])"
)


class TokenCounter:
    """Counts tokens as a byte-level BPE file of the tokenizers library gives them.

    That pre-tokeniser starts a new token at every single space between two
    other characters, so runs between such spaces are counted once and
    remembered.  The file's added tokens are matched before any splitting:
    ordinary texts that hold one go to the library whole, and huge ones are
    divided there first.
    """

    def __init__(self, path: str, chunk: int = CHUNK, overlap: int = OVERLAP):
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        tokens = self.tokenizer.get_added_tokens_decoder().values()
        self.added = [token.content for token in tokens]
        # Tokens that take in spaces or need word borders can't be told from their text alone.
        plain = not any(token.lstrip or token.rstrip or token.single_word for token in tokens)
        self.divider = re.compile("|".join(map(re.escape, sorted(self.added, key=len, reverse=True)))) if self.added and plain else None
        self.chunk, self.overlap = chunk, overlap
        self.known: dict[str, int] = {}

    def count_batch(self, texts: list[str]) -> list[int]:
        """Token counts of texts of ordinary length."""
        split = [[text] if any(token in text for token in self.added) else _RUNS.findall(text) for text in texts]
        missing = list({run for runs in split for run in runs if run not in self.known})
        encoded = self.tokenizer.encode_batch_fast(missing, add_special_tokens=False)
        self.known.update(zip(missing, map(len, encoded)))
        counts = [sum(map(self.known.__getitem__, runs)) for runs in split]
        for run in missing:
            if len(run) > LONGEST_CACHED:
                del self.known[run]
        if len(self.known) > CACHED_RUNS:
            self.known.clear()
        return counts

    def _starts(self, text: str) -> dict[int, int]:
        """Number of tokens before each token start."""
        encoded = self.tokenizer.encode(text, add_special_tokens=False)
        return {start: i for i, (start, _) in reversed(list(enumerate(encoded.offsets)))} | {len(text): len(encoded)}

    def count_huge(self, text: str) -> int:
        """Token count of one text of any length."""
        if not any(token in text for token in self.added):
            return self._count_part(text)
        if self.divider is None:
            return len(self.tokenizer.encode(text, add_special_tokens=False))
        total, start = 0, 0
        for match in self.divider.finditer(text):
            total += self._count_part(text[start : match.start()]) + 1
            start = match.end()
        return total + self._count_part(text[start:])

    def _count_part(self, text: str) -> int:
        """Token count of a text without added tokens, holding the tokens of two chunks at a time."""
        total, start, end, overlap = 0, 0, self.chunk, self.overlap
        left = None
        while end + overlap < len(text):
            left = self._starts(text[start : end + overlap])
            right = self._starts(text[end : end + 2 * overlap])
            # Places in the overlap where both chunks start a token at an unspannable break.
            common = (
                match.start()
                for match in _BREAK.finditer(text, end + 1, end + overlap)
                if match.start() - start in left and match.start() - end in right
            )
            splice = next(common, None)
            if splice is None:
                overlap *= 2
                continue
            total += left[splice - start]
            start, end, overlap = splice, splice + self.chunk, self.overlap
        return total + len(self.tokenizer.encode(text[start:], add_special_tokens=False))


def count_tokens(docs: DataFrame, path: str, chunk: int = CHUNK, overlap: int = OVERLAP) -> DataFrame:
    """``doc_id``, ``n_bytes`` and ``n_tokens`` for each row of ``docs`` (doc_id, text).

    Null texts count as empty.  ``path`` names a byte-level BPE file of the
    tokenizers library and must be readable where tasks run.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        counter = TokenCounter(path, chunk, overlap)
        for batch in text_blocks(batches):
            texts = [text or "" for text in batch.column("text").to_pylist()]
            short = iter(counter.count_batch([text for text in texts if len(text) <= chunk]))
            counts = [next(short) if len(text) <= chunk else counter.count_huge(text) for text in texts]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array([len(text.encode()) for text in texts], pa.int64()), pa.array(counts, pa.int64())],
                names=["doc_id", "n_bytes", "n_tokens"],
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(count, f"doc_id {kind}, n_bytes long, n_tokens long")


def document_token_counts(spark: SparkSession, folder: str, limit: int = 512) -> DataFrame:
    """Token count of every document and whether it exceeds ``limit``."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return count_tokens(read_documents(spark, folder), path).withColumn("over_limit", F.col("n_tokens") > limit)
