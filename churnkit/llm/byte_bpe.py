"""Byte-level BPE encoding and decoding as a tree reduction.

A text is halved until its parts are short, the parts are encoded, and neighbours are
joined up the tree.  Where two halves meet, a window of text round the seam is encoded
again.  The window grows until both its ends lie where a change between letters, numbers,
other signs and white space begins a new split match whatever surrounds it.  Encoding is a
homomorphism at such places, so the tokens outside the window can't change any more:
joining is associative, and no step but the last needs more than a window of context.
Decoding concatenates token bytes up the same tree.
"""

from __future__ import annotations

import base64
import unicodedata
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnkit.llm.common import read_table, tokenizer_file

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
PART = 1024             # characters that are encoded without halving
WINDOW = 32             # characters on each side of a seam, at first
NO_IDS = np.zeros(0, np.uint32)
# Python counts these as white space, the split pattern does not.
SEPARATORS = "\x1c\x1d\x1e\x1f"


@lru_cache(maxsize=1 << 16)
def kind(char: str) -> str | None:
    """``L`` (letter), ``N`` (number), ``S`` (white space) or ``O`` (other), as the split pattern has it.

    None where versions of Unicode may disagree: unassigned characters and those past U+FFFF.
    """
    category = unicodedata.category(char)
    if char > "\uffff" or category == "Cn" or char in SEPARATORS:
        return None
    return "S" if char.isspace() else category[0] if category[0] in "LN" else "O"


def always_splits(before: str, char: str) -> bool:
    """Whether a split match begins between two characters whatever surrounds them.

    White space may belong to what follows it, and an apostrophe to the letters after it.
    """
    first, second = kind(before), kind(char)
    return None not in (first, second) and first not in ("S", second) and not (before == "'" and second == "L")


def read_ranks(ranks_file: bytes) -> dict[bytes, int]:
    """Token bytes and their ranks from a rank file (base64 and rank on each line)."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks_file.splitlines())}


class TreeCodec:
    """Encodes and decodes whole texts with the ranks of a byte-level BPE vocabulary."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN,
                 part: int = PART, window: int = WINDOW):
        self.part, self.window = part, window
        encoding = tiktoken.Encoding("ranks", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})
        self._short = encoding.encode_ordinary
        self._bytes = {rank: token for token, rank in ranks.items()}

    def encode(self, text: str | None) -> np.ndarray:
        """The ids of a text (NULL: of the empty text) as unsigned 32-bit integers."""
        return np.array(self._encode(text or "", 0, len(text or "")), np.uint32)

    def _encode(self, text: str, start: int, end: int) -> list[int]:
        if end - start <= self.part:
            return self._short(text[start:end])
        middle = (start + end) // 2
        return self._join(text, start, middle, end,
                          self._encode(text, start, middle), self._encode(text, middle, end))

    def _join(self, text: str, start: int, seam: int, end: int, left: list[int], right: list[int]) -> list[int]:
        """Ids of text[start:end] from those of its two halves."""
        first = self._stable(text, start, seam, -1)
        last = self._stable(text, seam, end, 1)
        stale_left = len(self._short(text[first:seam]))
        stale_right = len(self._short(text[seam:last]))
        del left[len(left) - stale_left:]
        left += self._short(text[first:last])
        left += right[stale_right:] if stale_right else right
        return left

    def _stable(self, text: str, start: int, end: int, way: int) -> int:
        """The place nearest to the seam where a new split match always begins.

        The seam is at ``end`` when looking back (``way`` -1), else at ``start``.  If a
        half has no such place, its outer end is one: nothing lies beyond it yet.
        """
        size = self.window
        while size < end - start:
            part = text[end - size:end] if way < 0 else text[start:start + size]
            nearest_first = range(size - 1, 0, -1) if way < 0 else range(1, size)
            place = next((k for k in nearest_first if always_splits(part[k - 1], part[k])), None)
            if place is not None:
                return end - size + place if way < 0 else start + place
            size *= 4
        return start if way < 0 else end

    def decode(self, ids: np.ndarray) -> bytes:
        """The bytes of the ids, concatenated up the tree."""
        if len(ids) <= self.part:
            return b"".join(map(self._bytes.__getitem__, ids.tolist()))
        middle = len(ids) // 2
        return self.decode(ids[:middle]) + self.decode(ids[middle:])


def encode_documents(docs: DataFrame, ranks_file: bytes) -> DataFrame:
    """``doc_id, n_tokens, ids`` for every row of ``docs``.

    ``ids`` holds little-endian unsigned 32-bit integers.  NULL and empty texts have no
    ids.  Other columns are ignored, and repeated rows are encoded like any other.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = TreeCodec(read_ranks(ranks_file))
        for batch in batches:
            ids = [codec.encode(t.as_py()).astype("<u4").tobytes() for t in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(ids, pa.binary())], ["doc_id", "ids"])

    schema = docs.select("doc_id", F.lit(b"").alias("ids")).schema
    encoded = docs.select("doc_id", "text").mapInArrow(run, schema)
    return encoded.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), "ids")


def decode_documents(encoded: DataFrame, ranks_file: bytes) -> DataFrame:
    """``encoded`` rows (``doc_id, n_tokens, ids``) with their ``decoded`` bytes.

    NULL ids decode to NULL.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = TreeCodec(read_ranks(ranks_file))
        for batch in batches:
            texts = [None if (b := ids.as_py()) is None else codec.decode(np.frombuffer(b, "<u4"))
                     for ids in batch.column("ids")]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.binary())],
                                             [*batch.schema.names, "decoded"])

    rows = encoded.select("doc_id", "n_tokens", "ids")
    return rows.mapInArrow(run, rows.withColumn("decoded", F.lit(None).cast("binary")).schema)


def round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode every document and decode its ids, with digests of both."""
    ranks = tokenizer_file("byte_bpe_multi_50k.tiktoken")
    decoded = decode_documents(encode_documents(read_table(spark, tables_dir, "documents"), ranks), ranks)
    return decoded.select("doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"),
                          F.sha2("decoded", 256).alias("decoded_sha256"))
