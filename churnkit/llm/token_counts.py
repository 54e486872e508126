"""Token counts by rank-synchronous merging of ragged arrays.

A sentencepiece BPE model merges within words only, so a text has as many tokens as its
words together.  Words that a task has not met yet are gathered into one flat array of
symbols with word boundaries, and all of them merge at once: every round finds the best
pair of each word, applies it wherever it occurs in that word, and drops the words that
have no pair left.  The symbols that survive are counted.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnkit.llm.common import read_table, tokenizer_file

SPACE = "▁"                    # stands for a blank in pieces
RUNS = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")
KNOWN_WORDS = 300_000               # counts that a task remembers, at most
NEVER = np.iinfo(np.int64).max


class MergeTable:
    """Pairs of symbols that a sentencepiece BPE model merges, and their ranks."""

    def __init__(self, model: bytes):
        processor = sentencepiece.SentencePieceProcessor(model_proto=model)
        if processor.normalize(" a  ﬁ") != f"{SPACE}{SPACE}a{SPACE}{SPACE}ﬁ":
            raise ValueError("only models that leave texts as they are, but for a blank in front, can be counted")
        size = processor.get_piece_size()
        pieces = [(processor.id_to_piece(k), processor.get_score(k)) for k in range(size)
                  if not (processor.is_control(k) or processor.is_unknown(k) or processor.is_unused(k)
                          or processor.is_byte(k))]
        if any(SPACE in piece.lstrip(SPACE) for piece, _ in pieces):
            raise ValueError("the model has pieces that go on past a blank")
        ids = {piece: k for k, (piece, _) in enumerate(pieces)}
        # Letters that only occur inside pieces take part in merges, but stand as bytes alone.
        letters = sorted({c for piece, _ in pieces for c in piece if c not in ids})
        self.ids = ids | {c: len(ids) + k for k, c in enumerate(letters)}
        self.known = len(ids)
        ranks = {score: k for k, score in enumerate(sorted({s for _, s in pieces}, reverse=True))}
        # What a symbol counts for if it stays alone: a letter that is no piece, its bytes.
        self.sizes = np.array([1] * self.known + [len(c.encode("utf-8")) for c in letters], np.int64)
        # Symbols of single characters; unknown ones are minus the length of their bytes.
        points = np.arange(0x110000)
        self.letters = -1 - (points > 0x7F).astype(np.int32) - (points > 0x7FF) - (points > 0xFFFF)
        for piece, k in self.ids.items():
            if len(piece) == 1:
                self.letters[ord(piece)] = k
        pairs = [(self.ids[piece[:k]], self.ids[piece[k:]], ranks[score], ids[piece])
                 for piece, score in pieces for k in range(1, len(piece))
                 if piece[:k] in self.ids and piece[k:] in self.ids]
        self._fill(*(np.array(x, np.int64) for x in zip(*pairs)))

    def _fill(self, left: np.ndarray, right: np.ndarray, ranks: np.ndarray, merged: np.ndarray) -> None:
        """Spread the pairs over a sparse table; ``tries`` is the most places one may be at."""
        self.mask = (1 << (8 * len(left)).bit_length()) - 1
        self.keys = np.full(self.mask + 1, -1, np.int64)
        self.ranks, self.merged = np.full(self.mask + 1, NEVER), np.zeros(self.mask + 1, np.int64)
        key, place, self.tries = left << 32 | right, self._place(left, right), 0
        while len(key):
            free = self.keys[place] < 0
            self.keys[place[free]] = key[free]          # the last of equal places wins
            won = self.keys[place] == key
            self.ranks[place[won]], self.merged[place[won]] = ranks[won], merged[won]
            key, place, ranks, merged = key[~won], (place[~won] + 1) & self.mask, ranks[~won], merged[~won]
            self.tries += 1

    def _place(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return (left * 0x9E3779B1 + right * 0x85EBCA6B >> 7) & self.mask

    def look_up(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rank and merged symbol of each pair; NEVER if it does not merge."""
        key, place = left << 32 | right, self._place(left, right)
        for _ in range(self.tries - 1):
            other = self.keys[place] != key
            other &= self.keys[place] >= 0
            if not other.any():
                break
            place[other] = (place[other] + 1) & self.mask
        found = (self.keys[place] == key) & (left >= 0) & (right >= 0)
        return np.where(found, self.ranks[place], NEVER), self.merged[place]

    def count(self, words: list[str], one_at_a_time: bool = False) -> np.ndarray:
        """Tokens of every (non-empty) word.

        A pair that occurs several times in a word merges everywhere at once.  Should such
        a merge open up a better pair than itself, the order could matter, and the word is
        counted again with one merge at a time.
        """
        letters = "".join(words).encode("utf-32-le", "surrogatepass")
        symbol = self.letters[np.frombuffer(letters, "<u4")].astype(np.int64)
        word = np.repeat(np.arange(len(words)), np.fromiter(map(len, words), np.int64, len(words)))
        tokens = np.zeros(len(words), np.int64)
        last_best = np.full(len(words), -1)
        many, again = np.zeros(len(words), bool), np.zeros(len(words), bool)
        rank, merged = self.look_up(symbol[:-1], symbol[1:])
        rank, merged = np.append(rank, NEVER), np.append(merged, 0)
        rank[:-1][word[1:] != word[:-1]] = NEVER
        while len(symbol):
            starts = np.flatnonzero(np.append(True, word[1:] != word[:-1]))
            owners, best = word[starts], np.minimum.reduceat(rank, starts)
            again[owners[many[owners] & (best < last_best[owners])]] = True
            last_best[owners] = best
            each = np.repeat(best, np.diff(np.append(starts, len(symbol))))
            done = each == NEVER
            if done.any():
                left = symbol[done]
                np.add.at(tokens, word[done], np.where(left < 0, -left, self.sizes[left]))
            chosen = np.flatnonzero((rank == each) & ~done)
            if one_at_a_time:
                chosen = chosen[np.append(True, np.diff(word[chosen]) != 0)[:len(chosen)]]
            chosen = _every_other(chosen)
            owner = word[chosen]
            many[:] = False
            many[owner[1:][owner[1:] == owner[:-1]]] = True
            symbol[chosen] = merged[chosen]
            stay, fresh = ~done, np.zeros(len(symbol), bool)
            stay[chosen + 1] = False
            fresh[chosen] = True
            fresh[np.maximum(chosen - 1, 0)] = True
            symbol, word, rank, merged, fresh = (x[stay] for x in (symbol, word, rank, merged, fresh))
            # Only pairs with a merged symbol have changed.
            at = np.flatnonzero(fresh[:-1])
            rank[at], merged[at] = self.look_up(symbol[at], symbol[at + 1])
            rank[at[word[at] != word[at + 1]]] = NEVER
            rank[-1:] = NEVER
        if again.any():
            unsure = np.flatnonzero(again)
            tokens[unsure] = self.count([words[k] for k in unsure], one_at_a_time=True)
        return tokens


def _every_other(places: np.ndarray) -> np.ndarray:
    """Of pairs that overlap in a row, every second one, from the left."""
    if not len(places):
        return places
    order = np.arange(len(places))
    row_start = np.maximum.accumulate(np.where(np.append(True, np.diff(places) != 1), order, 0))
    return places[(order - row_start) % 2 == 0]


class TokenCounter:
    """Counts the tokens of whole texts, remembering the words met before."""

    def __init__(self, model: bytes):
        self.table = MergeTable(model)
        self.words: dict[str, int] = {}

    def count(self, texts: list[str | None]) -> list[int]:
        """Tokens of every text; NULL and empty texts have none."""
        split = [self._split(t) if t else [] for t in texts]
        fresh = list(set().union(*split).difference(self.words))
        if len(self.words) + len(fresh) > KNOWN_WORDS:
            self.words.clear()
            fresh = list(set().union(*split))
        self.words.update(zip(fresh, self.table.count([SPACE + w for w in fresh]).tolist()))
        return [sum(map(self.words.__getitem__, words)) for words in split]

    @staticmethod
    def _split(text: str) -> list[str]:
        """Words without the one blank that the model puts or finds in front of each."""
        if "  " in text or SPACE in text or text[0] == " " or text[-1] == " ":
            return [w[1:] for w in RUNS.findall(SPACE + text.replace(" ", SPACE))]
        return text.split(" ")


def count_tokens(docs: DataFrame, model: bytes, limit: int) -> DataFrame:
    """``doc_id, n_bytes, n_tokens, over_limit`` for every row of ``docs``.

    Counts are those of the sentencepiece library without begin and end tokens.  NULL
    counts as the empty text, which has no tokens.  Other columns are ignored.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = TokenCounter(model)
        for batch in batches:
            counts = counter.count(batch.column("text").to_pylist())
            sizes = batch.column("text").cast(pa.binary())
            n_bytes = [len(b.as_py() or b"") for b in sizes]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(n_bytes, pa.int64()), pa.array(counts, pa.int64())],
                ["doc_id", "n_bytes", "n_tokens"])

    schema = docs.select("doc_id", F.lit(0).cast("long").alias("n_bytes"), F.lit(0).cast("long").alias("n_tokens")).schema
    counted = docs.select("doc_id", "text").mapInArrow(run, schema)
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens of every document by a 32,000-piece model, against a context of 4096."""
    return count_tokens(read_table(spark, tables_dir, "documents"), tokenizer_file("piece_bpe_32k.model"), limit=4096)
