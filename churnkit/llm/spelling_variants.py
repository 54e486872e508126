"""Groups of words that are spelling variants of each other.

Two words are near if one inserted, deleted or replaced letter turns one into the other.
As a vector with one binary dimension for each letter and each of its repeats, a word's
letters then change in two places at most.  The letters are dealt into ``PARTS`` parts;
whichever two parts hold the changes, the others are equal in both words.  So every word
gets one signature for each choice of parts to leave out, words with an equal signature are
brought together, and only those are compared letter by letter.

An edit also leaves one half of a word as it was.  The signatures hold that half too, once
the first and once the last, so that words of common syllables don't all meet.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from itertools import combinations
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnkit.llm.common import read_table, stored

LETTER_RUN = re.compile("[A-Za-zÀ-ÿ]+")
PARTS = 4
LEFT_OUT = list(combinations(range(PARTS), 2))
WORDS_AT_ONCE = 1_000_000       # counted by a task before it passes them on
LETTERS_AT_ONCE = 20_000_000    # compared by a task at a time
ODD = np.uint64(0x9E3779B97F4A7C15)
LETTER_CODES = np.random.default_rng(11).integers(1, 2 ** 63, 256, np.uint64) * np.uint64(2) + np.uint64(1)


def word_counts(docs: DataFrame, least_letters: int = 5, least_count: int = 3, drop_every: int = 97) -> DataFrame:
    """``word, n``: the letter runs of whole texts, and how often each occurs.

    Only A-Z are lower-cased.  One in ``drop_every`` runs of a document, picked by a hash of
    the document and the run, loses one letter: misspellings for words to be grouped with.
    Words of fewer letters or occurrences are left out.  A row without an id hashes as if
    its id were empty.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: Counter[str] = Counter()

        def taken() -> pa.RecordBatch:
            batch = pa.RecordBatch.from_arrays([pa.array(list(totals), pa.string()),
                                                pa.array(list(totals.values()), pa.int64())], ["word", "n"])
            totals.clear()
            return batch

        for batch in batches:
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                start = crc32(f"{'' if doc_id is None else doc_id}:".encode())
                lowered = (text.as_py() or "").encode("utf-8", "surrogatepass").lower().decode("utf-8", "surrogatepass")
                for word, n in Counter(LETTER_RUN.findall(lowered)).items():
                    if len(word) < least_letters:
                        continue
                    code = crc32(word.encode(), start)
                    if code % drop_every == 0:
                        at = code % len(word)
                        word = word[:at] + word[at + 1:]
                    if len(word) >= least_letters:
                        totals[word] += n
            if len(totals) >= WORDS_AT_ONCE:
                yield taken()
        yield taken()

    found = docs.select("doc_id", "text").mapInArrow(run, "word string, n long")
    return found.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least_count)


def signatures(words: list[str]) -> Iterator[tuple[int, bool, np.ndarray]]:
    """(way, longer, signature of every word) for each way to leave letters out.

    A word is signed as itself and, ``longer``, as one that has a letter more than the word
    it is compared with.  Signatures start with the shorter length and the way.
    """
    lengths = np.array([len(w) for w in words])
    ends = np.cumsum(lengths)
    starts = ends - lengths
    letters = np.frombuffer("".join(words).encode("latin-1"), np.uint8)
    codes = LETTER_CODES[letters]
    owner = np.repeat(np.arange(len(words)), lengths)
    at = np.arange(len(letters))

    def summed(values: np.ndarray) -> np.ndarray:
        return np.concatenate((np.zeros(1, np.uint64), np.cumsum(values, dtype=np.uint64)))

    parts = [summed(codes * (letters % PARTS == k)) for k in range(PARTS)]
    parts = [(total[ends] - total[starts]) * np.uint64(2 * k + 3) for k, total in enumerate(parts)]
    powers = np.cumprod(np.full(int(lengths.max(initial=0)) + 1, ODD), dtype=np.uint64)
    forward, backward = summed(codes * powers[at - starts[owner]]), summed(codes * powers[ends[owner] - 1 - at])
    for longer in (False, True):
        shorter = lengths - longer
        half = shorter // 2
        sides = (forward[starts + half] - forward[starts], backward[ends] - backward[ends - half])
        for way, (side, left_out) in enumerate((s, o) for s in sides for o in LEFT_OUT):
            mixed = sum((parts[k] for k in range(PARTS) if k not in left_out), side * ODD)
            mixed = (mixed ^ (mixed >> np.uint64(29))) * ODD
            head = (np.minimum(shorter, 2 ** 15 - 1) << 4 | way).astype(np.uint64)
            yield way, longer, (head << np.uint64(44) | mixed >> np.uint64(20)).view(np.int64)


def signed_words(words: DataFrame) -> DataFrame:
    """``signature, longer, word, n``: every word under each of its signatures."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, longer, signature in signatures(batch.column("word").to_pylist()):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(signature), pa.array(np.full(batch.num_rows, longer)), batch.column("word"), batch.column("n")],
                    ["signature", "longer", "word", "n"])

    return words.select("word", "n").mapInArrow(run, "signature long, longer boolean, word string, n long")


def _edits(shorter: np.ndarray, other: np.ndarray, longer: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which pairs of rows of letters are one edit apart, and where.

    Rows end in zeros.  Where ``longer`` is set, the other word has one letter more.
    """
    rows = np.arange(len(shorter))
    apart = shorter != other
    first = apart.argmax(axis=1)
    replaced = apart.sum(axis=1) == 1
    # With a letter more, what follows the first difference is the same, one place later.
    moved = shorter[:, :-1] != other[:, 1:]
    last = moved.shape[1] - 1 - moved[:, ::-1].argmax(axis=1)
    inserted = ~moved.any(axis=1) | (last < first)
    return np.where(longer, inserted & apart[rows, first], replaced), first


def near_words(signature: np.ndarray, longer: np.ndarray, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions ``i, j`` of near words that share a signature; all are sorted by signature.

    A pair that several signatures bring together counts in one of them only.
    """
    letters = np.zeros((len(words), words.itemsize + 1), np.uint8)
    letters[:, :-1] = words.view(np.uint8).reshape(len(words), -1)
    way = (signature >> 44) & 15
    excluded = np.array(LEFT_OUT)[way % len(LEFT_OUT)]
    found = [np.zeros((2, 0), np.int64)]
    i, step = np.arange(len(words)), 1
    while True:
        i = i[i + step < len(words)]
        i = i[signature[i] == signature[i + step]]
        if not len(i):
            break
        a = i[~(longer[i] & longer[i + step])]
        b = a + step
        a, b = np.where(longer[a], b, a), np.where(longer[a], a, b)
        near, at = _edits(letters[a], letters[b], longer[b])
        a, b, at = a[near], b[near], at[near]
        one, two = letters[b, at] % PARTS, np.where(longer[b], letters[b, at], letters[a, at]) % PARTS
        low, high = np.minimum(one, two), np.maximum(one, two)
        # Changes within one part are left out with any second part: the first one counts.
        alone = low == high
        low, high = np.where(alone & (low > 0), 0, low), np.where(alone & (low == 0), 1, high)
        half = (np.char.str_len(words[a])) // 2
        counts = (excluded[a, 0] == low) & (excluded[a, 1] == high) & ((way[a] < len(LEFT_OUT)) | (at < half))
        found.append(np.stack([a[counts], b[counts]]))
        step += 1
    i, j = np.concatenate(found, axis=1)
    return i, j


def near_summaries(signed: DataFrame) -> DataFrame:
    """``word, n_near, form_n, form``: near words by signature, their number and the most frequent."""
    ordered = signed.repartition("signature").sortWithinPartitions("signature")

    def summary(batch: pa.Table) -> pa.RecordBatch:
        signature, longer = batch["signature"].to_numpy(), batch["longer"].to_numpy()
        words = np.array([w.encode("latin-1") for w in batch["word"].to_pylist()])
        n = batch["n"].to_numpy()
        i, j = near_words(signature, longer, words)
        word, other = np.concatenate([i, j]), np.concatenate([j, i])
        order = np.lexsort((words[other], -n[other], word))
        word, other = word[order], other[order]
        firsts = np.flatnonzero(np.concatenate(([True], word[1:] != word[:-1]))[:len(word)])
        counts = np.diff(np.append(firsts, len(word)))
        texts = batch["word"].combine_chunks()
        return pa.RecordBatch.from_arrays(
            [texts.take(pa.array(word[firsts])), pa.array(counts), pa.array(n[other[firsts]]),
             texts.take(pa.array(other[firsts]))], ["word", "n_near", "form_n", "form"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept: list[pa.RecordBatch] = []
        letters, full = 0, LETTERS_AT_ONCE
        for batch in batches:
            if not batch.num_rows:
                continue
            kept.append(batch)
            # The last word is among the longest so far, as signatures start with the length.
            letters += batch.num_rows * (len(batch["word"][-1].as_py()) + 2)
            if letters >= full:
                table = pa.Table.from_batches(kept)
                signature = table["signature"].to_numpy()
                cut = int(np.searchsorted(signature, signature[-1]))       # the last group may go on
                if cut:
                    yield summary(table.slice(0, cut))
                kept = table.slice(cut).to_batches()
                letters = sum(b.num_rows * (len(b["word"][-1].as_py()) + 2) for b in kept)
                full = max(LETTERS_AT_ONCE, 2 * letters)
        if kept:
            yield summary(pa.Table.from_batches(kept))

    return ordered.mapInArrow(run, "word string, n_near long, form_n long, form string")


def last_forms(forms: DataFrame) -> DataFrame:
    """``word, root``: where following ``form`` from each word ends.

    Each round doubles the steps taken, so the number of rounds is logarithmic in the
    longest way.
    """
    ways = stored(forms.select("word", F.col("form").alias("root")), "spelling-roots")
    while True:
        ahead = ways.select(F.col("word").alias("root"), F.col("root").alias("next"))
        ways = stored(ways.join(ahead, "root", "left").select(
            "word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "spelling-roots")
        if not ways.where("moved").head(1):
            return ways.select("word", "root")
        ways = ways.select("word", "root")


def spelling_variants(words: DataFrame, times: int = 2) -> DataFrame:
    """``word, form, root, n, n_near, form_n`` for every row of ``words`` (``word``, ``n``).

    Words are distinct and hold code points up to U+00FF.  ``n_near`` counts the near words of
    a word.  ``form`` is the most frequent of them (the first in code-point order on a tie) if
    it occurs at least ``times`` as often as the word, else NULL, and ``form_n`` how often it
    occurs.  ``root`` is the last form that following forms leads to, or the word itself.
    An empty table gives no rows.
    """
    best = near_summaries(signed_words(words)).groupBy("word").agg(
        F.sum("n_near").alias("n_near"), F.min(F.struct(F.negative("form_n").alias("order"), "form")).alias("best"))
    usual = -F.col("best.order") >= times * F.col("n")
    found = stored(words.join(best, "word", "left").select(
        "word", F.when(usual, F.col("best.form")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(usual, -F.col("best.order")).alias("form_n")), "spelling-forms")
    roots = last_forms(found.where("form is not null"))
    return found.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def document_spelling_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spelling variants among the words of all documents."""
    return spelling_variants(stored(word_counts(read_table(spark, tables_dir, "documents")), "word-counts"))
