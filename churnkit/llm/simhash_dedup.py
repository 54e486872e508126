"""Near-duplicates by SimHash fingerprints and a binary trie self-join.

Fingerprints within ``max_bits`` of each other are found by walking pairs of trie
nodes: both nodes descend together, each step on different branches costs one bit,
and a pair is pruned once it has spent more than the budget.

The tries' top levels decide which task does the walk.  The 64 bits are cut into
``max_bits + 1`` blocks; two fingerprints that differ in at most ``max_bits`` bits
agree in one block at least, and the same holds for the bits outside that block.  So
there is one trie for each block and part of the rest, with these bits on top and no
budget for them: only equal tops can pair, and each such subtree is walked in one task
with the whole budget for the other bits.  For three bits, equal tops share 28 of the 64
bits, so subtrees stay small in very large tables too.

Only distinct fingerprints enter the tries, so copies cost nothing.  A dense group
of near-copies is not expanded into pairs either: the walk runs with a growing
budget and skips node pairs whose leaves are linked already.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from churnkit.llm.common import read_table, stored
from churnkit.llm.components import connected_components

HASH_SEED = 42
FINGERPRINT_BITS = 64
SUBTREE_ROWS = 500_000          # fingerprints gathered before complete subtrees are walked
HASHES_AT_ONCE = 100_000        # of one text, so long texts need no more memory


def fingerprint(text: str | None, words: int = 3) -> int:
    """SimHash of the word shingles of a whole text.

    A-Z are lower-cased, words are split at ASCII white space, and a shorter text
    is one shingle.  A bit is set if over half of the shingle hashes set it.  A text
    without words (NULL, empty) has fingerprint zero.
    """
    parts = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not parts:
        return 0
    line = b" ".join(parts)
    ends = np.cumsum([len(p) + 1 for p in parts]) - 1
    starts = np.concatenate(([0], ends[:-1] + 1)).tolist()
    ends = ends[min(words, len(parts)) - 1:].tolist()
    votes = np.zeros(FINGERPRINT_BITS, np.int64)
    digest = xxhash.xxh64_intdigest
    for at in range(0, len(ends), HASHES_AT_ONCE):
        part = slice(at, at + HASHES_AT_ONCE)
        hashes = np.array([digest(line[a:b], HASH_SEED) for a, b in zip(starts[part], ends[part])], np.uint64)
        votes += _bit_counts(hashes)
    bits = votes * 2 > len(ends)
    return int(np.packbits(bits[::-1]).view(">u8")[0])


def _bit_counts(hashes: np.ndarray) -> np.ndarray:
    """How many hashes set each bit, lowest bit first."""
    set_bits = np.unpackbits(hashes.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    return set_bits.sum(axis=0, dtype=np.int64)


def fingerprints(docs: DataFrame, words: int = 3) -> DataFrame:
    """``doc_id`` and signed 64-bit ``fingerprint`` of every row of ``docs``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.fromiter((fingerprint(t.as_py(), words) for t in batch.column("text")),
                                np.uint64, batch.num_rows).view(np.int64)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found)],
                                             ["doc_id", "fingerprint"])

    schema = docs.select("doc_id", F.lit(0).cast("long").alias("fingerprint")).schema
    return docs.select("doc_id", "text").mapInArrow(run, schema)


class TrieWalk:
    """Links among the fingerprints of several subtrees, within an error budget.

    ``tops`` says which subtree a fingerprint is in and ``codes`` holds its other
    bits; both are sorted together, so every trie node is a range of positions.
    ``labels`` ends up equal for positions that links connect.
    """

    PAIRS_AT_ONCE = 500_000

    def __init__(self, tops: np.ndarray, codes: np.ndarray, depth: int):
        self.codes, self.depth = codes, depth
        self.labels = np.arange(len(codes))
        edges = np.flatnonzero(np.concatenate(([True], tops[1:] != tops[:-1], [True])))
        self.roots = np.stack([edges[:-1], edges[1:]]) if len(codes) else np.zeros((2, 0), np.int64)

    def link(self, max_bits: int) -> np.ndarray:
        for budget in range(1, max_bits + 1):
            lo, hi = self.roots
            self._walk(np.stack([lo, hi, lo, hi, np.zeros_like(lo)]), self.depth - 1, budget)
        return self.labels

    def _walk(self, pairs: np.ndarray, bit: int, budget: int) -> None:
        """Descend from node pairs (two ranges and the bits spent) to linked leaves."""
        while True:
            if pairs.shape[1] > self.PAIRS_AT_ONCE:      # halves in turn, for memory
                half = pairs.shape[1] // 2
                self._walk(pairs[:, :half], bit, budget)
                pairs = pairs[:, half:]
                continue
            pairs = self._leaves(pairs, bit, budget)
            if not pairs.shape[1] or bit < 0:
                return
            pairs = self._children(pairs, bit, budget)
            bit -= 1

    def _leaves(self, pairs: np.ndarray, bit: int, budget: int) -> np.ndarray:
        """Settle pairs of single fingerprints, and drop pairs that are linked already."""
        a, a_end, b, b_end, spent = pairs
        changes = np.concatenate(([0], np.cumsum(self.labels[1:] != self.labels[:-1]))) if len(self.labels) else self.labels
        linked = ((changes[a] == changes[a_end - 1]) & (changes[b] == changes[b_end - 1])
                  & (self.labels[a] == self.labels[b]))
        single = (a_end - a == 1) & (b_end - b == 1) & ~linked
        i, j = a[single], b[single]
        rest = (self.codes[i] ^ self.codes[j]) & np.uint64((1 << (bit + 1)) - 1)
        near = np.bitwise_count(rest) + spent[single] <= budget
        self._join(i[near], j[near])
        return pairs[:, ~(linked | single)]

    def _children(self, pairs: np.ndarray, bit: int, budget: int) -> np.ndarray:
        a, a_end, b, b_end, spent = pairs
        ones = np.concatenate(([0], np.cumsum((self.codes >> np.uint64(bit)) & np.uint64(1), dtype=np.int64)))
        a_mid, b_mid = a_end - (ones[a_end] - ones[a]), b_end - (ones[b_end] - ones[b])
        across = np.stack([a, a_mid, b_mid, b_end, spent + 1])
        back = np.stack([a_mid, a_end, b, b_mid, spent + 1])[:, a != b]   # a node with itself: once
        found = np.concatenate([np.stack([a, a_mid, b, b_mid, spent]),
                                np.stack([a_mid, a_end, b_mid, b_end, spent]), across, back], axis=1)
        return found[:, (found[0] < found[1]) & (found[2] < found[3]) & (found[4] <= budget)]

    def _join(self, i: np.ndarray, j: np.ndarray) -> None:
        """Give both ends of every link the smallest label of their group."""
        while len(i):
            x, y = self.labels[i], self.labels[j]
            apart = x != y
            i, j, x, y = i[apart], j[apart], x[apart], y[apart]
            if not len(i):
                return
            root = np.arange(len(self.labels))
            np.minimum.at(root, np.maximum(x, y), np.minimum(x, y))
            while not np.array_equal(root, jumped := root[root]):
                root = jumped
            self.labels = root[self.labels]


def trie_links(codes: DataFrame, max_bits: int = 3) -> DataFrame:
    """Links ``a, b`` that connect fingerprints at most ``max_bits`` bits apart.

    ``codes`` has distinct values in ``fingerprint``.  Every link of the result joins
    a fingerprint with one of its group, so their number is at most proportional to
    the number of fingerprints, however dense a group is.
    """
    blocks = max_bits + 1
    outer = FINGERPRINT_BITS // blocks
    inner = (FINGERPRINT_BITS - outer) // blocks
    depth = FINGERPRINT_BITS - outer - inner
    tries = []
    for k in range(blocks):
        code = _rotated(F.col("fingerprint"), k * outer, FINGERPRINT_BITS)
        head = F.shiftrightunsigned(code, inner + depth) if inner + depth else code
        for j in range(blocks):
            rest = _rotated(_low_bits(code, inner + depth), j * inner, inner + depth)
            name = F.lit((k * blocks + j) << (outer + inner)) if inner else F.lit(0)
            top = name + F.shiftleft(head, inner) + F.shiftrightunsigned(rest, depth)
            tries.append(F.struct(top.alias("top"), _low_bits(rest, depth).alias("code")))
    subtrees = (codes.select("fingerprint", F.explode(F.array(*tries)).alias("t")).select("t.*", "fingerprint")
                .repartition("top").sortWithinPartitions("top"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept: list[np.ndarray] = []
        size, full = 0, SUBTREE_ROWS

        def flush(last: bool) -> Iterator[pa.RecordBatch]:
            """Walk the subtrees that are complete; the last one may go on."""
            nonlocal kept, size, full
            rows = np.concatenate(kept, axis=1)
            tops = rows[0]
            cut = len(tops) if last else int(np.searchsorted(tops, tops[-1]))
            kept, size = [rows[:, cut:]], len(tops) - cut
            full = max(SUBTREE_ROWS, 2 * size)
            yield _linked(*rows[:, :cut], depth, max_bits)

        for batch in batches:
            kept.append(np.stack([column.to_numpy() for column in batch.columns]))
            size += batch.num_rows
            if size >= full:
                yield from flush(last=False)
        if size:
            yield from flush(last=True)

    return subtrees.mapInArrow(run, "a long, b long")


def _linked(tops: np.ndarray, codes: np.ndarray, fingerprints: np.ndarray, depth: int, max_bits: int) -> pa.RecordBatch:
    order = np.lexsort((codes, tops))
    labels = TrieWalk(tops[order], codes[order].view(np.uint64), depth).link(max_bits)
    linked, names = labels != np.arange(len(labels)), fingerprints[order]
    return pa.RecordBatch.from_arrays([pa.array(names[linked]), pa.array(names[labels[linked]])], ["a", "b"])


def _low_bits(code: Column, width: int) -> Column:
    return code.bitwiseAND(F.lit((1 << width) - 1))


def _rotated(code: Column, bits: int, width: int) -> Column:
    """``code``, a number of ``width`` bits, with its top ``bits`` bits moved to the end."""
    if not bits:
        return code
    turned = F.shiftleft(code, bits).bitwiseOR(F.shiftrightunsigned(code, width - bits))
    return turned if width == FINGERPRINT_BITS else _low_bits(turned, width)


def near_duplicates(docs: DataFrame, words: int = 3, max_bits: int = 3) -> DataFrame:
    """``doc_id, fingerprint, component_id, hash`` for every row of ``docs``.

    ``fingerprint`` is 16 hexadecimal digits (``hash`` the same as a number) and
    ``component_id`` the smallest ``doc_id`` that links reach, the row's own included.
    Texts without words have fingerprint zero and are linked like any other.  Rows
    without an id get the component's smallest id, or NULL if there is none.  Other
    columns of ``docs`` are ignored; an empty table gives no rows.
    """
    marked = stored(fingerprints(docs, words), "fingerprints")
    codes = stored(marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "distinct-fingerprints")
    roots = connected_components(trie_links(codes, max_bits))
    grouped = codes.join(roots, codes["fingerprint"] == roots["node"], "left").select(
        "fingerprint", "first_id", F.coalesce("root", "fingerprint").alias("root"))
    ids = grouped.groupBy("root").agg(F.min("first_id").alias("component_id"))
    classes = stored(grouped.join(ids, "root").select("fingerprint", "component_id"), "near-classes")
    return marked.join(classes, "fingerprint").select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"),
        "component_id", F.col("fingerprint").alias("hash"))


def keep_one_of_each(docs: DataFrame, words: int = 3, max_bits: int = 3) -> DataFrame:
    """``docs`` with one document of every near-duplicate group: its smallest id.

    Rows without an id stay, since nothing can name them in place of another.
    """
    found = near_duplicates(docs, words, max_bits)
    others = stored(found.where("doc_id != component_id").select("doc_id").distinct(), "near-copies")
    return docs.join(others, "doc_id", "left_anti").select(*[f"`{c}`" for c in docs.columns])


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents: 3-word shingles, up to 3 bits apart."""
    found = near_duplicates(read_table(spark, tables_dir, "documents"), words=3, max_bits=3)
    return found.select("doc_id", "fingerprint", "component_id")
