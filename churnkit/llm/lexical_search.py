"""Ranked search for words: the best documents for each text of a query set.

Documents are reduced to how often they hold each searched word.  Tasks then index them
shard by shard, with the documents of a word in compressed blocks, and search every shard
for all queries by Block-Max MaxScore:

* A word's highest score in the shard bounds what it can add.  Words that together can't
  lift a document into the best ones found so far are not essential: documents are only
  looked for in the lists of the others.
* For the documents found there, the highest score in the right block of each remaining list
  tells whether it can still matter.  Only blocks that can are decompressed.

The best documents carry over from shard to shard, so later shards skip more.  Each task
returns its own best ones, which are merged in the end.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from functools import reduce
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from churnkit.llm.common import read_table, stored

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
SHARD_DOCUMENTS = 4096
BLOCK_DOCUMENTS = 64
QUERIES_AT_ONCE = 2000


def terms_of(text: str | None) -> list[str]:
    """The terms of a whole text: runs of ASCII letters, digits and all other characters, A-Z lower-cased."""
    raw = (text or "").encode("utf-8", "surrogatepass").lower()
    return TERM.findall(raw.decode("utf-8", "surrogatepass"))


def term_counts(docs: DataFrame, numbers: dict[str, int]) -> DataFrame:
    """``doc_id, length, terms, times`` for every row of ``docs``.

    ``length`` counts all terms of the text; ``terms`` and ``times`` tell which of those in
    ``numbers`` it holds, and how often.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths, terms, times = [], [], []
            for text in batch.column("text"):
                words = terms_of(text.as_py())
                found, counts = np.unique(np.array([numbers[w] for w in words if w in numbers], np.int32), return_counts=True)
                lengths.append(len(words))
                terms.append(found)
                times.append(counts.astype(np.int32))
            listed = pa.list_(pa.int32())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(lengths, pa.int64()), pa.array(terms, listed), pa.array(times, listed)],
                ["doc_id", "length", "terms", "times"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        run, "doc_id long, length long, terms array<int>, times array<int>")


class Shard:
    """An inverted index of some documents.

    The documents of a term are in order, in blocks that keep the gaps between them.
    """

    def __init__(self, owner: np.ndarray, terms: np.ndarray, times: np.ndarray, norms: np.ndarray):
        """Posting k says that document ``owner[k]`` holds ``terms[k]`` so many ``times``."""
        order = np.argsort(terms, kind="stable")
        owner, terms, times = owner[order], terms[order], times[order].astype(np.int64)
        starts = np.flatnonzero(np.concatenate(([True], terms[1:] != terms[:-1])))
        sizes = np.diff(np.append(starts, len(terms)))
        place = np.arange(len(terms)) - np.repeat(starts, sizes)
        self.begin = np.flatnonzero(place % BLOCK_DOCUMENTS == 0)
        self.end = np.append(self.begin[1:], len(terms))
        self.first, self.last = owner[self.begin], owner[self.end - 1]
        self.gaps = np.diff(owner, prepend=0)
        self.gaps[self.begin] = 0
        self.gaps = self.gaps.astype(np.uint16)
        self.times, self.norms = times.astype(np.min_scalar_type(times.max())), norms
        self.most = np.maximum.reduceat(impacts(times, norms[owner]), self.begin)
        blocks = np.searchsorted(self.begin, np.append(starts, len(terms)))
        self.blocks = {int(t): (int(a), int(b)) for t, a, b in zip(terms[starts], blocks, blocks[1:])}

    def postings(self, blocks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Documents in the given blocks, decompressed, and what the term scores in each."""
        sizes = self.end[blocks] - self.begin[blocks]
        heads = np.cumsum(sizes) - sizes
        at = np.arange(sizes.sum()) + np.repeat(self.begin[blocks] - heads, sizes)
        steps = np.cumsum(self.gaps[at], dtype=np.int64)
        found = steps + np.repeat(self.first[blocks] - steps[heads], sizes)
        return found, impacts(self.times[at].astype(np.int64), self.norms[found])


def impacts(times: np.ndarray, norms: np.ndarray) -> np.ndarray:
    """What a term adds to a document's score for each unit of its weight."""
    return 1_000_000_000 * times // (1000 * times + 20 * norms)


def search_shard(shard: Shard, weights: dict[int, int], least: int) -> tuple[np.ndarray, np.ndarray]:
    """Documents of the shard that score ``least`` or more, and their scores."""
    lists = []
    for term, weight in weights.items():
        if weight and term in shard.blocks:
            blocks = np.arange(*shard.blocks[term])
            lists.append((weight * int(shard.most[blocks].max()), weight, blocks))
    lists.sort(key=lambda entry: entry[0])
    upto = np.cumsum([0] + [bound for bound, _, _ in lists])        # what the first k lists can add
    essential = int(np.searchsorted(upto, least)) - 1                # lists before it can't reach ``least``
    scores = np.zeros(len(shard.norms), np.int64)
    for _, weight, blocks in lists[max(essential, 0):]:
        found, score = shard.postings(blocks)
        scores[found] += weight * score
    docs = np.flatnonzero(scores)
    for k in range(essential - 1, -1, -1):
        docs = docs[scores[docs] + upto[k + 1] >= least]
        if not len(docs):
            break
        _, weight, blocks = lists[k]
        at = np.minimum(np.searchsorted(shard.last[blocks], docs), len(blocks) - 1)
        held = (shard.first[blocks[at]] <= docs) & (docs <= shard.last[blocks[at]])
        able = scores[docs] + upto[k] + np.where(held, weight * shard.most[blocks[at]], 0) >= least
        docs, wanted = docs[able], np.unique(at[able & held])
        if len(wanted):
            found, score = shard.postings(blocks[wanted])
            scores[found] += weight * score
    docs = docs[scores[docs] >= least]
    return docs, scores[docs]


def best_documents(counts: DataFrame, queries: list[dict[int, int]], documents: int, all_terms: int, k: int) -> DataFrame:
    """``query, doc_id, score``: the ``k`` best documents of each task for each query."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [(np.zeros(0, np.int64), np.zeros(0, np.int64)) for _ in queries]

        def search(parts: list[pa.RecordBatch]) -> None:
            table = pa.Table.from_batches(parts).combine_chunks()
            ids = table["doc_id"].to_numpy()
            norms = 50 + 50 * table["length"].to_numpy() * documents // all_terms
            sizes = table["terms"].combine_chunks().value_lengths().to_numpy()
            terms, times = (table[c].combine_chunks().flatten().to_numpy() for c in ("terms", "times"))
            shard = Shard(np.repeat(np.arange(len(ids)), sizes), terms, times, norms)
            for q, weights in enumerate(queries):
                scores, names = best[q]
                found, more = search_shard(shard, weights, int(scores[-1]) if len(scores) == k else 1)
                if len(found):
                    scores, names = np.concatenate([scores, more]), np.concatenate([names, ids[found]])
                    order = np.lexsort((names, -scores))[:k]
                    best[q] = scores[order], names[order]

        kept: list[pa.RecordBatch] = []
        size = 0
        for batch in batches:
            while batch.num_rows:
                part = batch.slice(0, SHARD_DOCUMENTS - size)
                batch = batch.slice(part.num_rows)
                kept.append(part)
                size += part.num_rows
                if size == SHARD_DOCUMENTS:
                    search(kept)
                    kept, size = [], 0
        if size:
            search(kept)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.repeat(np.arange(len(best)), [len(s) for s, _ in best])),
             pa.array(np.concatenate([n for _, n in best])), pa.array(np.concatenate([s for s, _ in best]))],
            ["query", "doc_id", "score"])

    return counts.where("doc_id is not null and size(terms) > 0").mapInArrow(run, "query long, doc_id long, score long")


def _search_together(docs: DataFrame, items: list[Row], k: int) -> DataFrame:
    """Search for a bounded number of items, with one look at the texts."""
    spark = docs.sparkSession
    texts: dict[int | None, set[str]] = {}
    for item in items:
        texts.setdefault(item.item_id, set()).update(terms_of(item.text))
    numbers = {term: n for n, term in enumerate(sorted(set().union(*texts.values())))}
    counts = stored(term_counts(docs, numbers), "term-counts")
    size = counts.agg(F.count_if(F.col("length") > 0).alias("documents"), F.coalesce(F.sum("length"), F.lit(0)).alias("terms")).first()
    held = counts.select(F.explode("terms").alias("term")).groupBy("term").count().collect()      # one row a searched term
    weight = {row.term: math.floor(1000 * math.log((2 * size.documents + 2) / (2 * row["count"] + 1))) for row in held}
    queries = [{n: weight[n] for term in terms if (n := numbers[term]) in weight} for terms in texts.values()]
    found = best_documents(counts, queries, size.documents, max(size.terms, 1), k)
    names = spark.createDataFrame(list(enumerate(texts)), "query long, item_id long")
    order = Window.partitionBy("query").orderBy(F.desc("score"), "doc_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .join(F.broadcast(names), "query").select("item_id", "rank", "doc_id", "score"))


def search_documents(docs: DataFrame, items: DataFrame, k: int = 50) -> DataFrame:
    """``item_id, rank, doc_id, score``: the ``k`` best documents for every item.

    A document scores for each distinct term of the item that it holds: more for rare terms,
    for repeats and for short documents.  Ranks count from 1; of equal scores the smaller
    ``doc_id`` comes first; documents that score 0 are left out.  Rows of ``docs`` without an
    id count in the statistics but are not returned, and repeated rows are documents of
    their own.  Texts of items with the same id are searched as one.  NULL texts and those
    without terms find nothing and are not found.  Items are read in blocks of a fixed size.
    """
    rows = items.select(F.col("item_id").cast("long"), "text").orderBy("item_id").toLocalIterator()
    parts = [_search_together(docs, list(block), k) for block in batched(rows, QUERIES_AT_ONCE)]
    nothing = docs.sparkSession.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    return reduce(DataFrame.union, parts) if parts else nothing


def documents_for_benchmark_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 50 documents that match each benchmark item best."""
    return search_documents(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"), k=50)
