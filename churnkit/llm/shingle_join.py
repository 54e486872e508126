"""Documents that share most of their word shingles: an exact Jaccard self-join.

Every distinct shingle set is indexed under the rarest of its shingles.  Sets as similar
as the threshold asks share one of these at least, and where a shingle stands in both
sets limits how much they can have in common after it.

The join uses what is known about related sets to skip most of the work:

* An index list is cut into blocks of one group and set size.  The best position in a block
  tells whether any of its sets can match those of another block; if not, the whole
  block is skipped.
* Each list first compares its sets with one of them, the pivot.  In a crowd of near-copies
  that links nearly all, so the number of comparisons grows with the list, not its square.
* For two sets of different groups, what each has in common with a shared pivot bounds
  what they have in common with each other, and often decides without a comparison.
* Every set has a sketch, the number of its shingles in each of ``CLASSES`` classes.  Two sketches
  differ by no more than their sets do, so most chance pairs end there.

Copies have equal sets and enter the index once.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from churnkit.llm.common import read_table, stored
from churnkit.llm.components import connected_components

BUCKET_BITS = 18                # shingles are counted in this many (2 ** 18) hash buckets
CACHED_WORDS = 1_000_000
CLASSES = 256
MIX = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9], np.uint64)     # odd multipliers


class WordHashes(dict):
    """64-bit hashes of words, each computed once while it is remembered."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= CACHED_WORDS:
            self.clear()
        self[word] = value = xxhash.xxh64_intdigest(word)
        return value


def shingle_set(text: str | None, hashes: WordHashes) -> np.ndarray:
    """Sorted 64-bit hashes of the distinct three-word shingles of a whole text.

    A-Z are lower-cased and words are split at ASCII white space.  A shorter text is one
    shingle; a text without words (NULL, empty) has none.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if len(words) < 3:
        return np.array([xxhash.xxh64_intdigest(b" ".join(words), 3)] if words else [], np.uint64)
    codes = np.fromiter(map(hashes.__getitem__, words), np.uint64, len(words))
    mixed = codes[:-2] * MIX[0] + codes[1:-1] * MIX[1] + codes[2:] * MIX[2]
    mixed ^= mixed >> np.uint64(32)
    return np.unique(mixed * MIX[0])


def set_key(shingles: np.ndarray) -> bytes:
    return xxhash.xxh3_128_digest(shingles.tobytes())


def sketch(shingles: np.ndarray) -> np.ndarray:
    """How many shingles each class holds, counted up to 127."""
    counts = np.bincount((shingles & np.uint64(CLASSES - 1)).astype(np.int64), minlength=CLASSES)
    return np.minimum(counts, 127).astype(np.int8)


def _buckets(shingles: np.ndarray) -> np.ndarray:
    return (shingles >> np.uint64(64 - BUCKET_BITS)).astype(np.int64)


def measured_sets(docs: DataFrame) -> tuple[DataFrame, np.ndarray]:
    """The shingle set of every row by its key, size and sketch, and the shingles in each bucket.

    Rows have ``doc_id, text_key, set_key, n_shingles`` and the sketch.  The counts cover all
    rows.  Their number is fixed, whatever the size of the table.
    """
    names = ["doc_id", "text_key", "set_key", "n_shingles", "sketch", "bucket", "count"]
    sketches_of = pa.list_(pa.int8())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes, counts = WordHashes(), np.zeros(1 << BUCKET_BITS, np.int64)
        for batch in batches:
            keys, sizes, sketches = [], [], []
            for text in batch.column("text"):
                shingles = shingle_set(text.as_py(), hashes)
                np.add.at(counts, _buckets(shingles), 1)
                keys.append(set_key(shingles))
                sizes.append(len(shingles))
                sketches.append(sketch(shingles))
            none = pa.nulls(len(keys), pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("text_key"), pa.array(keys, pa.binary()), pa.array(sizes, pa.int64()),
                 pa.array(sketches, sketches_of), none, none], names)
        used = np.flatnonzero(counts)
        none = pa.nulls(len(used), pa.int64())
        yield pa.RecordBatch.from_arrays([none, none, pa.nulls(len(used), pa.binary()), none, pa.nulls(len(used), sketches_of),
                                          pa.array(used), pa.array(counts[used])], names)

    rows = docs.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_key"), "text")
    schema = ("doc_id long, text_key long, set_key binary, n_shingles long, sketch array<tinyint>, "
              "bucket long, count long")
    found = stored(rows.mapInArrow(run, schema), "shingle-sets")
    totals = np.zeros(1 << BUCKET_BITS, np.int64)
    for row in found.where("bucket is not null").groupBy("bucket").agg(F.sum("count").alias("n")).toLocalIterator():
        totals[row.bucket] = row.n
    return found.where("bucket is null").drop("bucket", "count"), totals


def index_entries(docs: DataFrame, totals: np.ndarray, percent: int) -> DataFrame:
    """``shingle, set_key, size, place`` for the rarest shingles of every set.

    A set of n shingles is entered under those that any match must share one of: all but
    ``percent`` % of them, and one more.  ``place`` counts from 0, rarest first.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes, seen = WordHashes(), set()
        for batch in batches:
            parts, keys, sizes = [], [], []
            for text in batch.column("text"):
                shingles = shingle_set(text.as_py(), hashes)
                key, n = set_key(shingles), len(shingles)
                if not n or key in seen:
                    continue
                seen.add(key)
                order = np.argsort(totals[_buckets(shingles)], kind="stable")
                parts.append(shingles[order[:n + 1 - -(-percent * n // 100)]])
                keys.append(key)
                sizes.append(n)
            if parts:
                lengths = [len(p) for p in parts]
                places = np.concatenate([np.arange(k) for k in lengths])
                at = pa.array(np.repeat(np.arange(len(parts)), lengths))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate(parts).view(np.int64)), pa.array(keys, pa.binary()).take(at),
                     pa.array(sizes, pa.int32()).take(at), pa.array(places.astype(np.int32))],
                    ["shingle", "set_key", "size", "place"])

    return docs.select("text").mapInArrow(run, "shingle long, set_key binary, size int, place int")


def whole_sets(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """``set_key, shingles`` of the sets in ``wanted`` (``set_key, text_key``).

    One text of each set is looked up by its hash, so no other text leaves the scan.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for batch in batches:
            sets = [shingle_set(text.as_py(), hashes) for text in batch.column("text")]
            yield pa.RecordBatch.from_arrays(
                [pa.array([set_key(s) for s in sets], pa.binary()), pa.array([s.view(np.int64) for s in sets], pa.list_(pa.int64()))],
                ["set_key", "shingles"])

    texts = docs.select("text", F.xxhash64("text").alias("text_key")).join(wanted.select("text_key"), "text_key", "left_semi")
    once = texts.dropDuplicates(["text_key"]).select("text")
    return once.mapInArrow(run, "set_key binary, shingles array<long>")


def _reach(size: Column, place: Column, percent: int) -> Column:
    """Size of the largest set that can match one of ``size`` whose first common shingle is at ``place``."""
    return F.floor((100 + percent) * (size - place) / percent) - size


def _needed(a: Column, b: Column, percent: int) -> Column:
    """The least number of common shingles that links sets of sizes ``a`` and ``b``."""
    return F.ceil(percent * (a + b) / (100 + percent))


def _pairs(found: DataFrame) -> DataFrame:
    return found.select(F.least("x", "y").alias("x"), F.greatest("x", "y").alias("y")).distinct()


def _size_class(percent: int) -> Column:
    """Sets that can match are in the same class of sizes or in neighbouring ones."""
    return F.floor(F.log(F.col("size")) / (math.log(100 / percent) + 0.001))


def _shared(entries: DataFrame, what: str, percent: int) -> DataFrame:
    """Entries of the lists in which sets with different values of ``what`` can match by size.

    A list whose sets are all in classes of their own, none next to another, holds no match.
    The lists' names are stored first: if they are few, Spark sends them to the entries.
    """
    place = F.pmod(_size_class(percent), F.lit(64)).cast("int").alias("place")
    lists = entries.select("shingle", F.xxhash64(what).alias("value"), place).groupBy("shingle").agg(
        F.min("value").alias("lo"), F.max("value").alias("hi"), F.count(F.lit(1)).alias("n"),
        F.bit_or(F.expr("shiftleft(1L, place)")).alias("classes"))
    turned = F.shiftleft("classes", 1).bitwiseOR(F.shiftrightunsigned("classes", 63))
    close = (F.col("n") > F.bit_count("classes")) | (F.col("classes").bitwiseAND(turned) != 0)
    several = stored(lists.where((F.col("lo") < F.col("hi")) & close).select("shingle"), "shared-shingles")
    return entries.join(several, "shingle", "left_semi")


def pivot_pairs(lists: DataFrame, percent: int) -> DataFrame:
    """Pairs ``x, y`` of each list's pivot with the other sets that it can match.

    A list has one pivot for each class of similar sizes: the set that has the list's
    shingle among its very rarest ones, so the least of its own.
    """
    sized = lists.withColumn("class", _size_class(percent))
    pivots = sized.groupBy("shingle", "class").agg(F.min(F.struct("place", "size", "set_key", "reach")).alias("p"))
    return sized.join(pivots, ["shingle", "class"]).where(
        "set_key != p.set_key and size <= p.reach and p.size <= reach").select(
        F.col("p.set_key").alias("x"), F.col("set_key").alias("y")).distinct()


def other_pairs(lists: DataFrame, percent: int) -> DataFrame:
    """All pairs ``x, y`` of different groups (``root``) that can still match.

    Blocks of one group and size are compared first, by the farthest reach in each.
    """
    lists = _shared(lists, "root", percent)
    blocks = lists.groupBy("shingle", "root", "size").agg(F.max("reach").alias("reach"))
    a, b = (blocks.select("shingle", *[F.col(c).alias(f"{c}_{s}") for c in ("root", "size", "reach")]) for s in "ab")
    met = a.join(b, "shingle").where("root_a < root_b and size_a <= reach_b and size_b <= reach_a")
    for side, other in ("ab", "ba"):
        key, reach = f"key_{side}", f"own_{side}"
        members = lists.select("shingle", F.col("root").alias(f"root_{side}"), F.col("size").alias(f"size_{side}"),
                               F.col("set_key").alias(key), F.col("reach").alias(reach))
        met = met.join(members, ["shingle", f"root_{side}", f"size_{side}"]).where(f"size_{other} <= {reach}")
    return _pairs(met.select(F.col("key_a").alias("x"), F.col("key_b").alias("y")))


def plausible(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs whose sketches don't rule a link out, with the sizes of both sets."""
    for side in "xy":
        pairs = pairs.join(sets.select(F.col("set_key").alias(side), F.col("n_shingles").alias(f"size_{side}"),
                                       F.col("sketch").alias(f"sketch_{side}")), side)
    apart = F.zip_with("sketch_x", "sketch_y", lambda x, y: F.abs(x.cast("int") - y))
    differ = F.aggregate(apart, F.lit(0), lambda total, n: total + n)
    sizes = F.col("size_x"), F.col("size_y")
    return pairs.where(differ <= sizes[0] + sizes[1] - 2 * _needed(*sizes, percent)).select("x", "y", "size_x", "size_y")


def compared(pairs: DataFrame, docs: DataFrame, sets: DataFrame) -> DataFrame:
    """``pairs`` with ``common``, the number of shingles that both sets hold."""
    keys = pairs.select(F.explode(F.array("x", "y")).alias("set_key")).distinct()
    wanted = stored(sets.select("set_key", "text_key").join(keys, "set_key", "left_semi"), "compared-keys")
    whole = stored(whole_sets(docs, wanted), "compared-sets")
    for side in "xy":
        pairs = pairs.join(whole.select(F.col("set_key").alias(side), F.col("shingles").alias(f"set_{side}")), side)
    return pairs.select("x", "y", "size_x", "size_y", F.size(F.array_intersect("set_x", "set_y")).alias("common"))


def bounded_by_pivots(pairs: DataFrame, answers: DataFrame) -> DataFrame:
    """``pairs`` with ``least, most``: bounds on how many shingles both sets hold.

    ``answers`` tells what pivots (``x``) have in common with other sets (``y``).  Two sets
    share at least what both have of a pivot less the pivot's size, and at most what the
    smaller part of each inside and outside the pivot allows.  Both bounds are NULL for pairs
    without a pivot that was compared with both.
    """
    known = {s: answers.select(F.col("x").alias("pivot"), F.col("size_x").alias("pivot_size"), F.col("y").alias(s),
                               F.col("common").alias(f"in_{s}")) for s in "xy"}
    both = pairs.join(known["x"], "x").join(known["y"].drop("pivot_size"), ["pivot", "y"])
    inside, outside = F.least("in_x", "in_y"), F.least(F.expr("size_x - in_x"), F.expr("size_y - in_y"))
    bounds = both.groupBy("x", "y").agg(
        F.max(F.expr("in_x + in_y - pivot_size")).alias("least"), F.min(inside + outside).alias("most"))
    return pairs.join(bounds, ["x", "y"], "left")


def linked_sets(docs: DataFrame, sets: DataFrame, totals: np.ndarray, percent: int) -> DataFrame:
    """``node, root`` for every shingle set that is linked with another one."""
    entries = stored(index_entries(docs, totals, percent), "shingle-index")
    lists = stored(_shared(entries, "set_key", percent).withColumn(
        "reach", _reach(F.col("size"), F.col("place"), percent)), "shingle-lists")
    needed = _needed(F.col("size_x"), F.col("size_y"), percent)

    first = stored(plausible(pivot_pairs(lists, percent), sets, percent), "pivot-pairs")
    answers = stored(compared(first, docs, sets), "pivot-answers")
    links = answers.where(F.col("common") >= needed).select(F.col("x").alias("a"), F.col("y").alias("b"))
    groups = connected_components(links)

    grouped = lists.join(groups.withColumnRenamed("node", "set_key"), "set_key", "left").withColumn(
        "root", F.coalesce("root", "set_key"))
    others = plausible(other_pairs(grouped, percent).join(_pairs(answers), ["x", "y"], "left_anti"), sets, percent)
    left = stored(bounded_by_pivots(stored(others, "other-pairs"), answers), "bounded-pairs")
    late = left.where(F.col("least") >= needed).select("x", "y")
    open_pairs = left.where((F.col("least") < needed) & (F.col("most") >= needed) | F.col("least").isNull())
    if open_pairs.head(1):
        late = late.union(compared(open_pairs, docs, sets).where(F.col("common") >= needed).select("x", "y"))
    late = stored(late.toDF("a", "b"), "late-links")
    return connected_components(links.union(late)) if late.head(1) else groups


def similar_documents(docs: DataFrame, percent: int = 90) -> DataFrame:
    """``doc_id, n_shingles, component_id`` for every row of ``docs``.

    Two documents are linked when the distinct shingles that both have are at least
    ``percent`` % of those that either has.  ``component_id`` is the smallest ``doc_id``
    that links reach, the row's own included.  Texts without words (NULL, empty) are linked
    with nothing.  Rows without an id link others, and get their component's smallest id, or
    NULL if there is none.  Other columns are ignored; an empty table gives no rows.
    """
    marked, totals = measured_sets(docs)
    sets = stored(marked.where("n_shingles > 0").groupBy("set_key").agg(
        F.min("doc_id").alias("first_id"), *[F.min(c).alias(c) for c in ("text_key", "n_shingles", "sketch")]), "distinct-sets")
    roots = linked_sets(docs, sets, totals, percent)
    grouped = sets.join(roots.withColumnRenamed("node", "set_key"), "set_key", "left").withColumn(
        "root", F.coalesce("root", "set_key")).select("set_key", "first_id", "root")
    grouped = stored(grouped, "grouped-sets")
    ids = grouped.groupBy("root").agg(F.min("first_id").alias("component_id"))
    classes = stored(grouped.join(ids, "root").select("set_key", "component_id"), "similar-classes")
    return marked.join(classes, "set_key", "left").select(
        "doc_id", "n_shingles", F.when(F.col("n_shingles") == 0, F.col("doc_id")).otherwise(
            F.col("component_id")).alias("component_id"))


def similar_document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share at least 90 % of their three-word shingles."""
    return similar_documents(read_table(spark, tables_dir, "documents"), percent=90)
