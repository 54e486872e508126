"""Packing tokenised documents into training sequences, shortest pack first.

Documents are tokenised and cut into pieces of at most one sequence.  Only the
histogram of piece lengths reaches the planner: lengths are placed longest first,
each into the packs that are shortest so far, and packs with the same content are one
pattern with a count.  The patterns then name, for every length and rank, the sequence
and offset, and the pieces find theirs by their rank within their length.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StructType

from churnkit.llm.common import read_table, stored, tokenizer_file
from churnkit.llm.tokenizers_json import document_encoder

CAPACITY = 2048
END_OF_DOCUMENT = 1
RANKED_TOGETHER = 2_000         # pieces of one length that one task ranks, about

PIECES = "doc_id long, start long, length long, ids binary, doc_tokens long"


def tokenize_pieces(docs: DataFrame, tokenizer: bytes, capacity: int = CAPACITY,
                    end_id: int = END_OF_DOCUMENT, passed_on: tuple[str, ...] = ()) -> DataFrame:
    """Cut every document's ids, closed by ``end_id``, into pieces of ``capacity``.

    Returns ``doc_id, start, length, ids, doc_tokens`` and the columns ``passed_on``; ``ids`` are little-endian
    unsigned 32-bit integers.  NULL texts are empty and give the closing id alone.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = document_encoder(tokenizer)
        for batch in batches:
            rows, pieces = [], []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                ids = np.append(encode(text.as_py() or ""), np.uint32(end_id)).astype("<u4")
                rows += [(doc_id, at, len(part := ids[at:at + capacity]), part.tobytes(), len(ids))
                         for at in range(0, len(ids), capacity)]
                pieces.append(-(-len(ids) // capacity))
            source = pa.array(np.repeat(np.arange(len(pieces)), pieces))
            columns = list(zip(*rows)) or [[]] * 5
            yield pa.RecordBatch.from_arrays(
                [*[pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.int64()))],
                 *[batch.column(c).take(source) for c in passed_on]],
                ["doc_id", "start", "length", "ids", "doc_tokens", *passed_on])

    schema = StructType([*StructType.fromDDL(PIECES), *docs.select(*passed_on).schema])
    return docs.select(F.col("doc_id").cast("long"), "text", *passed_on).mapInArrow(run, schema)


def plan_packs(histogram: dict[int, int], capacity: int) -> np.ndarray:
    """Where the pieces of every length go, from how many pieces have it.

    Rows ``(length, first_rank, first_sequence, offset)``, sorted: the piece with a rank
    from ``first_rank`` on goes to the sequence as far behind ``first_sequence``.  Work
    and size depend on the number of lengths, not on how many pieces there are.
    """
    open_packs: list[tuple[int, int, int]] = []         # tokens used, first sequence, sequences
    slots, sequences = [], 0
    for length in sorted(histogram, reverse=True):
        rank, left = 0, histogram[length]
        while left:
            if open_packs and open_packs[0][0] + length <= capacity:
                used, first, size = heapq.heappop(open_packs)
            else:
                used, first, size = 0, sequences, -(-left // (capacity // length))
                sequences += size
            placed = min(size, left)
            slots.append((length, rank, first, used))
            if placed < size:
                heapq.heappush(open_packs, (used, first + placed, size - placed))
            if used + length < capacity:
                heapq.heappush(open_packs, (used + length, first, placed))
            rank, left = rank + placed, left - placed
    return np.array(sorted(slots), np.int64).reshape(-1, 4)


def _places(slots: np.ndarray):
    """A column function from (length, rank) to the planned sequence and offset."""
    lengths, ranks, firsts, offsets = slots.T
    starts = {int(n): (int(np.searchsorted(lengths, n)), int(np.searchsorted(lengths, n, "right"))) for n in np.unique(lengths)}

    @pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        own, wanted = length.to_numpy(), rank.to_numpy()
        at = np.empty(len(own), np.int64)
        for n in np.unique(own):
            lo, hi = starts[int(n)]
            rows = own == n
            at[rows] = lo + np.searchsorted(ranks[lo:hi], wanted[rows], "right") - 1
        return pd.DataFrame({"sequence_id": firsts[at] + wanted - ranks[at], "offset": offsets[at]})

    return place


def pack_pieces(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """``pieces`` with the ``sequence_id`` and ``offset`` of each one.

    ``pieces`` has ``doc_id``, ``start`` and ``length`` (1 to ``capacity``); any other
    columns are passed on, but ``sequence_id`` and ``offset`` are set anew.  Offsets within a sequence leave no gaps.  Equal rows take
    places of their own, and an empty table gives no rows.
    """
    passed_on = [F.col(f"`{c}`") for c in pieces.columns if c.lower() not in ("sequence_id", "offset")]
    pieces = stored(pieces.select("doc_id", "start", "length", F.struct(*passed_on).alias("piece")), "pieces")
    spark = pieces.sparkSession
    # One row for each length: bounded by the capacity.
    histogram = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    shares = spark.createDataFrame([(n, -(-c // RANKED_TOGETHER)) for n, c in histogram.items()],
                                   "length long, shares int")
    dealt = (pieces.join(F.broadcast(shares), "length")
             .withColumn("share", F.pmod(F.xxhash64("doc_id", "start"), "shares")).drop("shares"))
    before = Window.partitionBy("length").orderBy("share").rowsBetween(Window.unboundedPreceding, -1)
    ahead = (dealt.groupBy("length", "share").count()
             .select("length", "share", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("ahead")))
    own = Window.partitionBy("length", "share").orderBy("doc_id", "start")
    ranked = dealt.withColumn("rank", F.row_number().over(own)).join(stored(ahead, "ranks-ahead"), ["length", "share"])
    place = _places(plan_packs(histogram, capacity))
    return (ranked.withColumn("place", place("length", F.col("ahead") + F.col("rank") - 1))
            .select("piece.*", "place.sequence_id", "place.offset"))


def pack_documents(docs: DataFrame, tokenizer: bytes, passed_on: tuple[str, ...] = ()) -> DataFrame:
    """The training sequences of ``docs``: every piece with its ids, its place and the columns ``passed_on``."""
    return pack_pieces(tokenize_pieces(docs, tokenizer, passed_on=passed_on))


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents packed into sequences of 2048 tokens, with a checksum of the ids."""
    pieces = tokenize_pieces(read_table(spark, tables_dir, "documents"), tokenizer_file("byte_bpe_50k.json"))
    packed = pack_pieces(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))
    return packed.select("doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")
