"""Chat formatting by multi-party perspective rotation.

Every participant of a dialogue gets a rendering of their own, in which they are the
assistant, all others are named users, and only their turns are to be learnt.

Only DataFrame functions are used.  A dialogue is rendered in parts of a fixed span of
turn numbers, so no row and no group grows with a dialogue's length.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from churnkit.llm.common import read_table

PART_TURNS = 256
SYSTEM = "system"
OPEN, CLOSE = "<|im_start|>", "<|im_end|>"


def _plain(text: Column) -> Column:
    """Text in which the turn markers can't be mistaken for markup."""
    text = F.coalesce(text, F.lit(""))
    for marker in (OPEN, CLOSE):
        text = F.replace(text, F.lit(marker), F.lit(marker.replace("|", "¦")))
    return text


def _plain_name(speaker: Column) -> Column:
    """A speaker's name that can't end its line or be mistaken for markup."""
    return F.regexp_replace(_plain(speaker), r"[\n\x0B\f\r\x85\u2028\u2029]+", " ")


def rotate_perspectives(turns: DataFrame, part_turns: int = PART_TURNS) -> DataFrame:
    """One row for each dialogue, participant and part.

    ``turns`` has ``conv_id``, ``turn``, ``role`` (the speaker) and ``text``.  Returns
    ``conv_id, perspective, part, messages, text, learnt``: the messages with their role,
    name and whether they are learnt; the rendered dialogue; and the character spans
    (``start``, ``length``) of the rendering that the mask leaves open, which cover the
    perspective's own words and the marker that ends them.

    System turns stay system messages and are nobody's perspective; a dialogue with no
    other turns gives no row.  A participant without a turn in some part still gets that
    part, with nothing to learn.  NULL speakers are one participant, called ``unknown``;
    NULL texts are empty.  Turn markers within texts and names are made harmless, and a name
    stays on one line.  Turns with equal numbers follow each other by speaker and
    text, and exact repeats of a turn count once.  A turn without a number has no place
    among the others, so it is a part of its own with a negative part number.  A turn
    without a dialogue's id is a dialogue of its own.
    """
    said = turns.select(
        "conv_id", "turn", F.coalesce(F.col("role").cast("string"), F.lit("unknown")).alias("speaker"),
        _plain(F.col("text")).alias("text")).distinct()
    alone = -1 - F.shiftrightunsigned(F.xxhash64("speaker", "text"), 1)
    said = said.withColumn("part", F.coalesce(F.floor(F.col("turn") / part_turns), alone))
    adrift = F.when(F.col("conv_id").isNull(), F.xxhash64("turn", "speaker", "text"))
    said = said.withColumn("conv_key", F.to_json(F.struct("conv_id", adrift.alias("adrift"))))
    present = said.where(F.col("speaker") != SYSTEM).select("conv_key", F.col("speaker").alias("perspective")).distinct()
    parts = said.groupBy("conv_key", "part").agg(
        F.first("conv_id").alias("conv_id"),
        F.sort_array(F.collect_list(F.struct("turn", "speaker", "text"))).alias("turns"))
    return parts.join(present, "conv_key").select("conv_id", "perspective", "part", *_render("turns", "perspective"))


def _render(turns: str, perspective: str) -> list[Column]:
    """Messages, text and learnt spans of ordered turns as ``perspective`` sees them."""
    me = F.col(perspective)

    def message(t: Column) -> Column:
        speaker, own = t["speaker"], t["speaker"] == me
        role = F.when(own, "assistant").when(speaker == SYSTEM, SYSTEM).otherwise("user")
        return F.struct(role.alias("role"), F.when(role == "user", _plain_name(speaker)).alias("name"),
                        t["text"].alias("content"), own.alias("learnt"))

    def head(m: Column) -> Column:
        named = F.when(m["name"].isNotNull(), F.concat(F.lit(" name="), m["name"])).otherwise("")
        return F.concat(F.lit(OPEN), m["role"], named, F.lit("\n"))

    def body(m: Column) -> Column:
        return F.concat(m["content"], F.lit(CLOSE))

    def step(state: Column, m: Column) -> Column:
        start = state["at"] + F.char_length(head(m))
        size = F.char_length(body(m))
        span = F.struct(start.alias("start"), size.alias("length"))
        return F.struct((start + size + 1).alias("at"),
                        F.when(m["learnt"], F.concat(state["spans"], F.array(span))).otherwise(state["spans"]).alias("spans"))

    messages = F.transform(turns, message)
    none = F.array().cast("array<struct<start:int,length:int>>")
    walked = F.aggregate(messages, F.struct(F.lit(0).alias("at"), none.alias("spans")), step)
    return [messages.alias("messages"),
            F.concat_ws("\n", F.transform(messages, lambda m: F.concat(head(m), body(m)))).alias("text"),
            walked["spans"].alias("learnt")]


def conversation_perspectives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every conversation as each of its participants would learn it."""
    return rotate_perspectives(read_table(spark, tables_dir, "conversations"))
