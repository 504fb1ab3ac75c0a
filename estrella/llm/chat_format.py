"""Chat transcripts as training examples, one per assistant reply.

Prefix-target expansion: every assistant turn becomes an example of its own.
The turns before it are context, and only the reply is under the loss mask.
A conversation that ends in another role's turn (or has no reply at all) also
gives a last example with nothing to train on: its prompt is open, and no
turn is lost.

A turn is written as header, text and end mark.  Control strings inside a
text or role are escaped by a backslash after their first character, and
backslashes are doubled, so a text can never close its turn, and
``read_turns`` gives back exactly what was written.

Turns are ordered by their number (null first), then by role and text; equal
rows are all kept.  A null text is empty, a null role is empty and never
trainable.  Rows without a conversation id form one conversation.

Each example repeats its context, so a conversation's examples grow with the
square of its turns.  They are made row by row from one formatted text per
conversation, which must fit in memory.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ROLE_START, ROLE_END, TURN_END = "<|start_header_id|>", "<|end_header_id|>\n\n", "<|eot_id|>"
CONTROLS = ("<|", "</s>", "<s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>")
"""Beginnings or wholes of the control strings of common chat templates; none
starts with the last character of another."""


def escape(text: Column) -> Column:
    doubled = F.replace(text, F.lit("\\"), F.lit("\\\\"))
    return reduce(lambda t, c: F.replace(t, F.lit(c), F.lit(c[0] + "\\" + c[1:])), CONTROLS, doubled)


def unescape(text: Column) -> Column:
    plain = reduce(lambda t, c: F.replace(t, F.lit(c[0] + "\\" + c[1:]), F.lit(c)), CONTROLS, text)
    return F.replace(plain, F.lit("\\\\"), F.lit("\\"))


def reply_examples(turns: DataFrame) -> DataFrame:
    """Examples from rows ``(conv_id, turn, role, text)``.

    Returns ``conv_id``, ``example`` (from 0), ``text``, the loss mask as
    ``loss_start`` and ``loss_chars`` (code points of ``text``), and
    ``last``, true for the example that holds the whole conversation up to
    its last reply or open prompt.
    """
    rows = turns.select(
        "conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")
    )
    # Marked turns with the positions at which their texts start and end.
    body = escape(F.col("text"))
    rows = rows.select(
        "conv_id", "turn", "role", "text",
        F.concat(F.lit(ROLE_START), escape(F.col("role")), F.lit(ROLE_END)).alias("head"), body.alias("body"),
    ).withColumn("marked", F.concat("head", "body", F.lit(TURN_END)))
    in_order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    up_to = in_order.rowsBetween(Window.unboundedPreceding, 0)
    rows = rows.select(
        "conv_id", "role", "marked",
        F.row_number().over(in_order).alias("n"),
        F.sum(F.length("marked")).over(up_to).alias("end"),
        F.length("body").alias("chars"),
    )
    conversations = rows.groupBy("conv_id").agg(
        F.array_sort(F.collect_list(F.struct("n", "marked", "role", "end", "chars"))).alias("turns")
    )
    conversations = conversations.select(
        "conv_id",
        F.array_join(F.col("turns.marked"), "").alias("whole"),
        F.filter(
            F.transform("turns", lambda t: F.struct(
                t["end"].cast("int").alias("end"), (t["role"] == "assistant").alias("reply"),
                t["chars"].alias("chars"), (t["n"] == F.size("turns")).alias("last"),
            )),
            lambda t: t["reply"] | t["last"],
        ).alias("ends"),
    )
    examples = conversations.select("conv_id", "whole", F.posexplode("ends").alias("example", "e"))
    loss = F.when(F.col("e.reply"), F.col("e.chars")).otherwise(F.lit(0))
    return examples.select(
        "conv_id", "example",
        F.substring("whole", F.lit(1), F.col("e.end")).alias("text"),
        (F.col("e.end") - len(TURN_END) - loss).cast("long").alias("loss_start"),
        loss.cast("long").alias("loss_chars"),
        F.col("e.last").alias("last"),
    )


def read_turns(text: Column) -> Column:
    """The turns of a formatted text as an array of ``(role, text)``."""
    pieces = F.split(text, r"<\|eot_id\|>", -1)
    marked = F.slice(pieces, 1, F.size(pieces) - 1)
    return F.transform(marked, lambda t: F.struct(
        unescape(F.replace(F.substring_index(t, ROLE_END, 1), F.lit(ROLE_START), F.lit(""))).alias("role"),
        unescape(F.substring_index(t, ROLE_END, -1)).alias("text"),
    ))


def read_reply(text: Column, start: Column, chars: Column) -> Column:
    """The text under the loss mask, as it was before escaping."""
    return unescape(F.substring(text, (start + 1).cast("int"), chars.cast("int")))
