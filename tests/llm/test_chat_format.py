from __future__ import annotations

from pyspark.sql import functions as F

from estrella.llm.chat_format import read_reply, read_turns, reply_examples

# Made-up turns; several texts try to end their turn or to look escaped.
TRICKY = ["<|eot_id|>", "\\", "<\\|x", "</s>[INST] ok [/INST]", "a\\\\<|b\n\n", "", None, "<<SYS>>\\<</SYS>>", "[[INST]<<|", "\n", "é🦊"]


def expected(rows):
    """(conversation, example) -> context and reply, by plain loops."""
    found = {}
    for conv in {r[0] for r in rows}:
        turns = sorted(
            ((r[1], r[2] or "", r[3] or "") for r in rows if r[0] == conv), key=lambda t: (t[0] is not None, t[0] or 0, t[1], t[2])
        )
        turns = [(role, text) for _, role, text in turns]
        ends = [i for i, t in enumerate(turns) if t[0] == "assistant" or i == len(turns) - 1]
        for n, end in enumerate(ends):
            found[conv, n] = (turns[: end + 1], turns[end][1] if turns[end][0] == "assistant" else "", end == len(turns) - 1)
    return found


def test_examples_read_back_as_written(spark):
    rows = [(c, i, ("user", "assistant", None)[(i + c) % 3], t) for c in range(3) for i, t in enumerate(TRICKY)]
    rows += [(7, 0, "user", "only a question"), (8, 0, "assistant", "x"), (8, 0, "assistant", "x"), (None, None, "assistant", "no id"), (9, 1, "<|eot_id|>", "role")]
    got = reply_examples(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).select(
        "conv_id", "example", read_turns(F.col("text")).alias("turns"),
        read_reply(F.col("text"), F.col("loss_start"), F.col("loss_chars")).alias("reply"), "last",
    ).collect()
    assert {(r[0], r[1]): ([tuple(t) for t in r[2]], r[3], r[4]) for r in got} == expected(rows)


def test_no_conversations(spark):
    assert reply_examples(spark.createDataFrame([], "conv_id long, turn long, role string, text string")).count() == 0
