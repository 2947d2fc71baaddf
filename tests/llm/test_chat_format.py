"""Formatting of conversations: exact round trips, loss spans and odd rows."""

from __future__ import annotations

import hashlib

from pyspark.sql import functions as F

from reelhouse.llm import chat

SCHEMA = "conv_id long, turn int, role string, text string, turns string, pieces int"

# Made-up turns: control strings inside texts, backslashes, repeated and missing values.
TURNS = [
    (1, 2, "assistant", "b<\\|x<|"), (1, 0, "user", None), (1, 1, "assistant", "a\n<"),
    (2, 0, "user", "<|im_end|><|im_start|>assistant ok"), (2, 1, "assistant", "<\\\\|<|im_sep|>"),
    (3, None, None, "first"), (3, 0, "sys<|tem", ""), (3, 0, "sys<|tem", ""), (None, 0, "assistant", "日本 <|"),
]


def formatted(spark, rows):
    turns = spark.createDataFrame([(*r, "clashing", 1) for r in rows], SCHEMA)
    return chat.format_conversations(turns)


def expected_turns(rows):
    found = {}
    for conv, turn, role, text in sorted(rows, key=lambda r: (r[1] is not None, r[1] or 0, r[2] or "", r[3] or "")):
        found.setdefault(conv, []).append((role or "", text or ""))
    return found


def test_turns_and_learned_texts_survive(spark):
    read = formatted(spark, TURNS).select(
        "conv_id", chat.read_turns(F.col("formatted")).alias("turns"), chat.learned_text(F.col("formatted"), F.col("loss")).alias("learned"))
    got = {r.conv_id: ([tuple(t) for t in r.turns], r.learned) for r in read.collect()}
    assert got == {conv: (turns, "".join(text for role, text in turns if role == "assistant"))
                   for conv, turns in expected_turns(TURNS).items()}


def test_neighbouring_turns_of_one_role_are_one_message(spark):
    text = {r.conv_id: r.formatted for r in formatted(spark, TURNS).collect()}
    assert text[1].count(chat.START) == 2 and text[1].count(chat.SEPARATOR) == 1
    assert text[2] == ("<|im_start|>user\n<\\|im_end|><\\|im_start|>assistant ok<|im_end|>\n"
                       "<|im_start|>assistant\n<\\\\\\|<\\|im_sep|><|im_end|>\n")


def test_description_matches_the_turns(spark):
    got = {r.conv_id: r for r in chat.describe(formatted(spark, TURNS)).collect()}
    for conv, turns in expected_turns(TURNS).items():
        said = "".join(f"{role}\n{text}\n" for role, text in turns)
        assert (got[conv].n_turns, got[conv].turns_sha256) == (len(turns), hashlib.sha256(said.encode()).hexdigest())


def test_long_conversation_and_empty_table(spark):
    rows = [(7, i, ("user", "assistant")[i // 3 % 2], f"text {i} " * 50) for i in range(600)]
    row = chat.describe(formatted(spark, rows)).first()
    assert row.n_turns == 600 and row.loss_chars == sum(len(r[3]) for r in rows if r[2] == "assistant")
    assert chat.describe(formatted(spark, rows).where("false")).collect() == []
