"""Conversations as single training texts, and their turns read back, in Spark expressions only.

The turns of a conversation are collected as structs and sorted. Neighbouring turns
of one role become one message. A message is written as::

    <|im_start|>role
    first text<|im_sep|>second text<|im_end|>

A text that holds such a control string would end its message early. So every
``<|`` in a text gets a backslash in between, and one that has backslashes there
gets one more; taking one away gives the text back.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, SEPARATOR, END = "<|im_start|>", "<|im_sep|>", "<|im_end|>"
LEARNED_ROLE = "assistant"

_MESSAGE = "struct<role:string,texts:array<string>>"
_SPAN = "struct<start:int,end:int>"


def escaped(text: Column) -> Column:
    """The text without ``<|``, reversibly."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\\\|", "<$1|")


def _messages(turns: Column) -> Column:
    """Sorted turns as messages: a role and the texts that it says in a row."""
    def step(done: Column, turn: Column) -> Column:
        last = F.try_element_at(done, F.lit(-1))
        longer = F.struct(last["role"].alias("role"), F.concat(last["texts"], F.array(turn["text"])).alias("texts"))
        new = F.struct(turn["role"].alias("role"), F.array(turn["text"]).alias("texts"))
        same = last["role"] == turn["role"]  # null, thus not so, if there is no message yet
        return F.when(same, F.concat(F.slice(done, 1, F.size(done) - 1), F.array(longer))).otherwise(
            F.concat(done, F.array(new)))

    return F.aggregate(turns, F.array().cast(f"array<{_MESSAGE}>"), step)


def _pieces(messages: Column, learned_role: str) -> Column:
    """Control strings and texts in the order of the output; ``loss`` marks texts to learn from."""
    def piece(text: Column, loss: Column) -> Column:
        return F.struct(text.alias("text"), loss.alias("loss"))

    def of(message: Column) -> Column:
        head = F.concat(F.lit(START), message["role"], F.lit("\n"))
        texts = F.transform(message["texts"], lambda text, i: F.array(
            piece(F.when(i == 0, head).otherwise(F.lit(SEPARATOR)), F.lit(False)),
            piece(text, message["role"] == learned_role)))
        return F.concat(F.flatten(texts), F.array(piece(F.lit(f"{END}\n"), F.lit(False))))

    return F.flatten(F.transform(messages, of))


def _loss_spans(pieces: Column) -> Column:
    start = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{_SPAN}>").alias("spans"))

    def step(done: Column, piece: Column) -> Column:
        end = done["at"] + F.length(piece["text"])
        span = F.struct(done["at"].alias("start"), end.alias("end"))
        return F.struct(end.alias("at"), F.when(piece["loss"], F.concat(done["spans"], F.array(span))).otherwise(
            done["spans"]).alias("spans"))

    return F.aggregate(pieces, start, step, lambda done: done["spans"])


def format_conversations(turns: DataFrame, learned_role: str = LEARNED_ROLE) -> DataFrame:
    """``conv_id``, the ``formatted`` text and its ``loss`` spans for each conversation of ``turns``.

    ``turns`` has one row per turn: ``conv_id``, ``turn`` (its place), ``role`` and
    ``text``; other columns are ignored. A loss span covers one text of the learned
    role, in code points from 0, the end exclusive. Null texts and roles count as
    empty ones, a line break in a role as a space. Turns without a place come first;
    turns at one place are put in the order of role and text, and repeated rows stay.
    An empty table gives an empty one.
    """
    role = escaped(F.regexp_replace(F.coalesce("role", F.lit("")), "\n", " "))
    rows = turns.select("conv_id", "turn", role.alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    grouped = rows.groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct("turn", "role", "text"))).alias("turns"))
    safe = F.transform("turns", lambda t: F.struct(t["role"].alias("role"), escaped(t["text"]).alias("text")))
    pieces = grouped.select("conv_id", _pieces(_messages(safe), learned_role).alias("pieces"))
    return pieces.select("conv_id", F.array_join("pieces.text", "").alias("formatted"), _loss_spans(F.col("pieces")).alias("loss"))


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted text: an array of ``role`` and ``text``, as they were before formatting."""
    def of(message: Column) -> Column:
        role = F.substring_index(F.substr(message, F.lit(len(START) + 1)), "\n", 1)
        body = F.substr(message, F.length(role) + len(START) + 2)
        return F.transform(F.split(body, re.escape(SEPARATOR), -1),
                           lambda text: F.struct(unescaped(role).alias("role"), unescaped(text).alias("text")))

    messages = F.split(formatted, f"{re.escape(END)}\n", -1)
    return F.flatten(F.transform(F.filter(messages, lambda m: m != ""), of))


def learned_text(formatted: Column, loss: Column) -> Column:
    """All text below the loss spans, unescaped, with nothing in between."""
    return F.array_join(F.transform(loss, lambda s: unescaped(
        F.substr(formatted, s["start"] + 1, s["end"] - s["start"]))), "")


def describe(formatted: DataFrame) -> DataFrame:
    """Counts and digests of what a reader of the formatted texts finds in them."""
    found = formatted.select("conv_id", "formatted", read_turns(F.col("formatted")).alias("turns"),
                             learned_text(F.col("formatted"), F.col("loss")).alias("learned"))
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return found.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(said, 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"))
