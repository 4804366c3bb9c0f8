"""Chat transcripts as training text with role marks and a loss mask, in Spark expressions only.

A conversation becomes one text.  Turns are put in order, adjacent turns of one
role share a block, and the model is to learn from the assistant's texts alone:

    <|im_start|>user<|im_sep|>first text<|im_sep|>second text<|im_end|>
    <|im_start|>assistant<|im_sep|>answer<|im_end|>      (without line breaks)

Inside a text, ``<|`` becomes ``<\\|``, and one more backslash is added where
some stand there already, so no text can imitate a mark and every text can be
read back unchanged.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from simgraph.llm.tables import let

START, SEPARATOR, END = "<|im_start|>", "<|im_sep|>", "<|im_end|>"
LEARNED_ROLE = "assistant"


def escape(text: Column) -> Column:
    """``text`` without any mark."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    """The text that ``escape`` was given."""
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def _blocks(turns: Column) -> Column:
    """Adjacent turns of one role merged: ``role, texts``."""
    empty = F.array().cast("array<struct<role:string,texts:array<string>>>")

    def add(done: Column, turn: Column) -> Column:
        last = F.get(done, F.size(done) - 1)
        joined = F.struct(last["role"].alias("role"), F.array_append(last["texts"], turn["text"]).alias("texts"))
        fresh = F.struct(turn["role"].alias("role"), F.array(turn["text"]).alias("texts"))
        same = (F.size(done) > 0) & (last["role"] == turn["role"])
        return F.when(same, F.array_append(F.slice(done, 1, F.size(done) - 1), joined)).otherwise(F.array_append(done, fresh))

    return F.aggregate(turns, empty, add)


def _learned_spans(blocks: Column) -> Column:
    """``start, length`` in characters of every text that the model learns from, in the formatted text."""
    none = F.array().cast("array<struct<start:int,length:int>>")
    begin = F.struct(F.lit(0).alias("at"), none.alias("spans"))

    def over_text(seen: Column, text: Column) -> Column:
        span = F.struct((seen["at"] + len(SEPARATOR)).alias("start"), F.length(text).alias("length"))
        return F.struct((seen["at"] + len(SEPARATOR) + F.length(text)).alias("at"), F.array_append(seen["spans"], span).alias("spans"))

    def over_block(seen: Column, block: Column) -> Column:
        head = F.struct((seen["at"] + len(START) + F.length(block["role"])).alias("at"), seen["spans"].alias("spans"))
        after = F.aggregate(block["texts"], head, over_text)
        spans = F.when(block["role"] == LEARNED_ROLE, after["spans"]).otherwise(seen["spans"])
        return F.struct((after["at"] + len(END)).alias("at"), spans.alias("spans"))

    return F.aggregate(blocks, begin, over_block, lambda seen: seen["spans"])


def format_chats(turns: DataFrame) -> DataFrame:
    """One row per conversation of the table ``conv_id, turn, role, text``: ``conv_id, formatted, loss_spans``.

    Turns are ordered by turn number, then role and text, so repeated rows and
    repeated numbers all appear, in a fixed order; a null number comes first.
    A null text is empty, and so is a null role.  Rows without a ``conv_id``
    form one conversation.  ``loss_spans`` holds start and length, in
    characters, of the assistant's texts in ``formatted``.
    """
    clean = lambda name: escape(F.coalesce(name, F.lit(""))).alias(name)
    turn = F.struct("turn", clean("role"), clean("text"))
    written = lambda b: F.concat(F.lit(START), b["role"], F.lit(SEPARATOR), F.array_join(b["texts"], SEPARATOR), F.lit(END))
    result = lambda bs: F.struct(F.array_join(F.transform(bs, written), "").alias("formatted"), _learned_spans(bs).alias("loss_spans"))
    chats = turns.groupBy("conv_id").agg(F.array_sort(F.collect_list(turn)).alias("turns"))
    return chats.select("conv_id", let(_blocks(F.col("turns")), result).alias("r")).select("conv_id", "r.formatted", "r.loss_spans")


def read_turns(formatted: Column) -> Column:
    """The turns ``role, text`` of a formatted conversation, as they were before formatting."""
    quoted = lambda mark: mark.replace("|", r"\|")
    blocks = F.filter(F.split(formatted, quoted(END), -1), lambda b: b != "")

    def turns(block: Column) -> Column:
        parts = F.split(F.substr(block, F.lit(len(START) + 1)), quoted(SEPARATOR), -1)
        role = lambda p: unescape(F.get(p, F.lit(0)))
        return let(parts, lambda p: F.transform(F.slice(p, F.lit(2), F.size(p)), lambda t: F.struct(role(p).alias("role"), unescape(t).alias("text"))))

    return F.flatten(F.transform(blocks, turns))


def read_learned(formatted: Column, loss_spans: Column) -> Column:
    """All text under the loss mask, joined in order and as it was before formatting."""
    return F.array_join(F.transform(loss_spans, lambda s: unescape(F.substr(formatted, s["start"] + 1, s["length"]))), "")


def chat_digest(turns: DataFrame) -> DataFrame:
    """Format every conversation and describe what can be read back from the result.

    Returns ``conv_id, n_turns, turns_sha256`` (of role and text of every turn,
    a line feed after each), ``loss_chars`` and ``loss_sha256`` of the text under
    the loss mask, and ``formatted_chars``.
    """
    chats = format_chats(turns)
    read = chats.select("conv_id", F.length("formatted").cast("bigint").alias("formatted_chars"), read_turns(F.col("formatted")).alias("turns"), read_learned(F.col("formatted"), F.col("loss_spans")).alias("learned"))
    lines = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        "conv_id",
        F.size("turns").cast("bigint").alias("n_turns"),
        F.sha2(lines, 256).alias("turns_sha256"),
        F.length("learned").cast("bigint").alias("loss_chars"),
        F.sha2("learned", 256).alias("loss_sha256"),
        "formatted_chars",
    )
