"""Chat formatting: one training text for each conversation, with its loss mask.

The text of a conversation is a sequence of blocks, one for each run of
turns with the same role::

    <|turn user|>
    first text<|next|>second text of the same role<|end|>
    <|turn assistant|>
    ...<|end|>

``<|`` opens control strings and nothing else: where a text holds ``<|``, a
backslash goes between the two characters, and where backslashes already
stand there, one more is added.  Taking one away restores the text exactly.

``loss_spans`` holds the start (from 0) and length, in characters of the
formatted text, of every text the model is trained on.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN, NEXT, END = "<|turn ", "<|next|>", "<|end|>\n"
_HEAD_END = "|>\n"
SPAN = "struct<start:bigint,length:bigint>"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\\\|", r"<$1|")


def _escape_role(role: Column) -> Column:
    """Roles also must not end their own marker."""
    return F.regexp_replace(escape(role), r"\|(\\*)>", r"|$1\\>")


def _unescape_role(role: Column) -> Column:
    return unescape(F.regexp_replace(role, r"\|(\\*)\\>", r"|$1>"))


def format_chats(
    turns: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text",
    trained_role: str = "assistant",
) -> DataFrame:
    """``<conversation>, formatted, loss_spans`` with one row for each conversation.

    Turns go by ``turn``, NULLs first; equal turn numbers go by role, then text,
    and repeated rows are separate turns.  NULL roles and texts count as empty.
    Rows with a NULL conversation id form one conversation.  Other columns are
    not read.  A conversation becomes one value, so it must fit into a task's
    memory like any string.
    """
    rows = turns.select(
        F.col(conversation).alias("conversation"),
        F.struct(
            F.col(turn).alias("turn"),
            F.coalesce(F.col(role), F.lit("")).alias("role"),
            escape(F.coalesce(F.col(text), F.lit(""))).alias("text"),
        ).alias("t"),
    )
    chats = rows.groupBy("conversation").agg(F.sort_array(F.collect_list("t")).alias("turns"))

    # What stands before each turn: a new block, or a break within the block of the same role.
    def lead(t: Column, i: Column) -> Column:
        head = F.concat(F.lit(TURN), _escape_role(t["role"]), F.lit(_HEAD_END))
        before = F.get(F.col("turns"), i - 1)["role"]
        return (
            F.when(i == 0, head).when(before == t["role"], F.lit(NEXT)).otherwise(F.concat(F.lit(END), head))
        )

    pieces = chats.withColumn(
        "pieces",
        F.transform("turns", lambda t, i: F.struct(lead(t, i).alias("lead"), t["text"].alias("text"), (t["role"] == trained_role).alias("trained"))),
    )
    nothing = F.struct(F.lit(0).cast("bigint").alias("at"), F.array().cast(f"array<{SPAN}>").alias("spans"))

    def add(state: Column, p: Column) -> Column:
        start = state["at"] + F.length(p["lead"])
        length = F.length(p["text"]).cast("bigint")
        span = F.array(F.struct(start.alias("start"), length.alias("length")))
        return F.struct(
            (start + length).alias("at"),
            F.when(p["trained"], F.concat(state["spans"], span)).otherwise(state["spans"]).alias("spans"),
        )

    joined = F.array_join(F.transform("pieces", lambda p: F.concat(p["lead"], p["text"])), "")
    return pieces.select(
        F.col("conversation").alias(conversation),
        F.concat(joined, F.lit(END)).alias("formatted"),
        F.aggregate("pieces", nothing, add, lambda s: s["spans"]).alias("loss_spans"),
    )


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted text as an array of ``role, text``."""
    parts = F.split(formatted, r"<\|turn ", -1)
    blocks = F.slice(parts, F.lit(2), F.size(parts) - 1)

    def turns_of(block: Column) -> Column:
        role = F.substring_index(block, _HEAD_END, 1)
        body = F.substr(block, F.length(role) + 1 + len(_HEAD_END), F.length(block) - F.length(role) - len(_HEAD_END) - len(END))
        return F.transform(
            F.split(body, r"<\|next\|>", -1),
            lambda t: F.struct(_unescape_role(role).alias("role"), unescape(t).alias("text")),
        )

    return F.flatten(F.transform(blocks, turns_of))


def trained_texts(formatted: Column, loss_spans: Column) -> Column:
    """The texts under the loss mask, as they were before formatting."""
    return F.transform(
        loss_spans, lambda s: unescape(F.substr(formatted, (s["start"] + 1).cast("int"), s["length"].cast("int")))
    )


def chat_digests(chats: DataFrame, conversation: str = "conv_id") -> DataFrame:
    """Sizes and digests of what the formatted texts hold, read back from them.

    ``turns_sha256`` covers role, newline, text, newline of every turn;
    ``loss_sha256`` covers the texts under the loss mask with nothing between.
    """
    read = chats.select(
        conversation,
        read_turns(F.col("formatted")).alias("turns"),
        F.array_join(trained_texts(F.col("formatted"), F.col("loss_spans")), "").alias("loss"),
        F.length("formatted").cast("bigint").alias("formatted_chars"),
    )
    line = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return read.select(
        conversation,
        F.size("turns").cast("bigint").alias("n_turns"),
        F.sha2(F.array_join(line, ""), 256).alias("turns_sha256"),
        F.length("loss").cast("bigint").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"),
        "formatted_chars",
    )
