"""Chat formatting: conversations with typed content parts as one training text each.

Everything is a DataFrame expression. Turns are marked with control strings, and
control strings inside texts are escaped so that the turns can be read back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>"
PATCH = 28
"""Pixels of an image patch, one token each, in both directions."""
AUDIO_TOKENS = 25
"""Tokens of a second of audio."""
PAGE_TOKENS = 256
"""Tokens of a document page."""

PART = "struct<type:string,text:string,ref:string,width:int,height:int,seconds:double,pages:int>"
"""A content part; a turn's content is an array of them."""


def escape(text: Column) -> Column:
    """Put one more backslash between every ``<`` and ``|``, so that no control string is left."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", "<$1|")


def text_part(text: Column) -> Column:
    """Content that is one text."""
    part = F.struct(F.lit("text").alias("type"), text.alias("text"), *[F.lit(None).alias(c) for c in ("ref", "width", "height", "seconds", "pages")])
    return F.array(part).cast(f"array<{PART}>")


def _visit(part: Column) -> Column:
    """What a content part becomes: its text, or a placeholder and the tokens that a model puts in its place."""
    patches = F.ceil(part["width"] / PATCH) * F.ceil(part["height"] / PATCH)
    tokens = {"image": patches, "audio": F.ceil(part["seconds"] * AUDIO_TOKENS), "document": part["pages"] * PAGE_TOKENS}
    placeholder, count = F.lit(None).cast("string"), F.lit(0).cast("long")
    for kind, n in tokens.items():
        placeholder = F.when(part["type"] == kind, F.lit(f"<|{kind}|>")).otherwise(placeholder)
        count = F.when(part["type"] == kind, F.greatest(F.coalesce(n.cast("long"), F.lit(1)), F.lit(1))).otherwise(count)
    text = F.coalesce(part["text"], F.lit("")).alias("text")
    return F.struct(text, placeholder.alias("placeholder"), part["type"].alias("type"), part["ref"].alias("ref"), count.alias("tokens"))


def _body(parts: Column) -> Column:
    """Visited parts as one string.

    Neighbouring texts are joined before they are escaped, or else a control
    string that is split over two of them would come back to life."""

    def state(done: Column, text: Column) -> Column:
        return F.struct(done.alias("done"), text.alias("text"))

    def add(so_far: Column, part: Column) -> Column:
        placed = F.concat(so_far["done"], escape(so_far["text"]), part["placeholder"])
        joined = state(so_far["done"], F.concat(so_far["text"], part["text"]))
        return F.when(part["placeholder"].isNull(), joined).otherwise(state(placed, F.lit("")))

    return F.aggregate(parts, state(F.lit(""), F.lit("")), add, lambda end: F.concat(end["done"], escape(end["text"])))


def format_chat(turns: DataFrame) -> DataFrame:
    """One row per conversation: columns conv_id, formatted, loss_mask, attachments, attachment_tokens.

    ``turns`` has conv_id, turn, role and content (an array of ``PART``). Texts
    are escaped; images, audio and documents become placeholders, listed in
    order as ``attachments`` with their reference and the number of tokens that
    replace them (1 if their size is unknown). Parts of other types count as
    text. ``loss_mask`` gives the character spans of what assistants say. Turns
    with equal numbers follow by role, then content. Null roles, contents and
    texts are empty.
    """
    role = F.regexp_replace(escape(F.coalesce("role", F.lit(""))), "\n", "<|nl|>")
    head = F.concat(F.lit(START), role, F.lit("\n"))
    visited = turns.select(
        "conv_id",
        F.row_number().over(Window.partitionBy("conv_id").orderBy("turn", "role", "content")).alias("at"),
        (F.coalesce("role", F.lit("")) == "assistant").alias("learned"),
        head.alias("head"),
        F.transform(F.coalesce("content", F.array().cast(f"array<{PART}>")), _visit).alias("parts"),
    )
    visited = visited.withColumn("body", _body(F.col("parts")))
    length = F.length("head") + F.length("body") + len(END) + 1
    before = F.sum(length).over(Window.partitionBy("conv_id").orderBy("at")) - length
    start = before + F.length("head")
    placed = visited.select(
        "conv_id",
        F.struct(
            "at",
            F.concat("head", "body", F.lit(END + "\n")).alias("text"),
            F.when(F.col("learned"), F.struct(start.alias("start"), (start + F.length("body")).alias("end"))).alias("span"),
            F.filter("parts", lambda p: p["tokens"] > 0).alias("parts"),
        ).alias("turn"),
    )
    attachments = F.transform(F.flatten("turns.parts"), lambda p: F.struct(p["type"].alias("type"), p["ref"].alias("ref"), p["tokens"].alias("tokens")))
    return (
        placed.groupBy("conv_id")
        .agg(F.array_sort(F.collect_list("turn")).alias("turns"))
        .select(
            "conv_id",
            F.array_join("turns.text", "").alias("formatted"),
            F.filter("turns.span", lambda s: s.isNotNull()).alias("loss_mask"),
            attachments.alias("attachments"),
            F.aggregate(attachments, F.lit(0).cast("long"), lambda total, p: total + p["tokens"]).alias("attachment_tokens"),
        )
    )


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation, as an array of (role, text). Placeholders stay in the text."""

    def read(turn: Column) -> Column:
        line = F.locate("\n", turn)
        role = F.regexp_replace(F.substring(turn, F.lit(len(START) + 1), line - len(START) - 1), r"<\|nl\|>", "\n")
        return F.struct(unescape(role).alias("role"), unescape(F.substring(turn, line + 1, F.length(turn))).alias("text"))

    pieces = F.split(formatted, r"<\|im_end\|>\n")
    return F.transform(F.slice(pieces, F.lit(1), F.size(pieces) - 1), read)


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Format conversations of plain texts and describe the result, all read back from it.

    Adds to ``format_chat``: n_turns, turns_sha256 (of role, line feed, text, line feed per turn), loss_chars and
    loss_sha256 (of the texts under the loss mask), formatted_chars.
    """
    chats = format_chat(conversations.select("conv_id", "turn", "role", text_part(F.coalesce("text", F.lit(""))).alias("content")))
    said = F.transform("loss_mask", lambda s: unescape(F.substring(F.col("formatted"), s["start"] + 1, s["end"] - s["start"])))
    read = chats.withColumn("turns", read_turns(F.col("formatted"))).withColumn("said", F.array_join(said, ""))
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), ""), 256).alias("turns_sha256"),
        F.length("said").cast("long").alias("loss_chars"),
        F.sha2("said", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
