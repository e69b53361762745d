"""Conversations as training text, with the parts that a model learns to say.

A turn's role and text stand between marks. Turns of one role that follow
each other share a block. Marks that occur in a text get a backslash after
their bracket, which reading takes away again, so nothing a user writes can
end a turn. All of it is built from Spark expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TEXT = "<|text|>"
#: The marks around a block that is given to the model, and around one that it learns.
GIVEN, LEARNED = ("[INST]", "[/INST]"), ("<s>", "</s>")
_MARK = r"(/?s>|/?INST\]|\|text\|>)"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[])(\\*)" + _MARK, r"$1\\$2$3")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[])\\(\\*)" + _MARK, "$1$2$3")


def format_chats(turns: DataFrame, learned_role: str = "assistant") -> DataFrame:
    """``conv_id, formatted, segments`` for each conversation of ``conv_id, turn, role, text`` rows.

    ``segments`` are ``formatted`` cut into ``text`` and ``loss``: true for
    exactly the texts of ``learned_role``. Turns are sorted by number, then
    role and text, and nulls come first; rows repeated word for word remain.
    Null roles and texts count as empty, and rows without ``conv_id`` form one
    conversation. An empty table gives no rows.
    """
    empty = F.lit("")
    said = turns.select("conv_id", F.struct(
        "turn", F.coalesce("role", empty).alias("role"), F.coalesce("text", empty).alias("text")).alias("said"))
    chats = said.groupBy("conv_id").agg(F.sort_array(F.collect_list("said")).alias("turns"))

    # A block starts at each turn whose role differs from the one before.
    starts = F.filter(F.sequence(F.lit(0), F.size("turns") - 1), lambda i: (i == 0) | (
        F.get(F.col("turns"), i)["role"] != F.get(F.col("turns"), i - 1)["role"]))
    chats = chats.withColumn("starts", starts)
    blocks = F.zip_with(
        "starts", F.concat(F.slice("starts", 2, F.size("starts")), F.array(F.size("turns"))),
        lambda start, end: F.slice("turns", start + 1, end - start))

    def segment(text: Column, loss: Column) -> Column:
        return F.struct(text.alias("text"), loss.alias("loss"))

    def written(block: Column) -> Column:
        role, no = F.get(block, F.lit(0))["role"], F.lit(False)
        learned = role == learned_role
        opened = F.concat(F.when(learned, LEARNED[0]).otherwise(GIVEN[0]), escape(role))
        texts = F.transform(block, lambda t: F.array(segment(F.lit(TEXT), no), segment(escape(t["text"]), learned)))
        closed = F.when(learned, LEARNED[1]).otherwise(GIVEN[1])
        return F.concat(F.array(segment(opened, no)), F.flatten(texts), F.array(segment(closed, no)))

    chats = chats.withColumn("blocks", blocks).select(
        "conv_id", F.flatten(F.transform("blocks", written)).alias("segments"))
    return chats.select("conv_id", F.array_join("segments.text", "").alias("formatted"), "segments")


def read_turns(formatted: Column) -> Column:
    """The turns, as an array of ``role, text``, that a formatted conversation was made of."""
    blocks = F.filter(F.split(formatted, r"\[/INST\]|</s>"), lambda b: b != "")

    def turns(block: Column) -> Column:
        parts = F.split(block, r"<\|text\|>")
        role = unescape(F.regexp_replace(F.get(parts, F.lit(0)), r"^(\[INST\]|<s>)", ""))
        return F.transform(F.slice(parts, 2, F.size(parts)),
                           lambda t: F.struct(role.alias("role"), unescape(t).alias("text")))

    return F.flatten(F.transform(blocks, turns))


def learned_text(segments: Column) -> Column:
    """All text under the loss mask, as it was said."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s["loss"]), lambda s: unescape(s["text"])), "")


def digests(chats: DataFrame) -> DataFrame:
    """What formatted conversations hold, read back from them, in a form that is easy to compare."""
    turns = read_turns(F.col("formatted"))
    told = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return (chats.withColumn("turns", turns).withColumn("learned", learned_text(F.col("segments")))
            .select("conv_id", F.size("turns").cast("long").alias("n_turns"),
                    F.sha2(told.cast("binary"), 256).alias("turns_sha256"),
                    F.char_length("learned").cast("long").alias("loss_chars"),
                    F.sha2(F.col("learned").cast("binary"), 256).alias("loss_sha256"),
                    F.char_length("formatted").cast("long").alias("formatted_chars")))
