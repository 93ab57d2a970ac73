r"""Format conversations as training text, with the spans a model is trained on, and read them back.

    <|im_start|>user
    first text<|im_next|>second text by the same role<|im_end|>
    <|im_start|>assistant
    ...

Control strings inside texts (those of this template and of other common ones, such as
``</s>`` or ``[INST]``) get a backslash after their first character, so no tokenizer reads
them as control tokens.  One that already has backslashes there gets one more, which makes
the escape reversible.  Only Spark expressions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, NEXT, END = "<|im_start|>", "<|im_next|>", "<|im_end|>"
#: What follows the first character (and any backslashes) of a control string.
_REST = r"(?=\|\w{1,40}\|>|/?s>|</?SYS>>|/?INST\])"
#: Characters of a role that could end its line or start a control string, and their codes; the first is decoded last.
_ROLE_CODES = [("%", "%25"), ("\n", "%0A"), ("<", "%3C"), ("[", "%5B")]


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[])(\\*)" + _REST, r"$1$2\\")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[])(\\*)\\" + _REST, "$1$2")


def _role_line(role: Column) -> Column:
    for char, code in _ROLE_CODES:
        role = F.replace(role, F.lit(char), F.lit(code))
    return F.concat(F.lit(START), role, F.lit("\n"))


def format_conversations(turns: DataFrame, loss_role: str = "assistant") -> DataFrame:
    """(conv_id, text, loss_spans) per conversation of ``turns`` (conv_id, turn, role, text).

    Turns are ordered by turn, then role, then text, nulls first; repeated rows are turns of
    their own.  Adjacent turns of one role share a header.  Null roles and texts count as
    empty.  ``loss_spans`` are (start, end) positions in ``text``, in code points, of each
    text by ``loss_role``.  Rows with a null conv_id form one conversation.
    """
    row = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    sorted_turns = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(row)).alias("turns"))

    def piece(turn: Column, i: Column) -> Column:
        before = F.get(F.col("turns"), i - 1)["role"]
        header = _role_line(turn["role"])
        head = F.when(before.isNull(), header).when(before == turn["role"], NEXT).otherwise(F.concat(F.lit(END + "\n"), header))
        return F.struct(head.alias("head"), escape(turn["text"]).alias("body"), (turn["role"] == loss_role).alias("loss"))

    def add_span(done: Column, piece: Column) -> Column:
        start = done["at"] + F.length(piece["head"])
        end = start + F.length(piece["body"])
        span = F.struct(start.alias("start"), end.alias("end"))
        spans = F.when(piece["loss"], F.array_append(done["spans"], span)).otherwise(done["spans"])
        return F.struct(end.alias("at"), spans.alias("spans"))

    none = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,end:int>>").alias("spans"))
    text = F.array_join(F.transform("pieces", lambda p: F.concat(p["head"], p["body"])), "")
    return sorted_turns.select("conv_id", F.transform("turns", piece).alias("pieces")).select(
        "conv_id",
        F.concat(text, F.lit(END + "\n")).alias("text"),
        F.aggregate("pieces", none, add_span)["spans"].alias("loss_spans"),
    )


def read_turns(text: Column) -> Column:
    """The turns of a formatted conversation as array<struct<role, text>>."""

    def turns_of(message: Column) -> Column:
        line = F.substring_index(message, "\n", 1)
        role = F.substring(line, F.lit(len(START) + 1), F.length(line))
        for char, code in reversed(_ROLE_CODES):
            role = F.replace(role, F.lit(code), F.lit(char))
        texts = F.split(F.substring(message, F.length(line) + 2, F.length(message)), NEXT.replace("|", r"\|"))
        return F.transform(texts, lambda t: F.struct(role.alias("role"), unescape(t).alias("text")))

    messages = F.split(text, END.replace("|", r"\|") + "\n")
    return F.flatten(F.transform(F.slice(messages, 1, F.size(messages) - 1), turns_of))


def read_loss_texts(text: Column, spans: Column) -> Column:
    """The texts under the loss spans of a formatted conversation, unescaped."""
    return F.transform(spans, lambda s: unescape(F.substring(text, s["start"] + 1, s["end"] - s["start"])))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Per conversation, sizes and SHA-256 digests of what its formatted text reads back as.

    ``turns_sha256`` covers role, line break, text, line break of every turn, and
    ``loss_sha256`` all text a model is trained on.
    """
    read = format_conversations(turns).select(
        "conv_id", "text", read_turns(F.col("text")).alias("turns"), F.array_join(read_loss_texts(F.col("text"), F.col("loss_spans")), "").alias("loss")
    )
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"),
        F.length("text").cast("long").alias("formatted_chars"),
    )
