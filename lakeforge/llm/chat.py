"""Chat training examples: one per assistant turn, with everything before it as context.

A conversation of three assistant turns gives three examples. Each holds all turns up to
its reply, and only that reply is trainable; its place in the text is the loss span. Turns
after the last reply would be lost, so a conversation that ends without one gets a last
example that has no loss span.

Turns are written as ``<|im_start|>role\\ntext<|im_end|>\\n``. Control strings inside roles and
texts, of this template and of other common ones, are broken by an escape character, so a
text can never open or close a turn; ``unescape`` gives back the exact text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, MIDDLE, END = "<|im_start|>", "\n", "<|im_end|>\n"
ESCAPE = "␛"
#: First character, then the rest, of the control strings that must not appear in a text:
#: <|im_start|> <|im_end|> <|endoftext|> <s> </s> [INST] [/INST] <<SYS>> <</SYS>>
CONTROL = r"(?:(<)(?=\|(?:im_start|im_end|endoftext)\|>|/?s>|</?SYS>>)|(\[)(?=/?INST\]))"
#: A turn without its opening mark: the role up to the first unmarked line break, the text.
WRITTEN_TURN = (rf"(?s)^([^\n{ESCAPE}]*+(?:{ESCAPE}.[^\n{ESCAPE}]*+)*+)\n(.*)<\|im_end\|>\n$")


def escape(text: Column) -> Column:
    """Double the escape character, then put one inside every control string."""
    return F.regexp_replace(F.replace(text, F.lit(ESCAPE), F.lit(ESCAPE * 2)), CONTROL,
                            f"$1$2{ESCAPE}")


def escape_role(role: Column) -> Column:
    """``escape``, with line breaks marked as well, since a plain one ends the role."""
    return F.replace(escape(role), F.lit("\n"), F.lit(ESCAPE + "\n"))


def unescape(text: Column) -> Column:
    """Undo ``escape``."""
    return F.regexp_replace(text, f"{ESCAPE}({ESCAPE}?)", "$1")


def chat_examples(turns: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn",
                  role_col: str = "role", text_col: str = "text",
                  target_role: str = "assistant") -> DataFrame:
    """One row per example: conversation, ``example`` (from 0), ``text``, ``loss_start`` and
    ``loss_length`` (code points of ``text``; null where nothing is trainable), and ``whole``
    (the example that holds all turns of its conversation).

    Turns are ordered by turn number, missing numbers first, then by role and text. Null
    roles and texts count as empty; repeated rows stay repeated turns; rows without a
    conversation id form one conversation. An empty table gives no example.
    """
    turn = F.struct(
        F.col(turn_col).alias("turn"), F.coalesce(role_col, F.lit("")).alias("role"),
        F.coalesce(text_col, F.lit("")).alias("text"))
    talks = (turns.select(F.col(conv_col).alias("conv"), turn.alias("t"))
             .groupBy("conv").agg(F.sort_array(F.collect_list("t")).alias("turns")))
    written = talks.select("conv", F.transform("turns", lambda t: F.struct(
        F.concat(F.lit(START), escape_role(t["role"]), F.lit(MIDDLE)).alias("head"),
        escape(t["text"]).alias("body"), (t["role"] == target_role).alias("reply"))).alias("turns"))
    ends = F.filter(F.sequence(F.lit(1), F.size("turns")), lambda i: F.element_at(
        F.col("turns"), i)["reply"] | (i == F.size("turns")))
    examples = written.select("conv", "turns", F.posexplode(ends).alias("example", "end"))
    before = F.array_join(F.transform(
        F.slice("turns", F.lit(1), F.col("end") - 1),
        lambda t: F.concat(t["head"], t["body"], F.lit(END))), "")
    return (examples.select("conv", "example", before.alias("before"),
                            F.element_at("turns", F.col("end")).alias("last"),
                            (F.col("end") == F.size("turns")).alias("whole"))
            .select(F.col("conv").alias(conv_col), "example",
                    F.concat("before", "last.head", "last.body", F.lit(END)).alias("text"),
                    F.when(F.col("last.reply"), F.length("before") + F.length("last.head"))
                    .alias("loss_start"),
                    F.when(F.col("last.reply"), F.length("last.body")).alias("loss_length"),
                    "whole"))


def read_turns(text: Column) -> Column:
    """The turns of a formatted text, as ``array<struct<role, text>>``."""
    pieces = F.split(text, r"<\|im_start\|>")
    written = F.slice(pieces, F.lit(2), F.size(pieces))
    return F.transform(written, lambda t: F.struct(
        unescape(F.regexp_extract(t, WRITTEN_TURN, 1)).alias("role"),
        unescape(F.regexp_extract(t, WRITTEN_TURN, 2)).alias("text")))


def trained_text(text: Column, loss_start: Column, loss_length: Column) -> Column:
    """The reply under an example's loss span, as it was said; null without a span."""
    return unescape(F.substr(text, loss_start + 1, loss_length))


def example_digests(examples: DataFrame, conv_col: str = "conv_id") -> DataFrame:
    """Per conversation, what its examples say when read back: turns, trainable text, size."""
    turns = read_turns(F.col("text"))
    read = examples.select(
        conv_col, "example", F.length("text").alias("chars"),
        trained_text(F.col("text"), F.col("loss_start"), F.col("loss_length")).alias("reply"),
        F.when(F.col("whole"), F.size(turns)).alias("n_turns"),
        F.when(F.col("whole"), F.sha2(F.array_join(F.transform(
            turns, lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), ""), 256))
        .alias("turns_sha256"))
    replies = F.array_join(F.transform(F.sort_array(F.collect_list(F.when(
        F.col("reply").isNotNull(), F.struct("example", "reply")))), lambda r: r["reply"]), "")
    return (read.groupBy(conv_col).agg(
        F.max("n_turns").cast("long").alias("n_turns"), F.max("turns_sha256").alias("turns_sha256"),
        replies.alias("replies"), F.sum("chars").alias("formatted_chars"))
        .select(conv_col, "n_turns", "turns_sha256",
                F.length("replies").cast("long").alias("loss_chars"),
                F.sha2("replies", 256).alias("loss_sha256"), "formatted_chars"))
