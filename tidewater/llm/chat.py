"""Chat formatting with Spark expressions: turns become one marked string and a loss mask.

A block opens with its role and closes with an end mark; adjacent turns of one
role share a block and are set apart by a separator, so every turn can be read
back.  Control strings inside texts are broken up by a backslash after their
first character, which keeps them from being taken for marks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

OPEN, NEXT, CLOSE = "<|im_start|>", "<|im_sep|>", "<|im_end|>\n"

# Control strings of common chat templates, without their first character: <|im_start|> <|im_sep|> <|im_end|>
# <|endoftext|> <s> </s> <<SYS>> <</SYS>> [INST] [/INST].
_REST = r"\|im_start\|>|\|im_sep\|>|\|im_end\|>|\|endoftext\|>|/?s>|</?SYS>>|/?INST\]"


def escape(text: Column) -> Column:
    """Put a backslash behind the first character of each control string, also of those that hold backslashes there."""
    return F.regexp_replace(text, rf"([<\[])(\\*)({_REST})", r"$1\\$2$3")


def unescape(text: Column) -> Column:
    """Take one such backslash away again."""
    return F.regexp_replace(text, rf"([<\[])\\(\\*)({_REST})", r"$1$2$3")


def _role_mark(role: Column) -> Column:
    return F.replace(F.replace(escape(role), F.lit("\\"), F.lit("\\\\")), F.lit("\n"), F.lit("\\n"))


def _role_read(mark: Column) -> Column:
    # Backslash pairs are set aside while line feeds are restored; code point 0 stands for them.
    plain = F.replace(F.replace(mark, F.lit("\\\\"), F.lit("\0")), F.lit("\\n"), F.lit("\n"))
    return unescape(F.replace(plain, F.lit("\0"), F.lit("\\")))


def format_chats(turns: DataFrame, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text",
                 loss_role: str = "assistant") -> DataFrame:
    """``<id>, formatted, parts``: each conversation's marked string, and the parts it consists of.

    ``parts`` has ``text, loss``: joined, the texts are the formatted string;
    ``loss`` is true for the texts to learn, those of ``loss_role``.  Turns are
    ordered by number (null first), then role and text.  Null roles and texts
    are empty.  Repeated rows are turns of their own, and rows without a
    conversation id form one conversation.
    """
    turn = F.struct(F.col(turn_col).alias("turn"), F.coalesce(F.col(role_col), F.lit("")).alias("role"),
                    F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    collected = turns.groupBy(F.col(id_col).alias("id")).agg(F.sort_array(F.collect_list(turn)).alias("turns"))

    def parts(one: Column, i: Column) -> Column:
        # The roles before and after tell where a block of one role begins and ends.
        before, after = F.get("turns", i - 1)["role"], F.get("turns", i + 1)["role"]
        head = F.when(before.eqNullSafe(one["role"]), F.lit(NEXT)).otherwise(F.concat(F.lit(OPEN), _role_mark(one["role"]), F.lit("\n")))
        tail = F.when(after.eqNullSafe(one["role"]), F.lit("")).otherwise(F.lit(CLOSE))
        mark = lambda text: F.struct(text.alias("text"), F.lit(False).alias("loss"))
        return F.array(mark(head), F.struct(escape(one["text"]).alias("text"), (one["role"] == loss_role).alias("loss")), mark(tail))

    return (collected.withColumn("parts", F.flatten(F.transform("turns", parts)))
            .select(F.col("id").alias(id_col), F.array_join("parts.text", "").alias("formatted"), "parts"))


def read_turns(formatted: Column) -> Column:
    """The turns ``role, text`` of a formatted conversation."""
    blocks = F.slice(F.split(formatted, r"<\|im_start\|>", -1), 2, 1 << 30)

    def turns(block: Column) -> Column:
        role = F.substring_index(block, "\n", 1)
        body = F.substring(block, F.length(role) + 2, F.length(block) - F.length(role) - 1 - len(CLOSE))
        return F.transform(F.split(body, r"<\|im_sep\|>", -1), lambda text: F.struct(_role_read(role).alias("role"), unescape(text).alias("text")))

    return F.flatten(F.transform(blocks, turns))


def loss_text(parts: Column) -> Column:
    """All text under the loss mask as the conversation had it."""
    return F.array_join(F.transform(F.filter(parts, lambda part: part["loss"]), lambda part: unescape(part["text"])), "")


def chat_digests(turns: DataFrame) -> DataFrame:
    """Format conversations and describe what reads back from the result.

    ``conv_id, n_turns, turns_sha256`` (role and text of each turn, each
    followed by a line feed), ``loss_chars, loss_sha256`` (the text under the
    loss mask), ``formatted_chars``.
    """
    read = format_chats(turns).withColumn("turns", read_turns(F.col("formatted"))).withColumn("learned", loss_text(F.col("parts")))
    listed = F.array_join(F.transform("turns", lambda turn: F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n"))), "")
    return read.select("conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(listed, 256).alias("turns_sha256"),
                       F.length("learned").cast("long").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"),
                       F.length("formatted").cast("long").alias("formatted_chars"))
