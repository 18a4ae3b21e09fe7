"""Formatting conversations as training windows, with SQL functions only.

A window is ``<|turn|>role<|text|>text<|end|>`` for each of its turns. Control strings that
occur inside a role or text get a backslash, ``<|`` becoming ``<\\|``, so no text can end its
turn or speak for another role, and reading back removes exactly what was added.

Prefix sums of the turns' tokens cut a conversation into spans that end at turns and fit the
budget. Each window repeats the system turn and a little history before its own span; repeated
turns and everything but assistant texts stay outside the loss.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"


def escape(text: Column) -> Column:
    """Adds a backslash inside every ``<|``, also where backslashes already part the two."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def unescape(text: Column) -> Column:
    """Takes back what ``escape`` added."""
    return F.regexp_replace(text, r"<(\\*)\\\|", r"<$1|")


def token_count(text: Column) -> Column:
    """Tokens of a text, as words, numbers in groups of three digits and single signs."""
    return F.regexp_count(text, F.lit(r"[\p{L}\p{M}]+|\p{N}{1,3}|[^\s\p{L}\p{M}\p{N}]")).cast("bigint")


def format_windows(turns: DataFrame, budget: int = 2048, history_turns: int = 2, history_tokens: int = 512,
                   conv_col: str = "conv_id") -> DataFrame:
    """``(conv_id, window, text, repeated, loss)`` with one row per window.

    ``turns`` has a row per turn (conv_id, turn, role, text); turns go by number, equal numbers
    by role and text, and repeated rows stay. A NULL role or text is empty; rows without a
    conversation are left out. ``repeated`` is the number of leading turns that an earlier
    window has too. ``loss`` lists ``struct(start, length)`` in characters of ``text``, one
    for each assistant text of the window's own span.

    The system turn counts against the budget, and so does the history that may be repeated:
    up to ``history_turns`` turns of together ``history_tokens`` tokens at most. A single turn
    longer than what is left gets a window of its own and exceeds the budget.
    """
    blank = F.lit("")
    rows = (turns.where(F.col(conv_col).isNotNull())
            .select(F.col(conv_col).alias("conv_id"), F.col("turn"), F.coalesce("role", blank).alias("role"),
                    F.coalesce("text", blank).alias("text"))
            .withColumn("tokens", token_count(F.col("text")) + 1)
            .withColumn("shown", F.struct(
                F.concat(F.lit(TURN), escape(F.col("role")), F.lit(TEXT)).alias("head"),
                escape(F.col("text")).alias("body"), (F.col("role") == "assistant").alias("target"),
                F.col("tokens").alias("tokens"))))
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    upto = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    first = F.first(F.when(F.col("role") == "system", F.col("shown"))).over(upto)
    rows = (rows.withColumn("place", F.row_number().over(order))
            .withColumn("total", F.sum("tokens").over(upto))
            .withColumn("system", first)
            .withColumn("before", F.collect_list("shown").over(order.rowsBetween(-history_turns, -1))))
    # each span lies between two multiples of the room; a turn across a multiple stands alone
    room = F.greatest(F.lit(1), budget - history_tokens - F.coalesce("system.tokens", F.lit(0)))
    begin, last = F.floor((F.col("total") - F.col("tokens")) / room), F.floor((F.col("total") - 1) / room)
    rows = rows.withColumn("span", begin + last)
    spans = (rows.groupBy("conv_id", "span")
             .agg(F.array_sort(F.collect_list(F.struct("place", "shown"))).alias("own"),
                  F.min_by(F.struct("place", "before", "system"), "place").alias("start")))
    # history runs back from the span while it fits, and never holds the system turn twice
    back = F.aggregate(F.reverse("start.before"), F.struct(F.lit(0).cast("bigint").alias("used"), F.lit(0).alias("n"),
                                                          F.lit(True).alias("open")),
                       lambda acc, t: F.when(acc["open"] & (acc["used"] + t["tokens"] <= history_tokens),
                                             F.struct((acc["used"] + t["tokens"]).alias("used"),
                                                      (acc["n"] + 1).alias("n"), F.lit(True).alias("open")))
                       .otherwise(F.struct(acc["used"].alias("used"), acc["n"].alias("n"), F.lit(False).alias("open"))),
                       lambda acc: acc["n"])
    has_system = F.col("start.system").isNotNull() & (F.col("start.place") > 1)
    most = F.when(has_system, F.least(back, F.col("start.place") - 2)).otherwise(back)
    quiet = lambda t: F.struct(t["head"].alias("head"), t["body"].alias("body"), F.lit(False).alias("target"))
    history = F.when(most > 0, F.slice("start.before", -most, most)).otherwise(F.slice("start.before", 1, 0))
    spans = (spans.withColumn("context", F.concat(
                F.when(has_system, F.array(quiet(F.col("start.system")))).otherwise(F.transform(F.slice("start.before", 1, 0), quiet)),
                F.transform(history, quiet)))
             .withColumn("parts", F.concat("context", F.transform("own", lambda t: F.struct(
                 t["shown"]["head"].alias("head"), t["shown"]["body"].alias("body"), t["shown"]["target"].alias("target"))))))
    text = F.array_join(F.transform("parts", lambda t: F.concat(t["head"], t["body"], F.lit(END))), "")
    marks = F.aggregate("parts", F.struct(F.lit(0).alias("at"), F.expr("cast(array() as array<struct<start:int,length:int>>)").alias("spans")),
                        lambda acc, t: F.struct(
                            (acc["at"] + F.length(t["head"]) + F.length(t["body"]) + len(END)).alias("at"),
                            F.when(t["target"], F.array_append(acc["spans"], F.struct(
                                (acc["at"] + F.length(t["head"])).alias("start"), F.length(t["body"]).alias("length"))))
                            .otherwise(acc["spans"]).alias("spans")),
                        lambda acc: acc["spans"])
    return spans.select("conv_id", F.col("span").alias("window"), text.alias("text"),
                        F.size("context").alias("repeated"), marks.alias("loss"))


def read_turns(text: Column) -> Column:
    """The turns of a formatted window as ``struct(role, text)``."""
    pieces = F.slice(F.split(text, r"<\|turn\|>"), 2, F.greatest(F.size(F.split(text, r"<\|turn\|>")) - 1, F.lit(0)))
    role = lambda p: F.substring_index(p, TEXT, 1)
    body = lambda p: F.substring(p, F.length(role(p)) + len(TEXT) + 1, F.length(p) - F.length(role(p)) - len(TEXT) - len(END))
    return F.transform(pieces, lambda p: F.struct(unescape(role(p)).alias("role"), unescape(body(p)).alias("text")))


def read_loss(text: Column, loss: Column) -> Column:
    """The texts under the loss mask, in order."""
    return F.transform(loss, lambda s: unescape(F.substring(text, s["start"] + 1, s["length"])))


def conversation_digests(windows: DataFrame) -> DataFrame:
    """What each conversation holds when it is read back from its windows: turns, their
    digest, the characters under the loss and their digest, and the formatted length."""
    turns = F.col("turns")
    read = (windows.withColumn("turns", read_turns(F.col("text")))
            .select("conv_id", "window", F.length("text").cast("bigint").alias("chars"),
                    F.slice(turns, F.col("repeated") + 1, F.size(turns)).alias("turns"),
                    F.array_join(read_loss(F.col("text"), F.col("loss")), "").alias("learned")))
    whole = read.groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct("window", "turns", "learned"))).alias("w"),
                                        F.sum("chars").alias("formatted_chars"))
    said = F.array_join(F.transform(F.flatten("w.turns"), lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    learned = F.array_join("w.learned", "")
    return whole.select("conv_id", F.aggregate("w.turns", F.lit(0).cast("bigint"), lambda n, t: n + F.size(t)).alias("n_turns"),
                        F.sha2(said, 256).alias("turns_sha256"), F.length(learned).cast("bigint").alias("loss_chars"),
                        F.sha2(learned, 256).alias("loss_sha256"), "formatted_chars")
