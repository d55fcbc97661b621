"""Format conversations as training windows of limited length.

Prefix sums of the turns' tokens decide which window a turn belongs to: one
window takes the turns that end within the same stretch of the conversation.
A stretch is half of what the budget leaves beside the system turn and the
history, and a turn that is longer has a window of its own.  So a window never
overflows, unless a single turn exceeds the budget, as turns are not cut.  In
front of its new turns a window repeats the conversation's system turn and the
latest turns of the window before, as far as ``history`` tokens and the budget
go.  Only new assistant turns count for the loss, so every target is trained on
once.

A turn is written as ``<|im_start|>role<|im_sep|>text<|im_end|>``.  Control
strings inside a role or text, of this template and of other common ones, get
one more backslash behind their first character, which :func:`unescape` takes
away again.

All work is done by DataFrame operations.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

START, MIDDLE, END = "<|im_start|>", "<|im_sep|>", "<|im_end|>"
#: Largest window and repeated history, in tokens.
BUDGET = 2048
HISTORY = 256
#: Turns whose tokens are summed up in one sort.
BLOCK_TURNS = 1000

_CONTROL = r"(\||/?s>|/?INST\]|/?SYS>|<SYS>|</SYS>)"


def escape(text: Column) -> Column:
    """``text`` without control strings."""
    return F.regexp_replace(text, rf"([<\[])(\\*){_CONTROL}", r"$1\\$2$3")


def unescape(text: Column) -> Column:
    """What :func:`escape` was given."""
    return F.regexp_replace(text, rf"([<\[])\\(\\*){_CONTROL}", r"$1$2$3")


def estimated_tokens(text: Column) -> Column:
    """About as many tokens as a byte-level vocabulary needs: one for four bytes, and one."""
    return F.floor(F.octet_length(text) / 4) + 1


def most_tokens(text: Column) -> Column:
    """As many tokens as a byte-level vocabulary can need at most: one for each byte."""
    return F.octet_length(text)


def _numbered(turns: DataFrame) -> DataFrame:
    """Adds ``before``, the tokens of all earlier turns, and ``system``, those of the system turn.

    A conversation is summed up in blocks of turn numbers and then over its
    blocks, so one with very many turns is not a single task's work.
    """
    block = F.floor(F.coalesce("turn", F.lit(-1)) / BLOCK_TURNS)
    turns = turns.withColumn("block", block)
    earlier = Window.partitionBy("conv_id").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = (turns.groupBy("conv_id", "block").agg(
                  F.sum("tokens").alias("sum"), F.min(F.struct("turn", "role", (-F.col("tokens")).alias("less"))).alias("head"))
              .withColumn("head", F.min("head").over(Window.partitionBy("conv_id")))
              .select(F.col("conv_id").alias("of"), F.col("block").alias("at"),
                      F.coalesce(F.sum("sum").over(earlier), F.lit(0)).alias("base"),
                      F.when(F.col("head.role") == "system", -F.col("head.less")).otherwise(0).alias("system")))
    inside = (Window.partitionBy("conv_id", "block").orderBy("turn", "role", "text")
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return (turns.withColumn("sum", F.sum("tokens").over(inside))
            .join(blocks, F.col("conv_id").eqNullSafe(F.col("of")) & (F.col("block") == F.col("at")))
            .withColumn("before", F.col("base") + F.col("sum") - F.col("tokens"))
            .drop("block", "at", "of", "base", "sum"))


def format_windows(conversations: DataFrame, budget: int = BUDGET, history: int = HISTORY,
                   tokens: str | Callable[[Column], Column] = estimated_tokens) -> DataFrame:
    """``conv_id``, ``window``, ``formatted``, ``n_repeated`` and ``targets`` of each window.

    ``targets`` are the start and length, in characters of ``formatted``, of
    the texts under the loss mask; the first ``n_repeated`` turns repeat
    earlier ones.  ``tokens`` counts the tokens of a formatted turn, or names the
    column that holds their number.  The budget holds in these tokens: it is sure
    with :func:`most_tokens` or true numbers, and about right with an estimate.

    Turns are taken in the order of ``turn``, ties by role and text, null turns
    first.  A null role or text is empty, and rows without a conversation id
    form one conversation.  The system turn is left out where a long turn
    fits the budget only without it.  Other columns are ignored.
    """
    role, text = (escape(F.coalesce(c, F.lit(""))) for c in ("role", "text"))
    count = F.col(tokens) if isinstance(tokens, str) else tokens(F.concat(F.lit(START), role, F.lit(MIDDLE), text, F.lit(END)))
    turns = conversations.select(
        "conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"),
        F.concat(F.lit(START), role, F.lit(MIDDLE)).alias("head"), F.concat(text, F.lit(END)).alias("tail"),
        F.greatest(count, F.lit(1)).cast("bigint").alias("tokens"))
    turns = _numbered(turns)
    room = budget - history - F.when(F.col("system") < budget, F.col("system")).otherwise(0)
    stride = F.greatest(F.floor(room / 2), F.lit(1))
    # A turn longer than a stretch is the first that ends in it; the even numbers are for these.
    turns = turns.withColumn("window", 2 * F.floor((F.col("before") + F.col("tokens") - 1) / stride)
                             + (F.col("tokens") <= stride).cast("int"))

    windows = turns.groupBy("conv_id", "window").agg(
        F.max(F.col("before") + F.col("tokens")).alias("stop"), F.min("before").alias("start"), F.max("system").alias("system"))
    new_tokens = F.col("stop") - F.col("start")
    # A turn that exceeds the budget by itself keeps the system turn.
    windows = windows.withColumn("with_system", (new_tokens > budget) | (new_tokens + F.col("system") <= budget))
    windows = windows.withColumn("spare", F.least(F.lit(history), budget - new_tokens - F.when(
        F.col("with_system"), F.col("system")).otherwise(0)))
    order = Window.partitionBy("conv_id").orderBy("window")
    windows = windows.select(
        F.col("conv_id").alias("of"), F.col("window").alias("at"), "stop", F.lead("window").over(order).alias("next"),
        F.lead("spare").over(order).alias("spare"), "with_system")
    new = turns.join(windows, F.col("conv_id").eqNullSafe(F.col("of")) & (F.col("window") == F.col("at")))
    part = F.struct("before", "turn", "head", "tail", "repeated", "target").alias("part")

    own = new.withColumn("repeated", F.lit(False)).withColumn("target", F.col("role") == "assistant")
    own = own.select("conv_id", "window", part)
    first_system = (F.col("before") == 0) & (F.col("role") == "system")
    again = new.withColumn("repeated", F.lit(True)).withColumn("target", F.lit(False))
    recent = again.where(F.col("next").isNotNull() & ~first_system & (F.col("stop") - F.col("before") <= F.col("spare"))).select(
        "conv_id", F.col("next").alias("window"), part)
    system = again.where(first_system).select(F.col("conv_id").alias("system_of"), part)
    later = windows.where("with_system").join(system, F.col("of").eqNullSafe(F.col("system_of")))
    # The system turn is new in its own window, which need not be the first number.
    later = later.join(new.where(first_system).select(F.col("conv_id").alias("home_of"), F.col("window").alias("home")),
                       F.col("of").eqNullSafe(F.col("home_of"))).where("at != home")
    later = later.select(F.col("of").alias("conv_id"), F.col("at").alias("window"), "part")

    # A window is bounded by its budget, so its turns fit in one row.
    built = own.unionAll(recent).unionAll(later).groupBy("conv_id", "window").agg(
        F.array_sort(F.collect_list("part")).alias("parts"))
    empty = F.struct(F.lit(1).cast("bigint").alias("at"), F.array().cast("array<struct<start:bigint,length:bigint>>").alias("found"))

    def step(done: Column, p: Column) -> Column:
        start = done["at"] + F.length(p["head"])
        length = F.length(p["tail"]) - len(END)
        target = F.struct(start.cast("bigint").alias("start"), length.cast("bigint").alias("length"))
        return F.struct((start + length + len(END)).cast("bigint").alias("at"),
                        F.when(p["target"], F.concat(done["found"], F.array(target))).otherwise(done["found"]).alias("found"))

    return built.select(
        "conv_id", "window",
        F.array_join(F.transform("parts", lambda p: F.concat(p["head"], p["tail"])), "").alias("formatted"),
        F.size(F.filter("parts", lambda p: p["repeated"])).alias("n_repeated"),
        F.aggregate("parts", empty, step)["found"].alias("targets"))


def read_back(windows: DataFrame) -> DataFrame:
    """What the windows of each conversation say, taken from the formatted text alone.

    Returns ``conv_id``, ``n_turns``, ``turns_sha256`` (role and text of each
    turn, each followed by a line break), ``loss_chars``, ``loss_sha256`` (all
    text under the loss mask) and ``formatted_chars``.
    """
    turns = F.filter(F.split("formatted", r"<\|im_end\|>"), lambda t: t != "")
    new = F.slice(turns, F.col("n_repeated") + 1, F.greatest(F.size(turns) - F.col("n_repeated"), F.lit(0)))
    said = F.transform(new, lambda t: unescape(F.concat(
        F.regexp_extract(t, r"(?s)^<\|im_start\|>(.*?)<\|im_sep\|>", 1), F.lit("\n"),
        F.regexp_extract(t, r"(?s)<\|im_sep\|>(.*)$", 1), F.lit("\n"))))
    loss = F.transform("targets", lambda s: unescape(F.substring(F.col("formatted"), s["start"], s["length"])))
    parts = windows.select("conv_id", F.struct(
        "window", F.size(new).alias("n"), F.array_join(said, "").alias("said"), F.array_join(loss, "").alias("loss"),
        F.length("formatted").alias("chars")).alias("part"))
    whole = parts.groupBy("conv_id").agg(F.array_sort(F.collect_list("part")).alias("parts"))

    def total(field: str) -> Column:
        return F.aggregate("parts", F.lit(0).cast("bigint"), lambda n, p: n + p[field])

    text = F.array_join(F.col("parts.loss"), "")
    return whole.select(
        "conv_id", total("n").alias("n_turns"), F.sha2(F.array_join(F.col("parts.said"), ""), 256).alias("turns_sha256"),
        F.length(text).cast("bigint").alias("loss_chars"), F.sha2(text, 256).alias("loss_sha256"),
        total("chars").alias("formatted_chars"))
