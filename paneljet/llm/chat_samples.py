"""Chat training samples of bounded length, cut from conversations of any length.

A running sum of turn sizes cuts a conversation at turn borders. Every sample opens
with the conversation's system turn and as many of the turns before it as a history
budget allows. Repeated turns are context only: each assistant text is trained on once.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# About one token for every six letters or digits of a word, and one for each other mark.
TOKENS = r"regexp_count(text, '[\\p{L}\\p{N}]{1,6}|[^\\s\\p{L}\\p{N}]')"
# Tokens of the marks around a turn and of its role.
MARK_TOKENS = 4


@dataclass(frozen=True)
class Template:
    """Marks around a turn, and the strings that no text may hold.

    A text that holds one gets a backslash after its first character. One that has
    backslashes there already gets one more, so the text can be restored.
    """

    start: str = "<|im_start|>"
    role_end: str = "<|im_sep|>"
    end: str = "<|im_end|>"
    controls: tuple[str, ...] = ("<|", "<s>", "</s>", "[INST]", "[/INST]")

    def __post_init__(self):
        firsts = {c[0] for c in self.controls}
        if any(len(c) < 2 or "\\" in c or firsts & set(c[1:]) for c in self.controls):
            raise ValueError("control strings need two characters, no backslash, and may hold no control's first character further on")
        if not all(any(m.startswith(c) for c in self.controls) for m in (self.start, self.role_end, self.end)):
            raise ValueError("each mark must begin with a control string")

    def _rests(self) -> dict[str, str]:
        firsts = sorted({c[0] for c in self.controls})
        return {re.escape(f): "|".join(re.escape(c[1:]) for c in self.controls if c[0] == f) for f in firsts}

    def escaped(self, text: Column) -> Column:
        return F.regexp_replace(text, "|".join(rf"{first}(?=\\*(?:{rest}))" for first, rest in self._rests().items()), r"$0\\")

    def restored(self, text: Column) -> Column:
        return F.regexp_replace(text, "|".join(rf"(?<={first})\\(?=\\*(?:{rest}))" for first, rest in self._rests().items()), "")


CHAT = Template()


def chat_samples(turns: DataFrame, budget: int = 2048, history: int = 512, template: Template = CHAT, tokens: str = TOKENS) -> DataFrame:
    """Formatted samples of conversations, with the spans to train on.

    ``turns`` holds ``conv_id``, ``turn``, ``role`` and ``text``. Returns ``conv_id``,
    ``sample`` (a number that puts a conversation's samples in order), ``formatted``
    (the text), ``n_repeated`` (turns at its start that stand in an earlier sample
    too), ``n_tokens``, and ``loss`` (``start`` and ``length`` in characters of each
    assistant text that no earlier sample trains on).

    A sample holds at most ``budget`` tokens, of which at most ``history`` are repeated
    turns other than the system turn. A turn that does not fit is a sample of its own,
    whole. ``tokens`` is the SQL expression for the tokens of a ``text``.

    Turns are taken in order of ``turn``, nulls first, then of role and text; repeated
    rows are turns of their own. A null role or text is empty, and rows without a conv_id
    form one conversation. The system turn is a first turn of role ``system``. The turns
    of one conversation are sorted in one task, with spilling.
    """
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    head = F.concat(F.lit(template.start), template.escaped(F.col("role")), F.lit(template.role_end))
    turns = turns.select("conv_id", "turn", *(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("role", "text"))) \
        .withColumn("tokens", F.expr(tokens).cast("bigint") + MARK_TOKENS) \
        .withColumn("head", head).withColumn("piece", F.concat("head", template.escaped(F.col("text")), F.lit(template.end)))
    system = (F.col("place") == 1) & (F.col("role") == "system")
    placed = turns.withColumn("place", F.row_number().over(order)) \
        .withColumn("system", F.first(F.when(system, F.struct("tokens", "piece"))).over(so_far)) \
        .withColumn("new_tokens", F.when(system, 0).otherwise(F.col("tokens"))) \
        .select("conv_id", "place", "tokens", "new_tokens", "piece", "system",
                (F.sum("new_tokens").over(so_far) - F.col("new_tokens")).alias("start"), (F.sum(F.length("piece")).over(so_far) - F.length("piece")).alias("at"),
                F.when(F.col("role") == "assistant", F.length("head")).alias("text_at"))

    # Turns that start in one stretch of the running sum form a sample; the last of them is one of its own if it makes the sample too long.
    room = F.greatest(F.lit(1), budget - history - F.coalesce("system.tokens", F.lit(0)))
    stretch = placed.withColumn("room", room).withColumn("stretch", F.floor(F.col("start") / F.col("room")))
    first = F.min("start").over(Window.partitionBy("conv_id", "stretch"))
    too_long = F.col("start") + F.col("new_tokens") - first > F.col("room")
    before = Window.partitionBy("conv_id").orderBy("start").rangeBetween(-history, -1)
    cut = stretch.withColumn("sample", 2 * F.col("stretch") + too_long.cast("int")) \
        .withColumn("history", F.collect_list(F.when(F.col("new_tokens") > 0, F.struct("tokens", "piece"))).over(before))

    samples = cut.groupBy("conv_id", "sample").agg(
        F.sort_array(F.collect_list(F.struct("place", "tokens", "piece", "at", "text_at"))).alias("own"),
        F.min_by("history", "place").alias("history"), F.min_by("system", "place").alias("system"))
    top = F.when(F.col("system").isNotNull() & (F.col("own")[0]["place"] > 1), F.array("system")).otherwise(F.slice("history", 1, 0))
    samples = samples.withColumn("repeated", F.concat(top, "history"))
    shift = F.length(F.array_join("repeated.piece", "")) - F.col("own")[0]["at"]
    targets = F.filter("own", lambda t: t["text_at"].isNotNull())
    loss = F.transform(targets, lambda t: F.struct(
        (shift + t["at"] + t["text_at"]).alias("start"), (F.length(t["piece"]) - t["text_at"] - len(template.end)).alias("length")))
    return samples.select(
        "conv_id", "sample", F.array_join(F.concat("repeated.piece", "own.piece"), "").alias("formatted"), F.size("repeated").alias("n_repeated"),
        F.aggregate(F.concat("repeated.tokens", "own.tokens"), F.lit(0).cast("bigint"), lambda a, b: a + b).alias("n_tokens"), loss.alias("loss"))


def new_turns(template: Template = CHAT) -> Column:
    """``role`` and ``text`` of the turns that a sample does not repeat, read from ``formatted``."""
    marks = f"{re.escape(template.role_end)}|{re.escape(template.end)}"
    pieces = F.split("formatted", re.escape(template.start))
    parts = F.transform(F.slice(pieces, F.col("n_repeated") + 2, F.size(pieces)), lambda p: F.split(p, marks))
    return F.transform(parts, lambda p: F.struct(template.restored(p[0]).alias("role"), template.restored(p[1]).alias("text")))


def loss_texts(template: Template = CHAT) -> Column:
    """The texts of a sample that are trained on, read from ``formatted`` by the spans in ``loss``."""
    return F.transform("loss", lambda s: template.restored(F.substring(F.col("formatted"), s["start"].cast("int") + 1, s["length"].cast("int"))))
