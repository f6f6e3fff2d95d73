"""Chat formatting: one training text for each conversation, with a loss mask.

A conversation's turns are collected, sorted and merged into blocks wherever the
same role speaks again.  The template is::

    <|role|>user<|text|>first turn<|next|>second turn of the same role<|end|>

Only ``<|`` begins a mark.  Where a turn or role has ``<|`` itself, with any
number of backslashes in between, one more backslash is put after the ``<``, and
taken out again on reading.  All other text stays as it is.

The loss mask lists the spans of the formatted text that a model is trained to
write: the text of every assistant turn.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROLE, TEXT, NEXT, END = "<|role|>", "<|text|>", "<|next|>", "<|end|>"
_RUN = 128


def escape(text: Column) -> Column:
    """Text in which no mark can begin."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    """The text that ``escape`` was given."""
    return F.regexp_replace(text, r"<\\(\\*)\|", "<$1|")


def _running_totals(sizes: Column) -> Column:
    """The sum of all ``sizes`` before each one, and at last the sum of all.

    Each step of an aggregation copies the array that it has built, so long
    arrays are summed in runs of ``_RUN`` numbers, and then the runs.
    """

    def totals(values: Column) -> Column:
        first = F.array(F.lit(0).cast("long"))
        return F.aggregate(values, first, lambda seen, size: F.concat(seen, F.array(F.element_at(seen, -1) + size)))

    runs = F.transform(F.sequence(F.lit(0), F.floor(F.size(sizes) / _RUN).cast("int")), lambda i: totals(F.slice(sizes, i * _RUN + 1, _RUN)))
    before = totals(F.transform(runs, lambda run: F.element_at(run, -1)))
    # A run's last number is the next one's first.
    inside = F.zip_with(runs, F.slice(before, 1, F.size(runs)), lambda run, base: F.transform(F.slice(run, 1, F.size(run) - 1), lambda n: n + base))
    return F.concat(F.flatten(inside), F.array(F.element_at(before, -1)))


def format_conversations(
    rows: DataFrame, key: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text", trained: str = "assistant"
) -> DataFrame:
    """One row for each ``key``: ``formatted`` and ``loss_spans`` (``start`` from 0, ``length``).

    A NULL text or role is empty.  Turns without a number come first, and turns
    with the same number are in order of role and text.  Turns without a key are
    one conversation.  All turns of a conversation make one text, so they meet in
    one task; its work grows with their number.
    """
    item = F.struct(
        F.col(turn).alias("turn"),
        escape(F.coalesce(F.col(role), F.lit(""))).alias("role"),
        escape(F.coalesce(F.col(text), F.lit(""))).alias("text"),
    )
    grouped = rows.groupBy(F.col(key).alias("__key")).agg(F.sort_array(F.collect_list(item)).alias("turns"))

    def marked(turn: Column, i: Column) -> Column:
        """A turn behind its mark; it joins the block before it if that has the same role."""
        before = F.get(F.col("turns"), i - 1)["role"]
        opening = F.concat(F.lit(ROLE), turn["role"], F.lit(TEXT))
        mark = F.when(i == 0, opening).when(before == turn["role"], F.lit(NEXT)).otherwise(F.concat(F.lit(END), opening))
        return F.struct(mark.alias("mark"), turn["text"].alias("text"), (turn["role"] == trained).alias("loss"))

    sizes = F.transform("pieces", lambda piece: F.length(piece["mark"]) + F.length(piece["text"]))
    spans = F.zip_with(
        "pieces",
        F.slice("ends", 2, F.size("pieces")),
        lambda piece, end: F.struct(
            (end - F.length(piece["text"])).cast("int").alias("start"), F.length(piece["text"]).alias("length"), piece["loss"].alias("loss")
        ),
    )
    return (
        grouped.select("__key", F.transform("turns", marked).alias("pieces"))
        .select("__key", "pieces", sizes.alias("sizes"))
        .select("__key", "pieces", _running_totals(F.col("sizes")).alias("ends"))
        .select(
            F.col("__key").alias(key),
            F.concat(F.array_join(F.transform("pieces", lambda piece: F.concat(piece["mark"], piece["text"])), ""), F.lit(END)).alias("formatted"),
            F.transform(
                F.filter(spans, lambda span: span["loss"]), lambda span: F.struct(span["start"].alias("start"), span["length"].alias("length"))
            ).alias("loss_spans"),
        )
    )


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted text: an array of ``role`` and ``text``."""
    blocks = F.filter(F.split(formatted, r"<\|role\|>"), lambda block: block != "")

    def turns(block: Column) -> Column:
        role = F.substring_index(block, TEXT, 1)
        # Take off the role and its mark in front, and the end mark behind.
        texts = F.substr(block, F.length(role) + len(TEXT) + 1, F.length(block) - F.length(role) - len(TEXT) - len(END))
        return F.transform(
            F.split(texts, r"<\|next\|>"), lambda text: F.struct(unescape(role).alias("role"), unescape(text).alias("text"))
        )

    return F.flatten(F.transform(blocks, turns))


def read_trained_text(formatted: Column, spans: Column) -> Column:
    """All text under the loss mask, without escapes and with nothing in between."""
    return F.array_join(F.transform(spans, lambda s: unescape(F.substr(formatted, s["start"] + 1, s["length"]))), "")


def formatted_digests(conversations: DataFrame) -> DataFrame:
    """Format conversations and describe each as read back from its formatted text."""
    made = format_conversations(conversations)
    back = made.select(
        "conv_id",
        F.length("formatted").cast("long").alias("formatted_chars"),
        read_turns(F.col("formatted")).alias("turns"),
        read_trained_text(F.col("formatted"), F.col("loss_spans")).alias("trained"),
    )
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return back.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(said.cast("binary"), 256).alias("turns_sha256"),
        F.length("trained").cast("long").alias("loss_chars"),
        F.sha2(F.col("trained").cast("binary"), 256).alias("loss_sha256"),
        "formatted_chars",
    )
