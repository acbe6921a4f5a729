"""Reconstruct conversations from event logs and render them for training.

An event has ``conv_id``, ``seq`` (its position in the conversation's log), ``turn`` (the position of its message
in the conversation), ``kind``, ``role`` and ``text``. The supported kinds are:

``message``     starts a new message after any existing messages in the turn
``delta``       appends to the turn's latest message
``edit``        replaces that message's text without affecting later turns
``regenerate``  restarts that message and discards all events logged so far for later turns

An event for a turn with no message starts one. Other kinds are ignored. Events are deduplicated on all six
columns, and ties on ``seq`` are applied in the order above. A null text or role is treated as empty, a null ``seq``
sorts first, a null ``turn`` sorts last, and events with a null ``conv_id`` form one conversation. Other columns
are ignored, and empty input produces no rows.
"""

from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    call_function,
    coalesce,
    col,
    lit,
    row_number,
    when,
)

from jornada.llm.chat_template import ChatTemplate
from jornada.llm.expressions import string_or_empty
from jornada.operators.batches import map_partition_rows

TURNS_PER_PART = 1024
MAX_PART_CHARS = 1 << 20

_EVENT_KINDS = ("message", "delta", "edit", "regenerate")
_INT64_MIN = -(2**63)
_INT64_MAX = 2**63 - 1


def events_from_turns(turns: DataFrame) -> DataFrame:
    """Convert completed turns (``conv_id``, ``turn``, ``role``, ``text``) to one ``message`` event per row.

    Rows within a turn, including duplicates, are sequenced by role and then text.
    """
    df = turns.select(
        "conv_id",
        "turn",
        string_or_empty("role").alias("role"),
        string_or_empty("text").alias("text"),
    )
    seq = row_number().over(
        Window.partitionBy("conv_id", "turn").orderBy("role", "text")
    )
    return df.withColumns({"seq": seq.cast("long"), "kind": lit("message")})


def resolve_final_messages(
    events: DataFrame, turns_per_part: int = TURNS_PER_PART
) -> DataFrame:
    """Replay each event log and return its final messages. Sort by ``turn`` and ``seq`` for conversation order."""
    schema = "conv_id long, part long, turn long, seq long, role string, text string"
    return map_partition_rows(
        _partition_and_sort_events(events, turns_per_part), _fold_events, schema
    ).drop("part")


def format_conversations(
    events: DataFrame,
    template: ChatTemplate | None = None,
    loss_role: str = "assistant",
    turns_per_part: int = TURNS_PER_PART,
    max_part_chars: int = MAX_PART_CHARS,
) -> DataFrame:
    """Render each conversation's final messages as ``formatted``, with ``loss_spans`` marking ``loss_role`` text.

    Spans are end-exclusive code point offsets. Each conversation normally produces one row. Long conversations are
    split at message boundaries, every ``turns_per_part`` turns and after ``max_part_chars`` characters, so that no
    task or row has to hold an entire one. Sort by ``part`` and ``piece`` to restore the order.
    """
    template = template or ChatTemplate()

    def render_partition(rows: Iterator[tuple]) -> Iterator[tuple]:
        for (conv_id, part), messages in groupby(_fold_events(rows), itemgetter(0, 1)):
            piece, rendered, spans, length = 0, [], [], 0
            for *_, role, text in messages:
                if length >= max_part_chars:
                    yield conv_id, part, piece, "".join(rendered), spans
                    piece = piece + 1
                    rendered = []
                    spans = []
                    length = 0
                prefix, body, suffix = template.render(role, text)
                if role == loss_role:
                    spans.append(
                        (length + len(prefix), length + len(prefix) + len(body))
                    )
                rendered += prefix, body, suffix
                length += len(prefix) + len(body) + len(suffix)
            yield conv_id, part, piece, "".join(rendered), spans

    schema = "conv_id long, part long, piece long, formatted string, loss_spans array<struct<start: long, end: long>>"
    return map_partition_rows(
        _partition_and_sort_events(events, turns_per_part), render_partition, schema
    )


def _partition_and_sort_events(events: DataFrame, turns_per_part: int) -> DataFrame:
    """Repartition events by conversation and part, and sort each turn's events by sequence number.

    The only state a part needs from earlier parts is their latest regeneration, which is prepended as a sentinel row.
    """
    turn = col("turn").cast("long")
    log = events.filter(col("kind").isin(*_EVENT_KINDS)).select(
        col("conv_id").cast("long"),
        coalesce(
            call_function("div", turn, lit(turns_per_part)), lit(_INT64_MAX)
        ).alias("part"),
        turn,
        coalesce(col("seq").cast("long"), lit(_INT64_MIN)).alias("seq"),
        "kind",
        string_or_empty("role").alias("role"),
        string_or_empty("text").alias("text"),
    )
    parts = log.groupBy("conv_id", "part").agg(
        F.max(when(col("kind") == "regenerate", col("seq"))).alias("seq")
    )
    preceding_window = (
        Window.partitionBy("conv_id")
        .orderBy("part")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    sentinel_df = parts.withColumn("seq", F.max("seq").over(preceding_window)).dropna(
        subset=["seq"]
    )

    kind_order = array_position(lit(list(_EVENT_KINDS)), col("kind"))
    sort_keys = [
        col("kind").isNotNull(),
        col("turn").asc_nulls_last(),
        "seq",
        kind_order,
        "role",
        "text",
    ]
    combined_df = log.unionByName(sentinel_df, allowMissingColumns=True)
    return combined_df.repartition("conv_id", "part").sortWithinPartitions(
        "conv_id", "part", *sort_keys
    )


def _fold_events(rows: Iterator[tuple]) -> Iterator[tuple]:
    """Reduce sorted events to final messages, buffering only one message at a time."""
    distinct_events = (event for event, _ in groupby(rows))
    for (conv_id, part), events in groupby(distinct_events, itemgetter(0, 1)):
        last_regenerate_seq = _INT64_MIN
        for (turn, _), turn_events in groupby(
            events, lambda event: (event[2], event[4] is None)
        ):
            cutoff_seq = last_regenerate_seq
            message_header = None
            chunks = []
            for *_, seq, kind, role, text in turn_events:
                if kind in (None, "regenerate"):
                    last_regenerate_seq = max(last_regenerate_seq, seq)
                if kind is None or seq < cutoff_seq:
                    continue
                if message_header and kind == "message":
                    yield conv_id, part, turn, *message_header, "".join(chunks)
                if not message_header or kind == "message":
                    message_header = seq, role
                if kind != "delta":
                    chunks.clear()
                chunks.append(text)
            if message_header:
                yield conv_id, part, turn, *message_header, "".join(chunks)
