"""Message decoding: topic messages to events, rejects and interaction rows.

A message is ``key, value, topic, partition, offset, timestamp``.  Decoding is
permissive: every message yields one row, bad payloads give null fields.  The
accept rule gives each bad message exactly one reason, checked in order:

    payload     value null, empty, not UTF-8, not JSON, or not a JSON object
    user        user_id missing, null, not a JSON integer, or outside int32
    event_type  event_type missing or null
    time        time text missing, null, malformed, or not a real time

Everything here is a projection or a filter over the message stream, so the same
functions serve batch and streaming input, and a batch plan is a single stage.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickwise.functions import events as ev

REJECT_REASONS = ("payload", "user", "event_type", "time")

_PAYLOAD = "_payload"
_IS_OBJECT = "_is_object"


def _with_payload(messages: DataFrame) -> DataFrame:
    # The parsed variant is materialised once and every field reads from it.
    v = ev.payload_variant(F.col("value"))
    return messages.withColumn(_PAYLOAD, v).withColumn(_IS_OBJECT, ev.is_json_object(F.col(_PAYLOAD)))


def _field(name: str, kind: str) -> Column:
    v = F.col(_PAYLOAD)
    if name == "event_time":
        expr = ev.event_time_text(v)
    elif kind == "int":
        expr = ev.json_int_field(v, name)
    else:
        expr = ev.json_string_field(v, name)
    return F.when(F.col(_IS_OBJECT), expr)


def decoded_messages(messages: DataFrame) -> DataFrame:
    """Every message with its eight decoded fields, the time text, the parsed
    time and the reject reason (null when the event is accepted).

    Output columns: key, value, topic, partition, offset, timestamp,
    event_id, user_id, item_id, event_type, time_text, event_time (timestamp),
    device, country, session_id, reason.
    """
    base = _with_payload(messages)
    fields = [_field(name, kind).alias(name if name != "event_time" else "time_text") for name, kind in ev.EVENT_FIELDS]
    passthrough = [c for c in ("key", "value", "topic", "partition", "offset", "timestamp") if c in messages.columns]
    # The fields come out of a one-row generator.  A filter on them (accepted
    # or rejected) then stays above it; pushed further down, the optimizer
    # would inline the JSON parse into every condition and parse each payload
    # once per condition instead of once.
    decoded = base.select(*passthrough, F.inline(F.array(F.struct(F.col(_IS_OBJECT), *fields))))
    decoded = decoded.withColumn("event_time", ev.parse_event_time(F.col("time_text")))
    reason = (
        F.when(~F.col(_IS_OBJECT), F.lit("payload"))
        .when(F.col("user_id").isNull(), F.lit("user"))
        .when(F.col("event_type").isNull(), F.lit("event_type"))
        .when(F.col("event_time").isNull(), F.lit("time"))
    )
    return decoded.withColumn("reason", reason).drop(_IS_OBJECT)


def decode_events(messages: DataFrame) -> DataFrame:
    """One row per message: partition, offset and the eight event fields, with
    event_time still as text.  Bad payloads give eight nulls."""
    d = decoded_messages(messages)
    cols = [F.col("time_text").alias("event_time") if n == "event_time" else F.col(n) for n, _ in ev.EVENT_FIELDS]
    return d.select("partition", "offset", *cols)


def event_times(messages: DataFrame) -> DataFrame:
    """One row per message: partition, offset, the time text and its instant."""
    return decoded_messages(messages).select("partition", "offset", "time_text", "event_time")


def accepted_events(messages: DataFrame) -> DataFrame:
    """Accepted events: partition, offset, the event fields and the parsed time."""
    d = decoded_messages(messages).where(F.col("reason").isNull())
    return d.select(
        "partition", "offset", "event_id", "user_id", "item_id", "event_type",
        "event_time", "device", "country", "session_id",
    )


def first_deliveries(messages: DataFrame) -> DataFrame:
    """Accepted events without redeliveries: of those with one event_id, the one
    with the earliest message timestamp, then partition, then offset.

    Events without an id are all kept; each is a group of its own, so they don't
    meet in one task.  Copies are dropped before the shuffle as well.
    """
    event = F.struct("event_id", "user_id", "item_id", "event_type", "event_time", "device", "country", "session_id")
    no_id = F.col("event_id").isNull()
    accepted = decoded_messages(messages).where(F.col("reason").isNull())
    kept = accepted.groupBy("event_id", F.when(no_id, F.col("partition")).alias("_partition"), F.when(no_id, F.col("offset")).alias("_offset")).agg(
        F.min_by(F.struct("partition", "offset", event.alias("event")), F.struct("timestamp", "partition", "offset")).alias("first")
    )
    return kept.select("first.partition", "first.offset", "first.event.*")


def rejected_messages(messages: DataFrame) -> DataFrame:
    """Rejected messages with key and value copied and their first failing reason."""
    d = decoded_messages(messages).where(F.col("reason").isNotNull())
    return d.select("partition", "offset", "key", "value", "reason")


def split_messages(messages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(accepted events, rejects); together they partition the input."""
    return accepted_events(messages), rejected_messages(messages)


def interaction_rows(messages: DataFrame) -> DataFrame:
    """The four interaction columns of every message, accepted or not; nothing
    is removed or de-duplicated."""
    return decoded_messages(messages).select("user_id", "item_id", "event_type", "event_time")


def reject_reason_counts(messages: DataFrame) -> DataFrame:
    """Per reason that occurs: rejected messages and distinct partitions.

    A plain two-level aggregate: the partial aggregate runs before the shuffle,
    so each task ships at most four reasons times its partitions.
    """
    rejects = rejected_messages(messages)
    return rejects.groupBy("reason").agg(
        F.count(F.lit(1)).alias("rejected_messages"),
        F.count_distinct("partition").alias("partitions"),
    )
