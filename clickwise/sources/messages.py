"""Topic messages: batch and streaming reads, and keyed publishing.

A message has the columns of a Kafka record: ``key, value, topic, partition,
offset, timestamp``.  The broker path uses Spark's Kafka source and sink; any
other format (Parquet, JSON, ...) reads or writes a folder of the same columns,
which is how stored topics are replayed and how the jobs are exercised offline.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BinaryType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from clickwise import settings

MESSAGE_SCHEMA = StructType(
    [
        StructField("key", BinaryType()),
        StructField("value", BinaryType()),
        StructField("topic", StringType()),
        StructField("partition", IntegerType()),
        StructField("offset", LongType()),
        StructField("timestamp", TimestampType()),
    ]
)
MESSAGE_COLUMNS = tuple(f.name for f in MESSAGE_SCHEMA.fields)


def read_messages(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Stored messages as a batch DataFrame."""
    return spark.read.format(fmt).schema(MESSAGE_SCHEMA).load(path).select(*MESSAGE_COLUMNS)


def _kafka_options(options: dict[str, str] | None) -> dict[str, str]:
    opts = {
        "kafka.bootstrap.servers": settings.DEFAULT_BOOTSTRAP_SERVERS,
        "subscribe": settings.DEFAULT_TOPIC,
        "startingOffsets": "earliest",
    }
    opts.update(options or {})
    return opts


def read_message_stream(
    spark: SparkSession,
    fmt: str = "kafka",
    path: str | None = None,
    options: dict[str, str] | None = None,
) -> DataFrame:
    """Subscribe to the event topic from its earliest offset, as a stream.

    ``fmt="kafka"`` reads a broker (``options`` may override servers, topic or
    starting offsets).  Any file format reads new files of a folder with the
    message schema, in file order; ``maxFilesPerTrigger`` in ``options`` cuts the
    input into micro-batches.  Progress lives in the query's checkpoint, so a
    restart neither loses nor repeats messages.
    """
    reader = spark.readStream.format(fmt)
    if fmt == "kafka":
        for k, v in _kafka_options(options).items():
            reader = reader.option(k, v)
        return reader.load().select(*MESSAGE_COLUMNS)
    reader = reader.schema(MESSAGE_SCHEMA)
    for k, v in (options or {}).items():
        reader = reader.option(k, v)
    return reader.load(path).select(*MESSAGE_COLUMNS)


def keyed_messages(events: DataFrame) -> DataFrame:
    """Events as messages keyed by user: key is user_id as decimal UTF-8 text and
    value a JSON object of the eight event fields.

    Numbers are JSON integers, nulls are JSON null, text is unchanged and
    event_time is ISO-8601 UTC with six fraction digits.  Keying by user keeps
    each user's events in one topic partition, which preserves their order.
    """
    body = F.struct(
        F.col("event_id"),
        F.col("user_id"),
        F.col("item_id"),
        F.col("event_type"),
        F.col("event_time"),
        F.col("device"),
        F.col("country"),
        F.col("session_id"),
    )
    value = F.to_json(body, {"ignoreNullFields": "false", "timeZone": "UTC", "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"})
    return events.select(
        F.col("user_id").cast("string").cast("binary").alias("key"),
        value.cast("binary").alias("value"),
    )


def publish_messages(
    messages: DataFrame,
    fmt: str = "kafka",
    path: str | None = None,
    options: dict[str, str] | None = None,
    mode: str = "append",
) -> None:
    """Write a batch of (key, value) messages to a topic or a folder."""
    writer = messages.write.format(fmt).mode(mode)
    if fmt == "kafka":
        opts = {"kafka.bootstrap.servers": settings.DEFAULT_BOOTSTRAP_SERVERS, "topic": settings.DEFAULT_TOPIC}
        opts.update(options or {})
        for k, v in opts.items():
            writer = writer.option(k, v)
        writer.save()
        return
    for k, v in (options or {}).items():
        writer = writer.option(k, v)
    writer.save(path)
