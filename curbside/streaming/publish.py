"""Publishing typed events to their topics, from which ingest and dispatch read them.

Events go out as they come in, one message each.  ``to_files`` keeps a topic as a
folder of message files and is exactly-once: a restart from the checkpoint
neither loses nor repeats a message.  ``to_kafka`` may repeat messages after a
failure, which readers tolerate as redeliveries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

REQUEST_TOPIC, STATUS_TOPIC = "RIDER", "DRIVER"


def topic_messages(encoded: DataFrame, topic: str) -> DataFrame:
    """Encoded events (``sources.sinks``) in the envelope that ingest reads."""
    return encoded.select(F.col("msg_key").cast("binary").alias("key"), F.col("msg_value").cast("binary").alias("value"),
                          F.lit(topic).alias("topic"), F.col("src_partition").alias("kafka_partition"),
                          F.col("src_offset").alias("kafka_offset"), F.current_timestamp().alias("kafka_ts"))


def to_files(messages: DataFrame, topic_dir: str, checkpoint_dir: str, trigger: dict | None = None) -> StreamingQuery:
    """Write a stream of messages to a folder; by default those that have arrived, then stop."""
    return (messages.writeStream.format("parquet").option("path", topic_dir).option("checkpointLocation", checkpoint_dir)
            .trigger(**(trigger or {"availableNow": True})).start())


def to_kafka(messages: DataFrame, servers: str, checkpoint_dir: str, trigger: dict | None = None) -> StreamingQuery:
    """Write a stream of messages to their topics; needs the Kafka connector on the classpath."""
    return (messages.select("key", "value", "topic").writeStream.format("kafka").option("kafka.bootstrap.servers", servers)
            .option("checkpointLocation", checkpoint_dir).trigger(**(trigger or {"availableNow": True})).start())
