"""Kafka subscriptions with Spark's Kafka source.

Consumer settings written for the classic consumer API are translated: the broker list
becomes ``kafka.bootstrap.servers``; ``auto.offset.reset`` becomes ``startingOffsets``;
deserializers and auto-commit are dropped (the source reads bytes and tracks offsets in its
checkpoint); a consumer group becomes ``kafka.group.id``; threads per topic become
``minPartitions``. The source needs the spark-sql-kafka package on the classpath.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

# Consumer settings the Kafka source manages itself and rejects.
DROPPED_SETTINGS = {
    "key.deserializer",
    "value.deserializer",
    "enable.auto.commit",
    "auto.commit.interval.ms",
    "serializer.class",
}
# Spellings of the broker list across client versions.
BROKER_SETTINGS = ("bootstrap.servers", "metadata.broker.list")


def kafka_options(
    topics: Sequence[str],
    consumer_settings: Mapping[str, str] | None = None,
    group_id: str | None = None,
    starting_offsets: str | None = None,
    threads_per_topic: int | None = None,
    max_offsets_per_trigger: int | None = None,
) -> dict[str, str]:
    """Reader options for ``spark.readStream.format("kafka")`` from consumer-style settings."""
    options: dict[str, str] = {"subscribe": ",".join(topics)}
    settings = dict(consumer_settings or {})
    for name in BROKER_SETTINGS:
        if name in settings:
            options["kafka.bootstrap.servers"] = settings.pop(name)
    reset = settings.pop("auto.offset.reset", None)
    group = settings.pop("group.id", None)
    if group_id:
        group = group_id
    for name, value in settings.items():
        if name in DROPPED_SETTINGS or name.startswith("zookeeper."):
            continue
        options[f"kafka.{name}"] = str(value)
    if group:
        options["kafka.group.id"] = group
    if starting_offsets is not None:
        options["startingOffsets"] = starting_offsets
    elif reset in ("earliest", "smallest"):
        options["startingOffsets"] = "earliest"
    else:
        options["startingOffsets"] = "latest"
    if threads_per_topic:
        options["minPartitions"] = str(int(threads_per_topic) * len(topics))
    if max_offsets_per_trigger:
        options["maxOffsetsPerTrigger"] = str(int(max_offsets_per_trigger))
    return options


class KafkaConnectorMissing(RuntimeError):
    """Raised when Spark's Kafka source is not on the classpath."""


def kafka_stream(spark: SparkSession, options: Mapping[str, str]) -> DataFrame:
    """Stream records ``key, value, topic, partition, offset, timestamp, timestampType``."""
    try:
        return spark.readStream.format("kafka").options(**options).load()
    except Exception as error:
        if "kafka" in str(error).lower() and "data source" in str(error).lower():
            raise KafkaConnectorMissing(
                "Spark's Kafka source is not available; add the package "
                "org.apache.spark:spark-sql-kafka-0-10 matching the Spark version "
                "(spark.jars.packages) to the session"
            ) from error
        raise
