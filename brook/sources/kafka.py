"""Topic source and sink on a Kafka-compatible broker.

These need the spark-sql-kafka connector on the classpath and a reachable
broker.  Offsets and the sink's progress live in the query checkpoint, so a
restarted query resumes where it stopped; the sink is at-least-once, and
downstream jobs drop redeliveries by event id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def topic_source_options(servers: str, topics: str,
                         starting_offsets: str = "earliest",
                         max_offsets_per_trigger: int | None = None
                         ) -> dict[str, str]:
    opts = {
        "kafka.bootstrap.servers": servers,
        "subscribe": topics,
        "startingOffsets": starting_offsets,
        # Offsets that expired before they were read stop the query.
        "failOnDataLoss": "true",
        "includeHeaders": "true",
    }
    if max_offsets_per_trigger:
        opts["maxOffsetsPerTrigger"] = str(max_offsets_per_trigger)
    return opts


def kafka_source(spark: SparkSession, servers: str, topics: str,
                 starting_offsets: str = "earliest",
                 max_offsets_per_trigger: int | None = None) -> DataFrame:
    """Records of `topics` with the same columns as the app_records table."""
    opts = topic_source_options(servers, topics, starting_offsets,
                                max_offsets_per_trigger)
    return spark.readStream.format("kafka").options(**opts).load()


def kafka_sink(df: DataFrame, servers: str, topic: str, checkpoint: str):
    """Start writing `df` (columns key, value, optional headers) to `topic`."""
    columns = ["key", "value"] + ["headers"] * ("headers" in df.columns)
    return (df.select(*columns).writeStream.format("kafka")
            .option("kafka.bootstrap.servers", servers)
            .option("topic", topic)
            .option("includeHeaders", "true")
            .option("checkpointLocation", checkpoint)
            .start())
