"""Message-broker and schema-registry readers. They need connector packages that a cluster
adds to the classpath (``spark-sql-kafka``, ``spark-avro``); without them the call fails with
Spark's own error about the missing data source."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession


def kafka_stream(spark: SparkSession, servers: str, topics: Sequence[str],
                 starting: str = "earliest", options: dict | None = None) -> DataFrame:
    """One or more topics from the earliest or latest offset, with Kafka's columns
    (key, value, topic, partition, offset, timestamp)."""
    r = (spark.readStream.format("kafka").option("kafka.bootstrap.servers", servers)
         .option("subscribe", ",".join(topics)).option("startingOffsets", starting))
    for k, v in (options or {}).items():
        r = r.option(k, v)
    return r.load()


def avro_values(value: Column, schema_json: str) -> Column:
    """Avro-encoded values decoded with a writer schema (as published by a schema registry)."""
    from pyspark.sql.avro.functions import from_avro
    return from_avro(value, schema_json, {"mode": "PERMISSIVE"})
