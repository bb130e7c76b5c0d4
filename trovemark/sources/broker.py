"""Source and sink for Kafka-compatible brokers. Requires the ``spark-sql-kafka`` connector."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trovemark.functions.times import EPOCH, time_literal
from trovemark.sources.events import EVENT_TYPES

_LOGIN_MODULE = "org.apache.kafka.common.security.scram.ScramLoginModule"


def _quote(text: str) -> str:
    return '"' + text.replace("\\", "\\\\").replace('"', '\\"') + '"'


def from_broker_rows(kafka_df: DataFrame) -> DataFrame:
    """Convert Kafka source rows to topic records. Keys and values with invalid UTF-8 become null."""
    since_epoch = F.unix_micros("timestamp") * F.expr("INTERVAL '0.000001' SECOND")
    return kafka_df.select(
        "topic",
        F.col("partition").alias("partition_no"),
        F.col("offset").alias("offset_no"),
        F.try_validate_utf8(F.col("key").cast("string")).alias("msg_key"),
        F.try_validate_utf8(F.col("value").cast("string")).alias("payload"),
        (time_literal(EPOCH) + since_epoch).alias("appended_at"),
    )


def to_broker_rows(records: DataFrame) -> DataFrame:
    """Convert topic records to the Kafka sink schema."""
    return records.select(
        "topic", F.col("msg_key").alias("key"), F.col("payload").alias("value")
    )


@dataclass(frozen=True)
class Broker:
    """A broker connection using TLS and SCRAM authentication.

    A topic partition with more than ``records_per_task`` records in a batch is split across tasks.
    """

    servers: str
    user: str
    password: str = field(repr=False)
    records_per_batch: int = 50_000_000
    records_per_task: int = 250_000

    @classmethod
    def from_session(cls, spark: SparkSession) -> Broker:
        """Read the ``spark.trovemark.broker.*`` settings. Spark redacts the password in logs."""
        names = ("servers", "user", "password")
        return cls(
            *(spark.conf.get(f"spark.trovemark.broker.{name}") for name in names)
        )

    def connection_options(self) -> dict[str, str]:
        credentials = f"username={_quote(self.user)} password={_quote(self.password)}"
        return {
            "kafka.bootstrap.servers": self.servers,
            "kafka.security.protocol": "SASL_SSL",
            "kafka.sasl.mechanism": "SCRAM-SHA-256",
            "kafka.sasl.jaas.config": f"{_LOGIN_MODULE} required {credentials};",
        }

    def subscription_options(self) -> dict[str, str]:
        return {
            **self.connection_options(),
            "subscribe": ",".join(event_type.topic for event_type in EVENT_TYPES),
            "startingOffsets": "latest",
            "maxOffsetsPerTrigger": str(self.records_per_batch),
            "maxRecordsPerPartition": str(self.records_per_task),
        }

    def subscribe(self, spark: SparkSession) -> DataFrame:
        """Stream records from the three event topics. A new query starts at the latest offsets."""
        reader = spark.readStream.format("kafka").options(**self.subscription_options())
        return from_broker_rows(reader.load())

    def send(self, records: DataFrame) -> None:
        """Publish records to their topics with at-least-once delivery."""
        to_broker_rows(records).write.format("kafka").options(
            **self.connection_options()
        ).save()
