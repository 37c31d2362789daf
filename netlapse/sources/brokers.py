"""Message broker sinks for published records.

A record has a binary `key` and `value`, and optional `headers`. Each task sends its records in
order, and a broker preserves ordering per key. Delivery is at least once, so consumers keep the
latest value of each point.
"""

from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Protocol
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession

from netlapse.sources.paths import SharedPath


class Broker(Protocol):
    def send(self, records: DataFrame, topic: str) -> None:
        """Publish records to a topic."""


@dataclass(frozen=True)
class KafkaBroker:
    """A Kafka sink. Requires Spark's `spark-sql-kafka-0-10` package.

    `producer` holds additional producer settings, such as those for authentication.
    """

    servers: str
    producer: Mapping[str, str] = field(default_factory=dict)

    def options(self, topic: str) -> dict[str, str]:
        """Return the sink options. Idempotence keeps producer retries from reordering records."""
        settings = {
            "bootstrap.servers": self.servers,
            "acks": "all",
            "enable.idempotence": "true",
            **self.producer,
        }
        return {
            "topic": topic,
            **{f"kafka.{name}": value for name, value in settings.items()},
        }

    def send(self, records: DataFrame, topic: str) -> None:
        messages = records.select("key", "value", *({"headers"} & set(records.columns)))
        messages.write.save(format="kafka", mode="append", **self.options(topic))


@dataclass(frozen=True)
class FolderBroker:
    """A file-based broker that writes one subdirectory of Parquet records per topic.

    Each send writes the next `send_no` partition, which emulates a broker's log order.
    """

    folder: str

    def send(self, records: DataFrame, topic: str) -> None:
        send_no = len(SharedPath(records.sparkSession, self.path(topic)).children())
        records.write.mode("append").parquet(f"{self.path(topic)}/send_no={send_no}")

    def read(self, spark: SparkSession, topic: str) -> DataFrame:
        """Read all records published to a topic."""
        return spark.read.parquet(self.path(topic))

    def path(self, topic: str) -> str:
        return f"{self.folder.rstrip('/')}/{quote(topic, safe='')}"
