"""Streaming jobs that ingest, upsert and deduplicate incoming telemetry."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from netlapse.operators.joins import broadcast_if_small, deduplicate_range_partitioned
from netlapse.operators.selection import filter_usable_rows
from netlapse.plans.loading import ingest, ingest_summary, upsert_load
from netlapse.sources import schemas
from netlapse.sources.scratch import materialize
from netlapse.sources.stored import CommitMarker
from netlapse.streaming.job import HOURLY_LAYOUT, StreamJob

_OBSERVATION = StructType(
    [field for field in schemas.TELEMETRY if field.name != "loaded_at"]
)

# Rows already range-partitioned by time produce few files without another shuffle.
_HOURLY_UNCOMPACTED_LAYOUT = HOURLY_LAYOUT | {"compact": False}


class Ingest(StreamJob):
    """Ingest each file once, partitioned by day, and quarantine rows that no run can select."""

    def __init__(
        self, spark: SparkSession, folder: str, schema: StructType = schemas.TELEMETRY
    ):
        super().__init__(spark, folder)
        self.source_schema = schema
        self.telemetry = self._table("telemetry", schema, by_day_of="datetime")
        self.quarantine = self._table(
            "quarantine", StructType([*schema]).add("outcome", "string")
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stream

    def apply(self, batch: DataFrame, mark: CommitMarker) -> None:
        ingest(batch, self.telemetry, self.quarantine, mark)

    def result(self) -> DataFrame:
        return ingest_summary(self.telemetry.read(), self.quarantine.read())


class MergeRestated(StreamJob):
    """Upsert loads into an hourly partitioned table with one current row per time and place."""

    source_schema = required_schema = schemas.LOADED_TELEMETRY

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        schema = StructType([*self.source_schema]).add("deliveries", "long")
        self.current = self._table("current", schema, **_HOURLY_UNCOMPACTED_LAYOUT)

    def prepare(self, stream: DataFrame) -> DataFrame:
        return filter_usable_rows(stream)

    def apply(self, batch: DataFrame, mark: CommitMarker) -> None:
        upsert_load(self.current, batch, mark)

    def result(self) -> DataFrame:
        return self.current.read()


class DropRedeliveries(StreamJob):
    """Deduplicate observations. Rows that differ only in `loaded_at` count as duplicates.

    The output table also serves as the deduplication state. It is partitioned by hour, and each
    batch is compared with the stored rows that match its timestamps and countries.
    """

    source_schema = _OBSERVATION

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.observations = self._table(
            "observations", _OBSERVATION, **_HOURLY_UNCOMPACTED_LAYOUT
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return filter_usable_rows(stream)

    def apply(self, batch: DataFrame, mark: CommitMarker) -> None:
        seen_df = None
        if self.observations.days():
            batch_keys = materialize(batch.select("datetime", "country").distinct())
            seen_df = self.observations.read(self.observations.periods_of(batch_keys))
            seen_df = seen_df.join(
                broadcast_if_small(batch_keys), batch_keys.columns, "left_semi"
            )
        self.observations.append(
            deduplicate_range_partitioned(batch, "datetime", seen_df), mark
        )

    def result(self) -> DataFrame:
        return self.observations.read()
