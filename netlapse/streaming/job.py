"""Base class and utilities shared by all streaming jobs.

No job uses a watermark, because late rows must be processed regardless of delay. State that grows
only with time and the region map is kept in Spark's state store. State that grows with the number
of cities is kept in stored tables, where a trigger reads only the affected day or hour partitions.
"""

import json
from abc import ABC, abstractmethod

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat, expr, lit, raise_error, when
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructField, StructType

from netlapse.errors import InputError
from netlapse.sources import schemas, scratch
from netlapse.sources.paths import SharedPath
from netlapse.sources.stored import CommitMarker, StoredTable

# A backlog is processed in micro-batches of this size, so stopping the job loses little progress.
TRIGGER_BYTES = 2**40

# Partition layout for tables with as many rows as the telemetry.
HOURLY_LAYOUT = {"by_day_of": "datetime", "hourly": True, "compact": True}

# One SQL literal per data type, chosen never to occur in real data.
_MISSING_COLUMN_SENTINELS = {
    "string": "'absent column 6f1d0c52a9e84b37'",
    "double": "-1.6180339887E300D",
    "bigint": "-9161803398874989484L",
    "timestamp": "TIMESTAMP '1618-03-03 09:08:07.498948Z'",
}


def read_file_stream(
    spark: SparkSession,
    path: str,
    schema: StructType,
    required_schema: StructType,
    trigger_bytes: int = TRIGGER_BYTES,
) -> DataFrame:
    """Read a folder of Parquet files, or a single file, as a stream.

    Spark reads a column missing from a file as null, which would look like an outage. Required
    columns default to a sentinel instead, and reading the sentinel fails the stream. Each file is
    therefore validated by the task that reads it.
    """
    sentinels = {
        field.name: _MISSING_COLUMN_SENTINELS[field.dataType.simpleString()]
        for field in required_schema
    }

    def with_default(field: StructField) -> StructField:
        metadata = (
            {"EXISTS_DEFAULT": sentinels[field.name]} if field.name in sentinels else {}
        )
        return StructField(field.name, field.dataType, metadata=metadata)

    def validate_column(name: str) -> Column:
        error_message = concat(
            "_metadata.file_path", lit(f" lacks the required column {name}")
        )
        value = when(col(name) == expr(sentinels[name]), raise_error(error_message))
        return value.otherwise(col(name))

    reader = spark.readStream.schema(StructType([*map(with_default, schema)]))
    reader = reader.option("maxBytesPerTrigger", trigger_bytes)
    # By default, Spark ignores files more than a week older than the latest one.
    reader = reader.option("maxFileAge", "36500d")
    if SharedPath(spark, path).is_file():
        # The file source requires a directory or a glob pattern.
        folder, separator, name = path.rpartition("/")
        path = f"{folder}{separator}{{{name}}}"
    return reader.parquet(path).withColumns(
        {name: validate_column(name) for name in sentinels}
    )


class StreamJob(ABC):
    """A streaming job that stores its checkpoint and tables in one folder.

    Restarting on the same folder resumes the job. Spark replays an unfinished batch, and each table
    skips batches it has already committed, so no row is lost or counted twice. A different
    checkpoint would reset the batch IDs, so the job refuses to use one with existing tables.
    """

    source_schema = schemas.TELEMETRY
    required_schema = schemas.REQUIRED_TELEMETRY
    output_mode = "append"

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")

    @abstractmethod
    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Apply the streaming transformations. Columns and rows dropped here are never read."""

    @abstractmethod
    def apply(self, batch_df: DataFrame, marker: CommitMarker) -> None:
        """Update the tables with one micro-batch of the prepared stream."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's current output."""

    def start(
        self,
        source_path: str,
        interval: str | None = None,
        trigger_bytes: int = TRIGGER_BYTES,
    ) -> StreamingQuery:
        """Poll for new files every `interval`, or if unset, process the available files and stop."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        input_schemas = self.source_schema, self.required_schema
        return (
            self.prepare(
                read_file_stream(self.spark, source_path, *input_schemas, trigger_bytes)
            )
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", f"{self.folder}/checkpoint")
            .foreachBatch(self._on_batch)
            .trigger(**trigger)
            .start()
        )

    def drain(self, source_path: str) -> DataFrame:
        """Process all available files and return the result."""
        self.start(source_path).awaitTermination()
        return self.result()

    def _on_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        self._claim_tables()
        with scratch.step():
            self.apply(batch_df, CommitMarker("stream", batch_id))

    def _claim_tables(self) -> None:
        """Record the checkpoint's query ID as the tables' owner, or verify that it still matches."""
        metadata = SharedPath(
            self.spark, f"{self.folder}/checkpoint/metadata"
        ).read_text()
        query_id = json.loads(metadata)["id"]
        owner_file = SharedPath(self.spark, f"{self.folder}/owner")
        if not owner_file.exists():
            owner_file.create(query_id.encode())
        elif owner_file.read_text() != query_id:
            raise InputError(
                f"the tables in {self.folder} were written with another checkpoint; "
                "restore it, or start again in a new folder"
            )

    def _table(
        self, name: str, schema: StructType | str, **layout: str | bool
    ) -> StoredTable:
        return StoredTable(self.spark, f"{self.folder}/{name}", schema, **layout)
