"""Versioned Parquet tables with atomic commits, so jobs can be safely rerun or interrupted.

Spark's overwrite deletes a partition before moving the new one in, so a failure in between loses
data. Here each write goes to a new directory and is committed by a small manifest that lists the
table's directories. Nothing is modified in place or deleted. The directories are hidden from
Spark's readers, so a direct read fails instead of including superseded rows.
"""

import json
import uuid
from collections.abc import Callable, Collection, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, lpad
from pyspark.sql.types import LongType, StructType

from netlapse.conventions import DAY_PARTITION
from netlapse.errors import InputError
from netlapse.functions.times import to_clamped_timestamp, utc_day, utc_hour
from netlapse.session import configured
from netlapse.sources.paths import SharedPath
from netlapse.sources.schemas import empty_dataframe
from netlapse.sources.scratch import materialize

_WRITE_PREFIX = "write_id=w"
_HOUR_PARTITION = "utc_hour"

# By default a task sorts all its rows by partition before writing, and a full input split then
# spills several times its size. With concurrent writers, it sorts only beyond 32 partitions.
_CONCURRENT_WRITERS_CONF = {"spark.sql.maxConcurrentOutputFileWriters": "32"}


class CommitMarker(NamedTuple):
    """A writer's progress marker, committed with the data to make each step idempotent."""

    writer: str
    step: int = 0


class StoredTable:
    """A single-writer table, optionally partitioned by period (UTC day or hour).

    Days are formatted as `2024-03-09` and hours as `2024-03-09T07`. An instance sees a snapshot
    of the table from when it was opened, plus its own writes.

    Args:
        schema: the schema to report before the first write.
        by_day_of: the non-null timestamp or epoch-second column used to partition a new table.
            Updates then rewrite only the affected partitions.
        hourly: subpartition each day by hour.
        compact: rebalance each write into as few files as its size allows.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str | None = None,
        by_day_of: str | None = None,
        hourly: bool = False,
        compact: bool = False,
    ):
        self.spark, self.path = spark, path.rstrip("/")
        self._data = f"{self.path}/_data"
        self._schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self._by_day_of = by_day_of
        self._hourly = hourly
        self._compact = compact
        self._version = 0
        self._folders = []
        self._steps = {}
        names = SharedPath(spark, f"{self.path}/_versions").children()
        versions = [
            int(name.removesuffix(".json")) for name in names if name.endswith(".json")
        ]
        if versions:
            self._load(max(versions))

    def days(self, since: str = "") -> list[str]:
        """Return the days that have rows in ascending order, optionally starting at `since`."""
        return sorted({day for day in map(_parse_day, self._folders) if day >= since})

    def periods_of(self, df: DataFrame) -> list[str]:
        """Return the partitions that the rows of `df` would be written to."""
        period = concat_ws("T", *self._partitions(df).values())
        return [name for (name,) in df.select(period).distinct().collect()]

    def last_step(self, writer: str) -> int | None:
        """Return the writer's last committed step, if any."""
        return self._steps.get(writer)

    def has(self, mark: CommitMarker | None) -> bool:
        """Return whether the marked step has already been committed."""
        return (
            mark is not None
            and self._steps.get(mark.writer, mark.step - 1) >= mark.step
        )

    def read(
        self, periods: Collection[str] | None = None, with_day: bool = False
    ) -> DataFrame:
        """Read a snapshot of all partitions or the given ones, unaffected by later writes.

        `with_day` includes the day partition column, so time filters can use partition pruning.
        """
        if self._schema is None:
            raise InputError(f"no table at {self.path}")
        paths = [f"{self._data}/{folder}" for folder in self._folders_of(periods)]
        if not paths:
            return empty_dataframe(self.spark, self._schema)
        df = (
            self.spark.read.schema(self._schema)
            .option("basePath", self._data)
            .parquet(*paths)
        )
        return df.select(*self._schema.names, *([DAY_PARTITION] if with_day else []))

    def append(self, df: DataFrame, mark: CommitMarker | None = None) -> None:
        """Append rows to the table."""
        self.replace(df, periods=(), mark=mark)

    def replace(
        self,
        df: DataFrame,
        periods: Collection[str] | None = None,
        mark: CommitMarker | None = None,
    ) -> None:
        """Overwrite the whole table, or only the given partitions, with `df`.

        Schemas are merged: columns missing from the new or the retained rows are filled with null.
        """
        if self.has(mark):
            return
        retained_folders = set(self._folders) - set(self._folders_of(periods))
        if retained_folders:
            df = self.read(periods=()).unionByName(df, allowMissingColumns=True)
        manifest = {
            "schema": df.schema.toNullable().jsonValue(),
            "by_day_of": self._by_day_of,
            "hourly": self._hourly,
            "folders": sorted(retained_folders.union(self._write(df))),
            "steps": {**self._steps, mark.writer: mark.step} if mark else self._steps,
        }
        self._version_file(self._version + 1).create_text(json.dumps(manifest))
        self._load(self._version + 1)

    def merge(
        self,
        df: DataFrame,
        combine: Callable[[DataFrame, DataFrame], DataFrame],
        mark: CommitMarker | None = None,
    ) -> None:
        """Overwrite the partitions affected by `df` with `combine(existing_df, df)`.

        If the table is empty, `df` is written unchanged.
        """
        if self.has(mark):
            return
        periods = None
        if self._folders:
            df = materialize(df)
            if self._by_day_of:
                periods = self.periods_of(df)
            df = combine(self.read(periods), df)
        self.replace(df, periods, mark)

    def upsert(
        self, df: DataFrame, keys: Sequence[str], mark: CommitMarker | None = None
    ) -> None:
        """Insert rows, replacing all existing rows with the same non-null keys."""

        def apply_updates(existing_df: DataFrame, new_df: DataFrame) -> DataFrame:
            retained_df = existing_df.join(
                new_df.select(*keys).distinct(), list(keys), "left_anti"
            )
            return new_df.unionByName(retained_df)

        self.merge(df, apply_updates, mark)

    def unused_folders(self) -> list[str]:
        """List superseded and orphaned directories, safe to delete once no job uses the table."""
        names = SharedPath(self.spark, self._data).children()
        write_dirs = [name for name in names if name.startswith(_WRITE_PREFIX)]
        all_folders = {
            folder for name in write_dirs for folder in self._periods_in(name) or [name]
        }
        return [
            f"{self._data}/{folder}"
            for folder in sorted(all_folders - set(self._folders))
        ]

    def _partitions(self, df: DataFrame) -> dict[str, Column]:
        if not self._by_day_of:
            return {}
        is_epoch = df.schema[self._by_day_of].dataType == LongType()
        timestamp = (
            to_clamped_timestamp(self._by_day_of) if is_epoch else col(self._by_day_of)
        )
        hour_spec = (
            {_HOUR_PARTITION: lpad(utc_hour(timestamp), 2, "0")} if self._hourly else {}
        )
        return {DAY_PARTITION: utc_day(timestamp), **hour_spec}

    def _write(self, df: DataFrame) -> list[str]:
        write_dir = f"{_WRITE_PREFIX}{uuid.uuid4().hex}"
        partitions = self._partitions(df)
        if partitions:
            df = df.withColumns(partitions)
        if self._compact:
            df = df.hint("rebalance", *partitions)
        # Rebalanced tasks are small enough to sort in memory.
        with configured(
            df.sparkSession, {} if self._compact else _CONCURRENT_WRITERS_CONF
        ):
            df.write.parquet(f"{self._data}/{write_dir}", partitionBy=list(partitions))
        return self._periods_in(write_dir)

    def _periods_in(self, write_dir: str) -> list[str]:
        folders = [write_dir]
        for partition in [DAY_PARTITION, _HOUR_PARTITION][
            : bool(self._by_day_of) + self._hourly
        ]:
            folders = [
                f"{folder}/{name}"
                for folder in folders
                for name in SharedPath(self.spark, f"{self._data}/{folder}").children()
                if name.startswith(f"{partition}=")
            ]
        return folders

    def _folders_of(self, periods: Collection[str] | None) -> list[str]:
        if periods is None:
            return self._folders
        targets = set(periods)
        return [
            name
            for name in self._folders
            if targets & {_parse_day(name), _parse_period(name)}
        ]

    def _version_file(self, version: int) -> SharedPath:
        return SharedPath(self.spark, f"{self.path}/_versions/{version:010d}.json")

    def _load(self, version: int) -> None:
        manifest = json.loads(self._version_file(version).read_text())
        self._schema = StructType.fromJson(manifest["schema"])
        self._by_day_of, self._hourly = manifest["by_day_of"], manifest["hourly"]
        self._version, self._folders, self._steps = (
            version,
            manifest["folders"],
            manifest["steps"],
        )


def _parse_period(folder: str) -> str:
    return folder.partition(f"{DAY_PARTITION}=")[2].replace(f"/{_HOUR_PARTITION}=", "T")


def _parse_day(folder: str) -> str:
    return _parse_period(folder).partition("T")[0]
