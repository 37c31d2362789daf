"""The input tables of a job."""

import copy
from collections.abc import Callable
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import collect_set
from pyspark.sql.types import StructType

from netlapse.errors import InputError, NoCatalogueError
from netlapse.findings import Finding
from netlapse.operators.selection import filter_allowed_countries
from netlapse.sources import schemas
from netlapse.sources.catalogue import current_catalogue
from netlapse.sources.region_map import (
    coerce_region_id,
    parse_map_lines,
    build_region_map,
)
from netlapse.sources.telemetry import scan_telemetry


class Tables:
    """Input tables, each loaded and validated on first access.

    A table is read from `NAME.parquet` in `folder` unless a keyword argument of the same name
    supplies a DataFrame or a function that returns one.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str | None = None,
        **given: DataFrame | Callable[[], DataFrame],
    ):
        self.spark = spark
        self._folder, self._given = folder, given

    def reopened(self) -> "Tables":
        """Return a new instance that reloads the tables from their current files."""
        return Tables(self.spark, self._folder, **self._given)

    def with_telemetry(self, df: DataFrame) -> "Tables":
        """Return a copy with `df` as its telemetry, reusing any other tables already loaded."""
        tables = copy.copy(self)
        tables.telemetry = df
        return tables

    def path(self, name: str) -> str:
        """Return a table's path in the data directory."""
        if self._folder is None:
            raise InputError(
                f"{name} is needed, but neither it nor a data folder was given"
            )
        return f"{self._folder.rstrip('/')}/{name}.parquet"

    @cached_property
    def telemetry(self) -> DataFrame:
        if "telemetry" in self._given:
            return self._open("telemetry", schemas.REQUIRED_TELEMETRY)
        return scan_telemetry(self.spark, self.path("telemetry"))

    @cached_property
    def region_map(self) -> DataFrame:
        """The current region map, with its ids parsed into `region_id`."""
        df = self._read("region_map")
        if "region_id" in df.columns:
            return schemas.require_columns(df, schemas.PARSED_REGION_MAP, "region_map")
        return coerce_region_id(
            schemas.require_columns(df, schemas.REGION_MAP, "region_map")
        )

    @cached_property
    def region_map_csv(self) -> DataFrame:
        return self._open("region_map_csv", schemas.REGION_MAP_CSV)

    @cached_property
    def next_region_map(self) -> DataFrame:
        """The region map parsed from `region_map_csv`."""
        return build_region_map(parse_map_lines(self.region_map_csv))

    @cached_property
    def continents(self) -> DataFrame:
        return self._open("continents", schemas.CONTINENTS)

    @cached_property
    def entity_responses(self) -> DataFrame:
        return self._open("entity_responses", schemas.ENTITY_RESPONSES)

    @cached_property
    def catalogue(self) -> list[str]:
        """The codes of the currently monitored countries."""
        try:
            current = current_catalogue(self.entity_responses)
        except NoCatalogueError as error:
            Finding.CATALOGUE_FAILED.report(str(error))
            raise
        if current.is_stale:
            Finding.CATALOGUE_FAILED.report(
                f"using the older response {current.response_id}"
            )
        return current.codes

    @cached_property
    def unmapped_countries(self) -> list[str]:
        """The monitored countries that are missing from the region map."""
        mapped = filter_allowed_countries(self.region_map, self.catalogue).agg(
            collect_set("country")
        )
        return sorted(set(self.catalogue) - set(mapped.first()[0]))

    @cached_property
    def run_requests(self) -> DataFrame:
        return self._open("run_requests", schemas.RUN_REQUESTS)

    @cached_property
    def topic_messages(self) -> DataFrame:
        return self._open("topic_messages", schemas.TOPIC_MESSAGES)

    @cached_property
    def outage_reports(self) -> DataFrame:
        return self._open("outage_reports", schemas.OUTAGE_REPORTS)

    def _open(self, name: str, required_schema: StructType) -> DataFrame:
        return schemas.require_columns(self._read(name), required_schema, name)

    def _read(self, name: str) -> DataFrame:
        override = self._given.get(name)
        if override is None:
            return self.spark.read.parquet(self.path(name))
        return override if isinstance(override, DataFrame) else override()
