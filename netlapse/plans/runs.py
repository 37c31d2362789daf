"""A single run of the series job, which publishes, stores, previews or exports a time window."""

import time
from collections.abc import Callable, Collection
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_set, lit

from netlapse.conventions import (
    KEY_PREFIX,
    LOCATION_COLUMNS,
    LOOKBACK_DAYS,
    POINT_COLUMNS,
    UNKNOWN_CONTINENT,
)
from netlapse.errors import UnknownCountryError
from netlapse.findings import Finding
from netlapse.functions.times import MIN_EPOCH_SECONDS, MAX_EPOCH_SECONDS, from_epoch
from netlapse.functions.wire import topic_name, strip_metric_suffix
from netlapse.operators import locations, selection
from netlapse.operators.grid import build_metric_grid
from netlapse.operators.metrics import location_metrics
from netlapse.operators.series import batch_by_timestamp, series_records, to_points
from netlapse.sources.brokers import Broker
from netlapse.sources.scratch import materialize
from netlapse.sources.stored import StoredTable
from netlapse.sources.tables import Tables
from netlapse.sources.telemetry import export_raw, read_export


@dataclass(frozen=True)
class Run:
    """Parameters of a run. Times are epoch seconds, and both bounds are inclusive.

    Attributes:
        start: the first timestamp to publish. At least the full lookback is always fetched.
        end: the last timestamp to fetch and publish; defaults to now.
        country: a single country to process instead of all countries in the catalogue.
    """

    start: int | None = None
    end: int = field(default_factory=lambda: int(time.time()))
    country: str | None = None
    lookback_days: int = LOOKBACK_DAYS
    key_prefix: str = KEY_PREFIX

    @classmethod
    def all_time(cls, country: str | None = None) -> "Run":
        return cls(MIN_EPOCH_SECONDS, MAX_EPOCH_SECONDS, country)

    @classmethod
    def spanning(cls, telemetry: DataFrame) -> "Run":
        """Create a run covering the full time range of the telemetry."""
        return cls(*(selection.get_time_range(telemetry) or ()))

    @property
    def fetch_start(self) -> int:
        return selection.lookback_start(self.start, self.end, self.lookback_days)


def select_telemetry(tables: Tables, run: Run) -> DataFrame:
    """Filter telemetry to the fetch window and to the run's country or all catalogued countries.

    Raises `UnknownCountryError` or `NoCatalogueError` before any telemetry is read.
    """
    telemetry = selection.filter_lookback(
        tables.telemetry, run.start, run.end, run.lookback_days
    )
    if not run.country:
        return selection.filter_allowed_countries(telemetry, tables.catalogue)
    if selection.filter_country(tables.region_map, run.country).isEmpty():
        Finding.UNKNOWN_COUNTRY.report(run.country)
        raise UnknownCountryError(
            f"no line of the region map has country {run.country!r}"
        )
    return selection.filter_country(telemetry, run.country)


def outage_series(tables: Tables, run: Run, staged: bool = True) -> DataFrame:
    """Compute a run's points, including their sort columns, and log any `Finding`.

    Rows before the start contribute only their countries, which are zero-filled if they stop
    reporting. The metrics are much smaller than the telemetry, so they are materialized in the
    shared directory for downstream steps. With `staged=False` nothing is written, at the cost of
    rescanning the time and country columns.
    """
    telemetry = select_telemetry(tables, run)
    in_publish_window = lit(True)
    if run.start is not None and run.start > run.fetch_start:
        in_publish_window = col("datetime") >= from_epoch(run.start)
    window_rows = telemetry.where(in_publish_window)
    metrics = location_metrics(window_rows, tables.region_map)
    if staged:
        metrics = materialize(metrics)
        window_rows = locations.select_country_rows(metrics)
    observed_countries = window_rows.select("country").union(
        telemetry.where(~in_publish_window).select("country")
    )
    (country_codes,) = observed_countries.agg(collect_set("country")).first()
    if not country_codes:
        Finding.EMPTY_WINDOW.report(
            f"no telemetry from {run.fetch_start} through {run.end}"
        )
    grid = build_metric_grid(
        metrics, published_locations(tables, country_codes, run.country), window_rows
    )
    return to_points(grid, run.key_prefix)


def published_locations(
    tables: Tables, reporting: Collection[str], country: str | None = None
) -> DataFrame:
    """Return mapped locations and `reporting` countries with continents, logging any missing one.

    The result size is bounded by the region map and the catalogue, so it is collected to the
    driver to avoid recomputation.
    """
    country_codes = tables.spark.createDataFrame(
        pa.table({"country": pa.array(reporting, pa.string())})
    )
    all_locations = locations.location_universe(
        country_codes, tables.region_map, country
    )
    locations_arrow = locations.with_continent(
        all_locations, tables.continents
    ).toArrow()
    for row in locations_arrow.to_pylist():
        if row["continent"] == UNKNOWN_CONTINENT:
            Finding(f"{row['level']}_no_continent").report(row["location"])
    return tables.spark.createDataFrame(locations_arrow)


def publish(
    tables: Tables,
    run: Run,
    broker: Broker,
    topic_prefix: str,
    channel: str,
    encode: Callable[[DataFrame], DataFrame] = series_records,
) -> None:
    """Publish a run's points to a topic, serialized by `encode`. An empty window sends nothing."""
    broker.send(encode(outage_series(tables, run)), topic_name(topic_prefix, channel))


def dry_run(tables: Tables, run: Run) -> DataFrame:
    """Return the points the run would publish, batched by timestamp. Nothing is written."""
    return batch_by_timestamp(outage_series(tables, run, staged=False))


def export(
    tables: Tables, run: Run, output_dir: str, overwrite: bool = False
) -> DataFrame:
    """Export a run's raw rows as CSV under `output_dir` and read them back.

    Fails if an export with the same scope and window already exists, unless `overwrite` is set.
    """
    telemetry = selection.adjust_city(select_telemetry(tables, run))
    path = export_raw(
        telemetry, output_dir, run.country, run.fetch_start, run.end, overwrite
    )
    return read_export(tables.spark, path, telemetry.schema)


def backfill(tables: Tables, run: Run, series: StoredTable) -> None:
    """Store a run's points, replacing all existing points for the same timestamps.

    A single-country run replaces only the points of its own locations. It excludes cross-border
    regions, since it reads only part of their data.
    """
    points = outage_series(tables, run)
    if not run.country:
        series.upsert(points.select(*POINT_COLUMNS), ["ts"])
        return

    def upsert_by_location(existing: DataFrame, incoming: DataFrame) -> DataFrame:
        incoming_keys = incoming.select(
            "ts", strip_metric_suffix("key").alias("location")
        )
        keyed = existing.withColumn("location", strip_metric_suffix("key"))
        return incoming.union(
            keyed.join(incoming_keys, incoming_keys.columns, "left_anti").select(
                *POINT_COLUMNS
            )
        )

    cross_border = locations.find_regions_fed_by_other_countries(
        tables.region_map, run.country
    )
    series.merge(
        points.join(cross_border, list(LOCATION_COLUMNS), "left_anti").select(
            *POINT_COLUMNS
        ),
        upsert_by_location,
    )
