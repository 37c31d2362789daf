"""The catalogue of monitored countries, parsed from stored JSON responses."""

import uuid
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    col,
    concat,
    explode_outer,
    from_json,
    get,
    isnotnull,
    lit,
    size,
    struct,
    transform,
    try_variant_get,
    unix_micros,
    when,
)

from netlapse.errors import NoCatalogueError

# Parse entities as VARIANT so that one with an unexpected schema does not invalidate the rest.
_BODY_SCHEMA = "STRUCT<data: ARRAY<VARIANT>, sentinel: STRING>"
_SENTINEL = uuid.uuid4().hex
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def scan_entities(spark: SparkSession, path: str) -> DataFrame:
    """Read each saved catalogue file as one response, with its modification time as the id."""
    modified_at = col("_metadata.file_modification_time")
    return spark.read.text(path, wholetext=True).select(
        unix_micros(modified_at).alias("response_id"),
        modified_at.alias("fetched_at"),
        lit(200).alias("http_status"),
        col("value").alias("body"),
    )


def entity_codes(body: Column | str) -> Column:
    """Extract the distinct `data[].code` values; null unless `body` is one complete JSON object."""
    # `from_json` ignores trailing content after the first value. Append a sentinel, which parses
    # as the second array element only if the body is exactly one value.
    wrapped = concat(lit("["), body, lit(f', {{"sentinel": "{_SENTINEL}"}}]'))
    documents = from_json(wrapped, f"ARRAY<{_BODY_SCHEMA}>", _STRICT_JSON_OPTIONS)
    entities = when(
        get(documents, 1)["sentinel"] == _SENTINEL, get(documents, 0)["data"]
    )
    codes = transform(
        entities, lambda entity: try_variant_get(entity, "$.code", "string")
    )
    return array_distinct(array_compact(codes))


def with_codes(responses: DataFrame) -> DataFrame:
    """Add `codes`, which is null unless the response succeeded and lists a country."""
    parsed_df = responses.withColumn("codes", entity_codes("body"))
    is_usable = (col("http_status") == 200) & (size("codes") > 0)
    return parsed_df.withColumn("codes", when(is_usable, col("codes")))


def usable_responses(responses: DataFrame) -> DataFrame:
    """Return `(response_id, fetched_at, codes)` for responses that contain a usable catalogue."""
    return (
        with_codes(responses)
        .dropna(subset="codes")
        .select("response_id", "fetched_at", "codes")
    )


class Catalogue(NamedTuple):
    """A usable response's id and codes, and whether a newer response has failed."""

    response_id: int
    codes: list[str]
    is_stale: bool


def current_catalogue(responses: DataFrame) -> Catalogue:
    """Return the catalogue from the latest usable response.

    Raises `NoCatalogueError` without one, since a run would otherwise succeed and publish nothing.
    """
    candidate = when(isnotnull("codes"), struct("response_id", "codes"))
    latest, max_id = (
        with_codes(responses).agg(F.max(candidate), F.max("response_id")).first()
    )
    if latest is None:
        raise NoCatalogueError("no stored catalogue response is usable")
    return Catalogue(
        latest.response_id, sorted(latest.codes), latest.response_id < max_id
    )


def catalogue_entries(responses: DataFrame, current_id: int) -> DataFrame:
    """Explode responses into one row per code. An unusable response gets one null-code row."""
    status = (
        when(col("http_status") != 200, "http_error")
        .when(col("codes").isNull(), "unusable")
        .when(col("response_id") == current_id, "current")
        .otherwise("superseded")
    )
    return with_codes(responses).select(
        "response_id", explode_outer("codes").alias("code"), status.alias("status")
    )
