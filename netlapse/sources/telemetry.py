"""Telemetry readers and lossless CSV export."""

import uuid
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructField, StructType, TimestampNTZType, TimestampType

from netlapse.errors import InputError
from netlapse.sources import schemas
from netlapse.sources.paths import SharedPath

_CSV_DIALECT = {
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "timeZone": "UTC",
}

# Multiline CSV files are not splittable, so each must be small enough for a single task.
_ROWS_PER_FILE = 1_000_000


def scan_telemetry(
    spark: SparkSession, source: str, source_format: str = "parquet", **options: str
) -> DataFrame:
    """Read telemetry from any Spark data source and validate its required columns.

    `source` is a path, or the name of a catalog table if `source_format` is `table`. CSV and
    JSON have no embedded schema and are read with the declared one. Parquet timestamps without a
    time zone are interpreted as UTC.
    """
    reader = spark.read.options(**options)
    if source_format == "table":
        df = reader.table(source)
    elif source_format == "csv":
        header_schema = (
            reader.options(**_CSV_DIALECT).csv(source, multiLine=True).schema
        )
        declared_fields = {field.name: field for field in schemas.TELEMETRY}
        schema = StructType(
            [declared_fields.get(field.name, field) for field in header_schema]
        )
        df = read_export(spark, source, schema, **options)
    elif source_format == "json":
        df = reader.option("timeZone", "UTC").json(
            source, schemas.TELEMETRY, mode="FAILFAST"
        )
    elif source_format == "parquet":
        df = reader.parquet(source)
        if TimestampNTZType() in (field.dataType for field in df.schema):
            df = reader.schema(StructType([*map(_to_utc_field, df.schema)])).parquet(
                source
            )
    else:
        df = reader.load(source, source_format)
    return schemas.require_columns(df, schemas.REQUIRED_TELEMETRY, "telemetry")


def _to_utc_field(field: StructField) -> StructField:
    is_ntz = field.dataType == TimestampNTZType()
    return StructField(field.name, TimestampType()) if is_ntz else field


def export_name(country: str | None, start: int, end: int) -> str:
    """Return the export subdirectory name for a country (or all countries) and time window."""
    return f"telemetry_{quote(country or 'all', safe='')}_{start}_{end}"


def export_raw(
    df: DataFrame,
    folder: str,
    country: str | None,
    start: int,
    end: int,
    replace: bool = False,
) -> str:
    """Write `df` as CSV to a subdirectory named by country and time window, and return its path.

    Null is written as an empty field and '' as `""`. Output is staged and renamed on completion,
    so an interrupted export can be retried. Overwriting a completed export raises `InputError`
    unless `replace` is set. Replaced output is moved to `_superseded`, which Spark's readers skip.
    """
    spark = df.sparkSession
    folder = folder.rstrip("/")
    attempt_id = uuid.uuid4().hex
    name = export_name(country, start, end)
    path = f"{folder}/{name}"
    staging_path = f"{folder}/_draft_{attempt_id}"
    target = SharedPath(spark, path)
    if not replace and any(child.startswith("part-") for child in target.children()):
        raise InputError(f"{path} has been exported already")
    try:
        df.write.options(**_CSV_DIALECT, maxRecordsPerFile=_ROWS_PER_FILE).csv(
            staging_path,
            timestampFormat="yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
            ignoreLeadingWhiteSpace=False,
            ignoreTrailingWhiteSpace=False,
        )
        if target.exists():
            target.move_to(
                SharedPath(spark, f"{folder}/_superseded/{name}_{attempt_id}")
            )
        SharedPath(spark, staging_path).move_to(target)
    finally:
        SharedPath(spark, staging_path).remove()
    return path


def read_export(
    spark: SparkSession, path: str | list[str], schema: StructType, **options: str
) -> DataFrame:
    """Read a CSV export, restoring exactly the rows passed to `export_raw`."""
    # Unquoted empty fields are always null. Use a null marker that never occurs in the data,
    # because by default `""` would be read as null too.
    null_marker = uuid.uuid4().hex
    return spark.read.options(**{**_CSV_DIALECT, **options}).csv(
        path, schema, multiLine=True, nullValue=null_marker, mode="FAILFAST"
    )
