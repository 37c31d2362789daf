"""Declared schemas of the input tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import (
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from netlapse.errors import SchemaError

_TEXT = StringType()
_LONG = LongType()
_DOUBLE = DoubleType()
_TIME = TimestampType()


def _schema(*fields: StructField, **columns: DataType) -> StructType:
    return StructType(
        [*fields, *(StructField(name, dtype) for name, dtype in columns.items())]
    )


REQUIRED_TELEMETRY = _schema(
    datetime=_TIME,
    country=_TEXT,
    geo_subdivision1=_TEXT,
    geo_subdivision2=_TEXT,
    city=_TEXT,
    proportion_timeout=_DOUBLE,
    proportion_unreachable=_DOUBLE,
)
LOADED_TELEMETRY = _schema(*REQUIRED_TELEMETRY, loaded_at=_TIME)
TELEMETRY = _schema(
    *REQUIRED_TELEMETRY,
    proportion_aborted=_DOUBLE,
    avg_dns_ms=_DOUBLE,
    avg_tls_ms=_DOUBLE,
    loaded_at=_TIME,
)
REGION_MAP = _schema(
    map_order=_LONG,
    country=_TEXT,
    geo_subdivision1=_TEXT,
    geo_subdivision2=_TEXT,
    raw_id=_TEXT,
)
PARSED_REGION_MAP = _schema(*REGION_MAP[:-1], region_id=_LONG)
REGION_MAP_CSV = _schema(line_no=_LONG, line_text=_TEXT)
CONTINENTS = _schema(country=_TEXT, continent=_TEXT)
ENTITY_RESPONSES = _schema(
    response_id=_LONG, fetched_at=_TIME, http_status=IntegerType(), body=_TEXT
)
RUN_REQUESTS = _schema(
    run_id=_LONG,
    launched_at=_TIME,
    starttime=_LONG,
    endtime=_LONG,
    country_code=_TEXT,
    debug=_TEXT,
    savedata=_TEXT,
    topicprefix=_TEXT,
    channel=_TEXT,
)
TOPIC_MESSAGES = _schema(message_id=_LONG, sent_at=_TIME, topic=_TEXT, payload=_TEXT)
OUTAGE_REPORTS = _schema(
    report_id=_LONG,
    country=_TEXT,
    geo_subdivision1=_TEXT,
    started_at=_TIME,
    ended_at=_TIME,
)
POINTS = _schema(ts=_LONG, key=_TEXT, value=_LONG)


def require_columns(df: DataFrame, required: StructType, table_name: str) -> DataFrame:
    """Return `df`, or raise `SchemaError` listing every mismatch. Extra columns are allowed."""
    actual_types = {field.name: field.dataType.simpleString() for field in df.schema}
    errors = [
        f"{field.name} should be {expected} but is {actual_types.get(field.name, 'missing')}"
        for field in required
        if actual_types.get(field.name) != (expected := field.dataType.simpleString())
    ]
    if errors:
        raise SchemaError(f"{table_name}: {'; '.join(errors)}")
    return df


def empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as an empty relation."""
    null_columns = [
        lit(None).cast(field.dataType).alias(field.name) for field in schema
    ]
    return spark.range(0).select(null_columns).limit(0)
