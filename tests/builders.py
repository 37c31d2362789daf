"""Builders for small synthetic test tables. Times are given as hour offsets from `START`."""

import json
from datetime import datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from netlapse.sources import schemas
from netlapse.sources.region_map import coerce_region_id

START = datetime(2024, 3, 9, tzinfo=timezone.utc)
NAN, INF = float("nan"), float("inf")


def at_hour(hours):
    return None if hours is None else START + timedelta(hours=hours)


def ts(hours):
    return int(at_hour(hours).timestamp())


def row(
    hour, city="Aville", timeout=0.0, unreachable=0.0, *, key=("XA", "01", None), **more
):
    """Build a telemetry row. The load time, `loaded`, defaults to one hour after the event."""
    loaded_hour = more.pop("loaded", (hour or 0) + 1)
    country, subdivision1, subdivision2 = key
    return {
        "datetime": at_hour(hour),
        "country": country,
        "geo_subdivision1": subdivision1,
        "geo_subdivision2": subdivision2,
        "city": city,
        "proportion_timeout": timeout,
        "proportion_unreachable": unreachable,
        "loaded_at": at_hour(loaded_hour),
        **more,
    }


def make_map_rows(*lines):
    """Build region map rows from `(country, subdivision 1, subdivision 2, id)` in file order."""
    return [
        dict(zip(schemas.REGION_MAP.names, (n, *line)))
        for n, line in enumerate(lines, 1)
    ]


def make_csv_lines(*lines):
    return [
        {"line_no": line_no, "line_text": text} for line_no, text in enumerate(lines, 1)
    ]


def continents(**by_country):
    return [
        {"country": code, "continent": continent}
        for code, continent in by_country.items()
    ]


def make_response(*codes, number=1, hour=-1000, status=200, body=None):
    default_body = json.dumps(
        {"error": None, "data": [{"code": code} for code in codes]}
    )
    return {
        "response_id": number,
        "fetched_at": at_hour(hour),
        "http_status": status,
        "body": default_body if body is None else body,
    }


def make_request(number, hour, **overrides):
    defaults = {
        "run_id": number,
        "launched_at": at_hour(hour),
        "topicprefix": "series",
        "channel": "live",
    }
    return defaults | overrides


def message(number, payload, hour=0, topic="series.live"):
    return {
        "message_id": number,
        "sent_at": at_hour(hour),
        "topic": topic,
        "payload": payload,
    }


def report(number, country, area, start, end):
    return dict(
        zip(
            schemas.OUTAGE_REPORTS.names,
            (number, country, area, at_hour(start), at_hour(end)),
        )
    )


def to_arrow_table(rows, name="telemetry"):
    return pa.Table.from_pylist(
        list(rows), to_arrow_schema(getattr(schemas, name.upper()))
    )


def make_dataframe(spark, rows, name="telemetry"):
    return spark.createDataFrame(to_arrow_table(rows, name))


def region_map(spark, *lines):
    return coerce_region_id(make_dataframe(spark, make_map_rows(*lines), "region_map"))


def write_tables(folder, **tables):
    """Write each table to `NAME.parquet` in the folder, and return the folder's path."""
    Path(folder).mkdir(parents=True, exist_ok=True)
    for name, rows in tables.items():
        pq.write_table(to_arrow_table(rows, name), Path(folder) / f"{name}.parquet")
    return str(folder)


def write_delivery(folder, rows, name="telemetry"):
    """Add a Parquet file to a streaming source folder, and return the folder's path."""
    Path(folder).mkdir(parents=True, exist_ok=True)
    file_index = len(list(Path(folder).iterdir()))
    pq.write_table(
        to_arrow_table(rows, name), Path(folder) / f"load-{file_index}.parquet"
    )
    return str(folder)


def values(df, *columns):
    """Collect a DataFrame's rows as tuples with UTC timestamps, sorted with nulls first."""
    rows = (df.select(*columns) if columns else df).toArrow().to_pylist()
    tuples = [tuple(record.values()) for record in rows]
    return sorted(
        tuples, key=lambda cells: [(cell is not None, cell) for cell in cells]
    )


def evaluate_expression(spark, expression, inputs):
    """Evaluate a single-column expression and return a mapping from each input to its result."""
    input_df = spark.createDataFrame(pa.table({"given": list(inputs)}))
    return dict(
        zip(
            inputs,
            input_df.select(expression(input_df["given"])).toArrow()[0].to_pylist(),
        )
    )
