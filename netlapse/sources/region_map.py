"""The manually maintained mapping from subdivisions to regions."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    get,
    lit,
    posexplode,
    regexp_replace,
    size,
    split,
    when,
)

from netlapse.conventions import SUBDIVISION_COLUMNS
from netlapse.errors import SchemaError
from netlapse.functions.cells import csv_cells, whole_number


def coerce_region_id(region_map: DataFrame) -> DataFrame:
    """Add `region_id`: `raw_id` parsed as an integer, or null if it is not one."""
    return region_map.withColumn("region_id", whole_number("raw_id"))


def read_map_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read one map file as `(line_no, line_text)`. It is read unsplit to preserve line order."""
    text = regexp_replace("value", r"\A\x{FEFF}|\r?\n\z", "")
    return (
        spark.read.text(path, wholetext=True)
        .select(posexplode(split(text, r"\r?\n")).alias("index", "line_text"))
        .select((col("index") + 1).cast("long").alias("line_no"), "line_text")
    )


def parse_map_lines(lines: DataFrame, id_column: str = "raw_id") -> DataFrame:
    """Parse the CSV lines after the header into columns, with a status for each line.

    The status is `malformed` (unclosed quote or wrong field count; all parsed columns are null),
    `no_id` or `ok`. Raises `SchemaError` if the header lacks a required column.
    """
    lines = lines.withColumn("cells", csv_cells(col("line_text")))
    header = lines.orderBy("line_no").first()
    names = header.cells if header and header.cells else []
    missing = [name for name in (*SUBDIVISION_COLUMNS, id_column) if name not in names]
    if missing:
        raise SchemaError(f"region map: the header lacks {', '.join(missing)}")

    def get_field(name: str) -> Column:
        return (
            get("cells", names.index(name))
            if name in names
            else lit(None).cast("string")
        )

    region_id = whole_number(get_field(id_column))
    status = (
        when(col("cells").isNull(), "malformed")
        .when(region_id.isNull(), "no_id")
        .otherwise("ok")
    )
    return (
        lines.where(col("line_no") != header.line_no)
        .withColumn("cells", when(size("cells") == len(names), col("cells")))
        .select(
            "line_no",
            status.alias("status"),
            *(get_field(name).alias(name) for name in SUBDIVISION_COLUMNS),
            region_id.alias("region_id"),
            get_field("region_name").alias("region_name"),
            "line_text",
        )
    )


def build_region_map(parsed_lines: DataFrame) -> DataFrame:
    """Build the region map from the well-formed lines, keeping their order as `map_order`."""
    return parsed_lines.where(col("status") != "malformed").select(
        col("line_no").alias("map_order"),
        *SUBDIVISION_COLUMNS,
        "region_id",
        "region_name",
    )


def scan_region_map(
    spark: SparkSession, path: str, id_column: str = "raw_id"
) -> DataFrame:
    """Read a region map from a CSV file. Only blank fields are null: `NA` is a valid code."""
    return build_region_map(parse_map_lines(read_map_lines(spark, path), id_column))
