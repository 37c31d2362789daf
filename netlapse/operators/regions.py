"""Join telemetry to regions.

The join key is the country and both subdivisions. The join is null-safe: null matches null, but
not ''. Every matching mapping counts: a duplicate mapping doubles a row's weight, and a key
mapped to two IDs contributes to both regions.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    explode_outer,
    lit,
    when,
)

from netlapse.conventions import PLACE_COLUMNS, RATE_COLUMNS, SUBDIVISION_COLUMNS
from netlapse.operators.joins import join_dimension
from netlapse.operators.selection import adjust_city, drop_null_keys, filter_usable_rows


def filter_valid_mappings(region_map: DataFrame) -> DataFrame:
    """Keep mappings with a non-null region ID."""
    return drop_null_keys(region_map, ["region_id"])


def deduplicate_mappings(region_map: DataFrame) -> DataFrame:
    """Deduplicate valid mappings, recording each one's occurrence count as `weight`.

    Raw rows are joined to this result to avoid fan-out from duplicate mappings.
    """
    grouped_mappings = filter_valid_mappings(region_map).groupBy(
        *SUBDIVISION_COLUMNS, "region_id"
    )
    return grouped_mappings.agg(count("*").alias("weight"))


def join_on_subdivision(
    df: DataFrame, lookup: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join to a lookup table derived from the region map, avoiding skew from large subdivisions."""
    salt_columns = [name for name in ("datetime", "city") if name in df.columns]
    return join_dimension(df, lookup, SUBDIVISION_COLUMNS, salt_columns, how)


def join_regions(df: DataFrame, region_map: DataFrame, how: str = "inner") -> DataFrame:
    """Add `region_id`, emitting one row per matching mapping. A left join keeps unmatched rows."""
    mappings = filter_valid_mappings(region_map).select(
        *SUBDIVISION_COLUMNS, "region_id"
    )
    return join_on_subdivision(df, mappings, how)


def expand_to_locations(
    df: DataFrame, region_map: DataFrame, repeats: bool = True
) -> DataFrame:
    """Explode each row into one `country` row plus one `region_id` row per matching mapping.

    Both levels are produced in one pass, and the join never drops or duplicates country rows.
    With `repeats=False`, duplicate mappings count once, which is sufficient for distinct counts.
    """
    country_placeholder = array(lit(None).cast("long"))
    region_ids = (collect_list if repeats else collect_set)("region_id")
    lookup = (
        filter_valid_mappings(region_map)
        .groupBy(*SUBDIVISION_COLUMNS)
        .agg(concat(country_placeholder, region_ids).alias("regions"))
    )
    return (
        join_on_subdivision(df, lookup, "left")
        .withColumn("region_id", explode_outer("regions"))
        .withColumn("country", when(col("region_id").isNull(), col("country")))
        .drop("regions")
    )


def with_location_keys(df: DataFrame) -> DataFrame:
    """Replace `country` and `region_id` with `level` and `location`, which are slower to group by."""
    region = col("region_id").cast("string")
    level = when(region.isNull(), "country").otherwise("region")
    keyed = df.withColumns({"level": level, "location": coalesce(region, "country")})
    return keyed.drop("country", "region_id")


def assign_regions(telemetry: DataFrame, region_map: DataFrame) -> DataFrame:
    """Add `adjusted_city` to raw rows and join all matching mappings, including those with null IDs."""
    mappings = region_map.select(*SUBDIVISION_COLUMNS, "map_order", "region_id")
    return join_on_subdivision(
        adjust_city(filter_usable_rows(telemetry)), mappings
    ).select(
        "datetime",
        *PLACE_COLUMNS,
        "adjusted_city",
        *RATE_COLUMNS,
        "map_order",
        "region_id"
    )
