"""Location dimensions: the published countries and regions, and the continents in their keys."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_distinct, lit, max_by

from netlapse.conventions import LOCATION_COLUMNS, UNKNOWN_CONTINENT
from netlapse.operators.joins import broadcast_if_small
from netlapse.operators.regions import filter_valid_mappings
from netlapse.operators.selection import drop_null_keys, filter_country


def distinct_countries(df: DataFrame) -> DataFrame:
    """Return the distinct non-null countries."""
    return drop_null_keys(df.select("country"), ["country"]).distinct()


def country_universe(df: DataFrame, region_map: DataFrame) -> DataFrame:
    """Return the countries in `df` or the region map, including mappings without a region id."""
    return distinct_countries(df.select("country").union(region_map.select("country")))


def region_universe(region_map: DataFrame) -> DataFrame:
    """Return the distinct region ids."""
    return filter_valid_mappings(region_map).select("region_id").distinct()


def region_countries(region_map: DataFrame) -> DataFrame:
    """Return each region's country, using the last mapping by `map_order` if they conflict."""
    last_country = max_by("country", "map_order").alias("country")
    return filter_valid_mappings(region_map).groupBy("region_id").agg(last_country)


def with_continent(df: DataFrame, continents: DataFrame) -> DataFrame:
    """Add the `continent` of each row's country, defaulting to `UNKNOWN_CONTINENT`."""
    lookup = broadcast_if_small(continents.select("country", "continent"))
    return df.join(lookup, "country", "left").fillna({"continent": UNKNOWN_CONTINENT})


def region_dimension(region_map: DataFrame, continents: DataFrame) -> DataFrame:
    """Return each region's country and continent, with its mapping and country counts."""
    mapping_counts = (
        filter_valid_mappings(region_map)
        .groupBy("region_id")
        .agg(
            count("*").alias("line_count"),
            count_distinct("country").alias("country_count"),
        )
    )
    regions = with_continent(region_countries(region_map), continents).join(
        mapping_counts, "region_id"
    )
    return regions.select(
        "region_id", "country", "continent", "line_count", "country_count"
    )


def with_country_location(df: DataFrame) -> DataFrame:
    """Add `level` and `location` to a DataFrame keyed by `country`."""
    return df.withColumns({"level": lit("country"), "location": col("country")})


def select_country_rows(metrics: DataFrame) -> DataFrame:
    """Return the country-level rows, with `location` copied to a `country` column."""
    return metrics.where(col("level") == "country").withColumn(
        "country", col("location")
    )


def with_region_location(df: DataFrame) -> DataFrame:
    """Replace `region_id` with `level` and `location` columns."""
    location_columns = {
        "level": lit("region"),
        "location": col("region_id").cast("string"),
    }
    return df.withColumns(location_columns).drop("region_id")


def union_levels(countries: DataFrame, regions: DataFrame) -> DataFrame:
    """Union rows keyed by `country` and by `region_id` under a common `(level, location)` key."""
    return with_country_location(countries).unionByName(
        with_region_location(regions), allowMissingColumns=True
    )


def find_regions_fed_by_other_countries(
    region_map: DataFrame, country: str
) -> DataFrame:
    """Return `(level, location)` for regions with a mapping from any other country."""
    return with_region_location(
        region_universe(region_map.where(col("country") != country))
    )


def location_universe(
    df: DataFrame, region_map: DataFrame, country: str | None = None
) -> DataFrame:
    """Return `(level, location, country)` for every location that a run over `df` publishes.

    A single-country run uses only that country's mappings. Publishing zeros for all other
    locations would look like a global outage.
    """
    regions = region_countries(region_map)
    if country:
        region_map = filter_country(region_map, country)
        regions = regions.join(region_map.select("region_id"), "region_id", "left_semi")
    return union_levels(country_universe(df, region_map), regions).select(
        *LOCATION_COLUMNS, "country"
    )


def find_locations_without_continent(
    locations: DataFrame, continents: DataFrame
) -> DataFrame:
    """Return the locations whose series keys fall back to `UNKNOWN_CONTINENT`."""
    known_countries = broadcast_if_small(continents.select("country"))
    return locations.join(known_countries, "country", "left_anti").select(
        *LOCATION_COLUMNS, "country"
    )


def filter_unmapped_countries(df: DataFrame, region_map: DataFrame) -> DataFrame:
    """Return the rows whose country is not in the region map."""
    return df.join(
        broadcast_if_small(region_map.select("country")), "country", "left_anti"
    )


def with_in_map_flag(df: DataFrame, region_map: DataFrame) -> DataFrame:
    """Add an `in_map` flag indicating whether the row's country is in the region map."""
    mapped_countries = distinct_countries(region_map).withColumn("in_map", lit(True))
    return df.join(broadcast_if_small(mapped_countries), "country", "left").fillna(
        {"in_map": False}
    )
