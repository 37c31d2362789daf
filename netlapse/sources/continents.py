"""A default continent lookup table for deployments that do not provide their own."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import explode, lit, map_from_arrays

# The areas of the United Nations M49 geoscheme that make up each continent.
M49_AREAS = {
    "AF": ("002",),
    "AS": ("142",),
    "EU": ("150",),
    "NA": ("013", "021", "029"),
    "OC": ("009",),
    "SA": ("005",),
}

# Countries whose continent in existing series keys differs from M49.
CONTINENT_OVERRIDES = {"AQ": "AN", "CW": "SA", "CY": "EU", "GE": "EU", "TR": "EU"}

# Territories and reserved codes that have no continent in existing series keys.
UNASSIGNED_COUNTRIES = (
    "AC AS BL BQ BV CC CP CQ CX DG EA FK GS HM IC IO MF SJ SX TA TF UM WF".split()
)


def continent_table(spark: SparkSession) -> DataFrame:
    """Build a `(country, continent)` lookup for ISO codes from Spark's bundled ICU region data."""
    regions = spark._jvm.com.ibm.icu.util.Region
    continents = {
        country.toString(): continent
        for continent, areas in M49_AREAS.items()
        for area in areas
        for country in regions.getInstance(area).getContainedRegions(
            regions.RegionType.TERRITORY
        )
    } | CONTINENT_OVERRIDES
    countries = sorted(continents.keys() - UNASSIGNED_COUNTRIES)
    lookup = map_from_arrays(
        lit(countries), lit([continents[code] for code in countries])
    )
    return spark.range(1).select(explode(lookup).alias("country", "continent"))
