"""Column groups and the conventions that consumers of the series rely on."""

SUBDIVISION_COLUMNS = ("country", "geo_subdivision1", "geo_subdivision2")
PLACE_COLUMNS = (*SUBDIVISION_COLUMNS, "city")
# The same columns in the order that sorts fastest: Spark's sort prefix covers only the first key.
PLACE_COLUMNS_CITY_FIRST = PLACE_COLUMNS[::-1]
# The finest grain of an outage report: one row per timestamp and first-level subdivision.
CELL_COLUMNS = ("datetime", "country", "geo_subdivision1")
LOCATION_COLUMNS = ("level", "location")
POINT_COLUMNS = ("ts", "key", "value")

RATE_COLUMNS = ("proportion_timeout", "proportion_unreachable")
MEASURE_COLUMNS = (*RATE_COLUMNS, "proportion_aborted", "avg_dns_ms", "avg_tls_ms")

# Series keys have the form PREFIX.CONTINENT.LEVEL.LOCATION.METRIC. Levels and metrics are listed
# in publishing order, and rates are published as fixed-point integers with ten decimal places.
KEY_PREFIX = "net_tlm"
UNKNOWN_CONTINENT = "??"
LEVELS = ("country", "region")
METRICS = (*RATE_COLUMNS, "city_count")
RATE_SCALE = 1e10

# Placeholder that the source reports when it withholds a city name.
WITHHELD_CITY = "unknown"

# Every run fetches at least this many days, so that late-arriving telemetry gets published.
LOOKBACK_DAYS = 2

# A place or region is failing when its mean timeout rate is at or above this threshold.
FAILURE_RATE_THRESHOLD = 0.25

# Partition column for tables partitioned by day.
DAY_PARTITION = "utc_day"
