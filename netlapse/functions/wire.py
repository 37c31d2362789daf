"""Series keys and the `KEY VALUE TS` wire format for published points."""

from pyspark.sql import Column
from pyspark.sql.functions import concat_ws, lit, regexp_replace, substring_index

# An 18-digit number always fits in 64 bits, and so does the difference of two such numbers.
_MESSAGE_PATTERN = r"\A\S+ -?[0-9]{1,18} -?[0-9]{1,18}\z"


def topic_name(prefix: str, channel: str) -> str:
    """Return the topic name for a channel."""
    return f"{prefix}.{channel}"


def series_key(
    prefix: str,
    continent: Column | str = "continent",
    level: Column | str = "level",
    location: Column | str = "location",
    metric: Column | str = "metric",
) -> Column:
    """Build the dot-separated key of a series."""
    return concat_ws(".", lit(prefix), continent, level, location, metric)


def strip_metric_suffix(key: Column | str) -> Column:
    """Return the series key prefix shared by all metrics of a location."""
    return regexp_replace(key, r"\.[^.]*\z", "")


def format_message() -> Column:
    """Serialize a point as one line of text."""
    return concat_ws(" ", "key", "value", "ts")


def is_valid_message(text: Column) -> Column:
    """Return whether the text is exactly one well-formed point; never null."""
    return text.isNotNull() & text.rlike(_MESSAGE_PATTERN)


def parse_message_fields(text: Column) -> dict[str, Column]:
    """Extract `ts`, `key` and `value` from a valid message."""
    value_and_ts = substring_index(text, " ", -2)
    return {
        "ts": substring_index(value_and_ts, " ", -1).try_cast("long"),
        "key": substring_index(text, " ", 1),
        "value": substring_index(value_and_ts, " ", 1).try_cast("long"),
    }
