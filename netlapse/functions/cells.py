"""Expressions for parsing the lines and fields of manually maintained CSV files."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    regexp_extract,
    regexp_extract_all,
    replace,
    transform,
    when,
)

_INTEGER_PATTERN = r"\A *([+-]?[0-9]+)(?:\.0*)? *\z"

# A field is either quoted, with inner quotes doubled, or does not start with a quote.
_CSV_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|(?!")[^,]*+)'


def whole_number(cell: Column | str) -> Column:
    """Parse a field such as `9`, ` 009` or `9.0` as a 64-bit integer, or null if invalid."""
    return regexp_extract(cell, _INTEGER_PATTERN, 1).try_cast("long")


def csv_cells(line: Column) -> Column:
    """Split a CSV line into fields, with empty ones as null. Return null for an unclosed quote.

    `from_csv` pads, truncates and repairs malformed lines, so it cannot flag them for quarantine.
    """
    fields = regexp_extract_all(concat(line, lit(",")), lit(f"({_CSV_FIELD_PATTERN}),"))
    return when(
        line.rlike(rf"\A{_CSV_FIELD_PATTERN}(?:,{_CSV_FIELD_PATTERN})*+\z"),
        transform(fields, _unquote_csv_field),
    )


def _unquote_csv_field(cell: Column) -> Column:
    unquoted = replace(cell.substr(lit(2), length(cell) - 2), lit('""'), lit('"'))
    return (
        when(cell.isin("", '""'), None)
        .when(cell.startswith('"'), unquoted)
        .otherwise(cell)
    )
