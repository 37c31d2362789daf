"""Expressions over city names."""

import pandas as pd
from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    lit,
    lower,
    pandas_udf,
    trim,
    when,
)

from netlapse.conventions import WITHHELD_CITY


def is_withheld() -> Column:
    """Return whether a telemetry row's city name was withheld; never null."""
    return col("city").eqNullSafe(WITHHELD_CITY)


def city_label() -> Column:
    """Return the label used to count distinct cities in the telemetry.

    Withheld cities are qualified with their subdivisions, as in `unknown (ENG, LND)`. Otherwise
    all of a country's withheld cities would count as one.
    """
    level1 = col("geo_subdivision1")
    level2 = col("geo_subdivision2")
    subdivisions = concat_ws(
        ", ", when(level1 != "", level1), when(level2 != "", level2)
    )
    qualified = concat(lit(f"{WITHHELD_CITY} ("), subdivisions, lit(")"))
    return when(is_withheld() & (subdivisions != ""), qualified).otherwise(col("city"))


def folded_name(name: Column | str) -> Column:
    """Trim and lowercase a name, then normalize it to Unicode NFC.

    Spark has no Unicode normalization function, so that step uses a pandas UDF. Apply this to
    distinct names rather than to every row.
    """

    @pandas_udf("string")
    def normalize_nfc(names: pd.Series) -> pd.Series:
        return names.str.normalize("NFC")

    return normalize_nfc(lower(trim(name)))
