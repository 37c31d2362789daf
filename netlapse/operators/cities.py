"""City count diagnostics: label collisions, spelling variants, churn and timeout rankings."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    avg,
    bit_or,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    date_add,
    datediff,
    desc,
    lag,
    lead,
    lit,
    min_by,
    row_number,
    size,
    sort_array,
    struct,
)

from netlapse.conventions import PLACE_COLUMNS, SUBDIVISION_COLUMNS
from netlapse.functions.cities import folded_name, is_withheld
from netlapse.functions.times import utc_day
from netlapse.operators.grid import build_location_timelines
from netlapse.operators.locations import distinct_countries
from netlapse.operators.presence import expand_masks, has_hour, build_hour_masks
from netlapse.operators.selection import (
    adjust_city,
    drop_null_keys,
    filter_finite_timeouts,
    filter_usable_rows,
)
from netlapse.sources.scratch import materialize


def label_effects(telemetry: DataFrame) -> DataFrame:
    """Count distinct names, labels and places per timestamp and country.

    `unknown_places` and `shared_labels` explain why the counts differ. A label is counted at the
    first of its places that reports in an hour, and counted as shared at the second. Named places
    sort first, so the first place also determines whether the label is a city name.
    """
    places = adjust_city(build_hour_masks(filter_usable_rows(telemetry), PLACE_COLUMNS))
    preceding_window = (
        Window.partitionBy("origin", "country", "adjusted_city")
        .orderBy("withheld", *SUBDIVISION_COLUMNS[1:])
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    repeated_hours = col("hours").bitwiseAND(col("seen_once"))
    places = (
        places.withColumn("withheld", is_withheld())
        .withColumn(
            "seen_once", coalesce(bit_or("hours").over(preceding_window), lit(0))
        )
        .withColumn(
            "seen_twice",
            coalesce(bit_or(repeated_hours).over(preceding_window), lit(0)),
        )
    )
    is_first = ~has_hour("seen_once")
    withheld = col("withheld")
    return (
        expand_masks(places)
        .groupBy("datetime", "country")
        .agg(
            (count_if(is_first & ~withheld) + F.max(withheld.cast("long"))).alias(
                "name_count"
            ),
            count_if(is_first).alias("city_count"),
            count("*").alias("place_count"),
            count_if(withheld).alias("unknown_places"),
            count_if(~is_first & ~has_hour("seen_twice")).alias("shared_labels"),
        )
    )


def spelling_variants(telemetry: DataFrame) -> DataFrame:
    """Find cities with multiple spellings in a subdivision. Each spelling counts as a city."""
    spellings = (
        drop_null_keys(filter_usable_rows(telemetry), ["city"])
        .groupBy(*PLACE_COLUMNS)
        .count()
    )
    return (
        spellings.withColumn("folded_city", folded_name("city"))
        .groupBy(*SUBDIVISION_COLUMNS, "folded_city")
        .agg(
            sort_array(collect_list("city")).alias("spellings"),
            min_by("city", struct(-col("count"), "city")).alias("usual_city"),
            F.sum("count").alias("row_count"),
        )
        .where(size("spellings") > 1)
    )


def city_churn(telemetry: DataFrame) -> DataFrame:
    """Count active, retained, new, returning and lost cities per day and country."""
    day = col("day")
    city_window = Window.partitionBy("country", "adjusted_city").orderBy("day")
    days_since_last_seen = datediff(day, lag(day).over(city_window))
    is_active_next_day = datediff(lead(day).over(city_window), day).eqNullSafe(1)
    daily_counts = materialize(
        adjust_city(filter_usable_rows(telemetry))
        .select(utc_day("datetime").alias("day"), "country", "adjusted_city")
        .distinct()
        .withColumns({"absence": days_since_last_seen, "stays": is_active_next_day})
        .groupBy("day", "country")
        .agg(
            count("*").alias("active_cities"),
            count_if(col("absence") == 1).alias("kept_cities"),
            count_if(col("absence").isNull()).alias("new_cities"),
            count_if(col("absence") > 1).alias("returned_cities"),
            count_if(~col("stays")).alias("leaving_cities"),
        )
    )
    lost_counts = daily_counts.select(
        date_add(day, 1).alias("day"),
        "country",
        col("leaving_cities").alias("lost_cities"),
    )
    return (
        build_location_timelines(
            distinct_countries(daily_counts),
            daily_counts.select("day").distinct(),
            ["country"],
        )
        .join(daily_counts.drop("leaving_cities"), ["day", "country"], "left")
        .join(lost_counts, ["day", "country"], "left")
        .fillna(0)
    )


def worst_cities(telemetry: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the `top_n` cities with the highest mean timeout rate per day and country.

    Spark applies the limit within each task before shuffling the rows for the ranking.
    """
    rank_window = Window.partitionBy("day", "country").orderBy(
        desc("mean_timeout"), desc("row_count"), asc_nulls_last("adjusted_city")
    )
    return (
        adjust_city(filter_finite_timeouts(telemetry))
        .groupBy(utc_day("datetime").alias("day"), "country", "adjusted_city")
        .agg(
            avg("proportion_timeout").alias("mean_timeout"),
            count("*").alias("row_count"),
        )
        .withColumn("position", row_number().over(rank_window))
        .where(col("position") <= top_n)
        .select(
            "day", "country", "position", "adjusted_city", "mean_timeout", "row_count"
        )
    )
