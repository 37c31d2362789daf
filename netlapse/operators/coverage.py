"""Coverage checks that compare the region map and the catalogue with the telemetry.

Telemetry is aggregated by country or subdivision before it is joined to the map, so these joins
stay small regardless of telemetry volume.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_except,
    bool_or,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    explode,
    lit,
    nullif,
    size,
    sort_array,
    struct,
    when,
)

from netlapse.conventions import LOOKBACK_DAYS, PLACE_COLUMNS, SUBDIVISION_COLUMNS
from netlapse.functions.times import DAY, to_epoch, utc_day
from netlapse.operators.grid import fill_region_metrics
from netlapse.operators.joins import join_intervals, join_null_safe
from netlapse.operators.locations import (
    filter_unmapped_countries,
    region_countries,
    with_continent,
    with_in_map_flag,
)
from netlapse.operators.messages import parse_messages, with_key_parts
from netlapse.operators.regions import join_on_subdivision, filter_valid_mappings
from netlapse.operators.selection import filter_usable_rows
from netlapse.operators.timeline import running
from netlapse.sources.catalogue import usable_responses


def unknown_countries(
    run_requests: DataFrame, region_map: DataFrame, telemetry: DataFrame
) -> DataFrame:
    """Return requested country codes missing from the map, with their telemetry row counts."""
    requested = (
        run_requests.where(col("country_code") != "")
        .groupBy(col("country_code").alias("country"))
        .agg(count("*").alias("request_count"), F.min("run_id").alias("first_run_id"))
    )
    unmapped = _with_telemetry_rows(
        filter_unmapped_countries(requested, region_map), telemetry, "country"
    )
    return unmapped.withColumnRenamed("country", "country_code")


def country_coverage(
    telemetry: DataFrame,
    region_map: DataFrame,
    continents: DataFrame,
    catalogue: list[str],
) -> DataFrame:
    """Classify every country in any input as measured, always zero or not published."""
    catalogue_countries = telemetry.sparkSession.range(1).select(
        explode(lit(catalogue))
    )
    reference_countries = (
        region_map.select("country")
        .union(continents.select("country"))
        .union(catalogue_countries)
    )
    countries = (
        _count_rows(telemetry, "country")
        .union(reference_countries.dropna().withColumn("telemetry_rows", lit(0)))
        .groupBy("country")
        .agg(F.sum("telemetry_rows").alias("telemetry_rows"))
        .withColumn("in_catalogue", col("country").isin(catalogue))
    )
    outcome = (
        when(col("in_catalogue") & (col("telemetry_rows") > 0), "measured")
        .when(col("in_map"), "always_zero")
        .otherwise("not_published")
    )
    return with_continent(with_in_map_flag(countries, region_map), continents).select(
        "country",
        "in_map",
        "in_catalogue",
        "continent",
        "telemetry_rows",
        outcome.alias("outcome"),
    )


def unmatched_subdivisions(telemetry: DataFrame, region_map: DataFrame) -> DataFrame:
    """Return subdivisions that match no region, with the reason and their row and city counts."""
    unmatched = (
        join_on_subdivision(
            filter_usable_rows(telemetry),
            filter_valid_mappings(region_map),
            "left_anti",
        )
        .groupBy(*PLACE_COLUMNS)
        .agg(count("*").alias("row_count"), F.max("datetime").alias("last_seen"))
        .groupBy(*SUBDIVISION_COLUMNS)
        .agg(
            F.sum("row_count").alias("row_count"),
            count("city").alias("city_names"),
            F.max("last_seen").alias("last_seen"),
        )
    )
    map_keys = region_map.select(*SUBDIVISION_COLUMNS).distinct()
    joined_raw = join_on_subdivision(
        unmatched, map_keys.withColumn("has_line", lit(True)), "left"
    )
    normalized = joined_raw.withColumn(
        "given", struct(*SUBDIVISION_COLUMNS)
    ).withColumns({name: nullif(name, lit("")) for name in SUBDIVISION_COLUMNS[1:]})
    joined_normalized = join_on_subdivision(
        normalized, map_keys.withColumn("has_blank_line", lit(True)), "left"
    )
    reason = (
        when(col("has_line"), "bad_id")
        .when(col("has_blank_line"), "blank_subdivision")
        .when(~col("in_map"), "country_not_mapped")
        .otherwise("subdivision_not_mapped")
    )
    return with_in_map_flag(joined_normalized, region_map).select(
        "given.*", reason.alias("reason"), "row_count", "city_names", "last_seen"
    )


def region_map_conflicts(telemetry: DataFrame, region_map: DataFrame) -> DataFrame:
    """Return keys that are duplicated, map to multiple regions or map to a cross-border region."""
    region_window = Window.partitionBy("region_id")
    is_cross_border = (
        ~F.min("country")
        .over(region_window)
        .eqNullSafe(F.max("country").over(region_window))
    )
    conflicts = (
        filter_valid_mappings(region_map)
        .withColumn("crosses", is_cross_border)
        .groupBy(*SUBDIVISION_COLUMNS)
        .agg(
            count("*").alias("line_count"),
            sort_array(collect_set("region_id")).alias("region_ids"),
            bool_or("crosses").alias("is_cross_border"),
        )
        .select(
            *SUBDIVISION_COLUMNS,
            "line_count",
            "region_ids",
            (col("line_count") > size("region_ids")).alias("is_repeated"),
            (size("region_ids") > 1).alias("is_split"),
            "is_cross_border",
        )
        .where(col("is_repeated") | col("is_split") | col("is_cross_border"))
    )
    return _with_telemetry_rows(conflicts, telemetry, *SUBDIVISION_COLUMNS)


def region_coverage_daily(telemetry: DataFrame, region_map: DataFrame) -> DataFrame:
    """Count the rows that match the map, and those that fan out, per day and country."""
    mapping_counts = (
        filter_valid_mappings(region_map)
        .groupBy(*SUBDIVISION_COLUMNS)
        .agg(count("*").alias("matches"))
    )
    daily_counts = (
        filter_usable_rows(telemetry)
        .groupBy(utc_day("datetime").alias("day"), *SUBDIVISION_COLUMNS)
        .count()
    )
    row_count = col("count")
    match_count = coalesce("matches", lit(0))
    return (
        join_on_subdivision(daily_counts, mapping_counts, "left")
        .groupBy("day", "country")
        .agg(
            F.sum(row_count).alias("row_count"),
            F.sum(when(match_count >= 1, row_count).otherwise(0)).alias("matched_rows"),
            F.sum(when(match_count >= 2, row_count).otherwise(0)).alias(
                "multiplied_rows"
            ),
            F.sum(row_count * match_count).alias("region_rows"),
        )
        .withColumn("matched_share", col("matched_rows") / col("row_count"))
    )


def map_edition_diff(
    telemetry: DataFrame, old_map: DataFrame, new_map: DataFrame
) -> DataFrame:
    """Return keys whose region ids differ between map editions, with telemetry row counts."""

    def collect_region_ids(condition: Column) -> Column:
        return sort_array(collect_list(when(condition, col("region_id"))))

    change_type = (
        when(size("old_ids") == 0, "added")
        .when(size("new_ids") == 0, "removed")
        .otherwise("changed")
    )
    is_new = col("is_new")
    changes = (
        _union_map_editions(old_map, new_map)
        .groupBy(*SUBDIVISION_COLUMNS)
        .agg(
            collect_region_ids(~is_new).alias("old_ids"),
            collect_region_ids(is_new).alias("new_ids"),
        )
        .where(col("old_ids") != col("new_ids"))
        .select(*SUBDIVISION_COLUMNS, change_type.alias("change"), "old_ids", "new_ids")
    )
    return _with_telemetry_rows(changes, telemetry, *SUBDIVISION_COLUMNS)


def map_edition_restatement(
    telemetry: DataFrame, old_map: DataFrame, new_map: DataFrame
) -> DataFrame:
    """Recompute zero-filled history with the new map, only for regions whose mappings changed."""
    changed_mappings = (
        _union_map_editions(old_map, new_map)
        .groupBy("region_id", *SUBDIVISION_COLUMNS)
        .agg(F.sum(when(col("is_new"), 1).otherwise(-1)).alias("lines_gained"))
        .where(col("lines_gained") != 0)
    )
    return fill_region_metrics(
        telemetry, new_map.join(changed_mappings, "region_id", "left_semi")
    )


def map_edition_series_moves(
    messages: DataFrame, old_map: DataFrame, new_map: DataFrame, continents: DataFrame
) -> DataFrame:
    """Return regions whose series a new edition starts, retires or renames, with message stats.

    Every key includes the continent, so consumers see a new series when a region's continent
    changes.
    """
    old_regions, new_regions = (
        with_continent(region_countries(edition), continents).select(
            "region_id", col("continent").alias(name)
        )
        for edition, name in ((old_map, "old_continent"), (new_map, "new_continent"))
    )
    change_type = (
        when(col("old_continent").isNull(), "started")
        .when(col("new_continent").isNull(), "retired")
        .when(col("old_continent") != col("new_continent"), "renamed")
    )
    message_stats = (
        with_key_parts(parse_messages(messages))
        .where(col("level") == "region")
        .groupBy("location")
        .agg(count("*").alias("message_count"), F.max("ts").alias("last_ts"))
    )
    return (
        old_regions.join(new_regions, "region_id", "full")
        .withColumn("change", change_type)
        .where(col("change").isNotNull())
        .join(message_stats, col("region_id").cast("string") == col("location"), "left")
        .drop("location")
        .fillna({"message_count": 0})
    )


def catalogue_changes(
    telemetry: DataFrame,
    entity_responses: DataFrame,
    lookback_days: int = LOOKBACK_DAYS,
) -> DataFrame:
    """Return the codes each response added or removed relative to the catalogue it replaced.

    `telemetry_rows` counts the country's rows in the lookback window before the change. A mapped
    country removed from the catalogue is published as zeros, which looks the same as an outage.
    """
    responses = usable_responses(entity_responses)
    catalogue = struct("response_id", "codes")
    codes = col("codes")
    previous_codes = col("earlier.codes")
    changed_codes = concat(
        array_except(codes, previous_codes), array_except(previous_codes, codes)
    )
    change_type = when(array_contains(codes, col("country")), "added").otherwise(
        "removed"
    )
    changes = (
        running(
            responses, col("fetched_at"), catalogue, F.max, "earlier", inclusive=False
        )
        .where(col("response_id") > col("earlier.response_id"))
        .withColumn("country", explode(changed_codes))
        .select("response_id", "country", "fetched_at", change_type.alias("change"))
    )
    end = to_epoch("fetched_at")
    lookback_intervals = changes.withColumns(
        {"start": end - lookback_days * DAY, "end": end}
    )
    telemetry_counts = _count_rows(telemetry, "datetime", "country")
    affected_counts = (
        join_intervals(
            telemetry_counts, lookback_intervals, to_epoch("datetime"), on=["country"]
        )
        .groupBy("response_id", "country")
        .agg(F.sum("telemetry_rows").alias("telemetry_rows"))
    )
    return changes.join(affected_counts, ["response_id", "country"], "left").fillna(
        {"telemetry_rows": 0}
    )


def _union_map_editions(old_map: DataFrame, new_map: DataFrame) -> DataFrame:
    old_mappings, new_mappings = (
        filter_valid_mappings(edition).select(
            *SUBDIVISION_COLUMNS, "region_id", lit(is_new).alias("is_new")
        )
        for edition, is_new in ((old_map, False), (new_map, True))
    )
    return old_mappings.union(new_mappings)


def _count_rows(telemetry: DataFrame, *keys: str) -> DataFrame:
    return (
        filter_usable_rows(telemetry)
        .groupBy(*keys)
        .agg(count("*").alias("telemetry_rows"))
    )


def _with_telemetry_rows(df: DataFrame, telemetry: DataFrame, *keys: str) -> DataFrame:
    joined = join_null_safe(df, _count_rows(telemetry, *keys), keys, "left")
    return joined.fillna({"telemetry_rows": 0})
