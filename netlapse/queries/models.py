"""Baselines, forecasts and other fitted models."""

from pyspark.sql import DataFrame, SparkSession

from netlapse.functions.times import parse_epoch_seconds
from netlapse.models import (
    anomalies,
    city_counts,
    classifier,
    rates,
    rhythms,
    similarity,
)
from netlapse.queries import shared_sql as sql
from netlapse.sources.tables import Tables

# Defaults chosen for the three weeks of sample data.
SCORE_FROM = parse_epoch_seconds("2024-03-18")
FORECAST_FROM = parse_epoch_seconds("2024-03-23")

_RATED = f"""{sql.USABLE_ROWS_CTE}, rated AS (
    SELECT datetime, country, [{sql.PLACE_KEY}] AS place, timeout
    FROM used WHERE timeout IS NOT NULL)"""


def _fit_iteration_ctes(step: str) -> str:
    """Build CTEs `fit1` to `fit10`, each applying the `step` template to the previous CTE."""
    return ", ".join(
        f"fit{n + 1} AS ({step.format(previous=f'fit{n}')})" for n in range(10)
    )


def _fitted_means_sql(alias: str) -> str:
    return f"""SELECT datetime, country, count(*) AS row_count, avg(timeout) AS plain_mean,
        CASE WHEN abs(max(estimate)) < 1e-9 THEN 0 ELSE max(estimate) END AS {alias}
    FROM fit10 GROUP BY ALL"""


def region_timeout_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find region pairs whose timeout rates have a Pearson correlation of at least 0.5.

    Requires at least 24 shared timestamps. Correlated regions probably depend on the same network.
    """
    tables = Tables(spark, data_dir)
    return similarity.timeout_correlations(tables.telemetry, tables.region_map)


CORRELATED_REGIONS_SQL = f"""WITH {sql.MATCHED_CTES}
SELECT a.region_id AS region_a, b.region_id AS region_b, count(*) AS shared_count,
    corr(a.rate, b.rate) AS correlation
FROM region_rates a JOIN region_rates b ON a.ts = b.ts AND a.region_id < b.region_id GROUP BY ALL
HAVING shared_count >= 24 AND min(a.rate) < max(a.rate) AND min(b.rate) < max(b.rate)
    AND correlation >= 0.5"""


def co_failing_region_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find failure domains as connected components of regions that often fail together.

    Returns one row per region with any failure. `group_id` is the group's smallest region ID.
    """
    tables = Tables(spark, data_dir)
    return similarity.co_failing_groups(tables.telemetry, tables.region_map)


CO_FAILING_GROUPS_SQL = f"""WITH RECURSIVE {sql.MATCHED_CTES}, failing AS (
    SELECT ts, region_id, count(*) OVER (PARTITION BY region_id) AS failing_count
    FROM region_rates WHERE rate >= 0.25
), links AS (
    SELECT a.region_id AS origin, b.region_id AS target
    FROM failing a JOIN failing b ON a.ts = b.ts AND a.region_id <> b.region_id GROUP BY ALL
    HAVING count(*) >= 3 AND 3 * count(*) >= max(a.failing_count + b.failing_count) - count(*)
), reachable AS (
    SELECT DISTINCT region_id, failing_count, region_id AS member FROM failing
    UNION SELECT region_id, failing_count, target FROM reachable JOIN links ON origin = member)
SELECT region_id, min(member) AS group_id, count(*) AS group_size, failing_count,
    (SELECT count(*) FROM links WHERE origin = region_id) AS link_count
FROM reachable GROUP BY region_id, failing_count"""


def city_mix_adjusted_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute country timeout rates adjusted for the mix of reporting cities.

    Rates stay stable when a city with a persistently high rate starts or stops reporting.
    """
    return rates.mix_adjusted_rates(Tables(spark, data_dir).telemetry)


_ALTERNATE = """SELECT * REPLACE (avg(timeout - estimate) OVER (PARTITION BY place) AS shift) FROM (
    SELECT * REPLACE (avg(timeout - shift) OVER (PARTITION BY datetime, country) AS estimate)
    FROM {previous})"""
MIX_ADJUSTED_RATES_SQL = f"""WITH {_RATED},
fit0 AS (SELECT *, 0e0 AS shift, 0e0 AS estimate FROM rated), {_fit_iteration_ctes(_ALTERNATE)}
{_fitted_means_sql("adjusted_mean")}"""


def robust_country_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute country timeout rates that downweight outlier cities, alongside unweighted means."""
    return rates.robust_rates(Tables(spark, data_dir).telemetry)


_REWEIGH = """SELECT datetime, country, timeout,
    sum(weight * timeout) OVER cell / sum(weight) OVER cell AS estimate
FROM (SELECT *, CASE WHEN abs(timeout - estimate) <= 0.05 THEN 1
    ELSE 0.05 / abs(timeout - estimate) END AS weight FROM {previous})
WINDOW cell AS (PARTITION BY datetime, country)"""
ROBUST_RATES_SQL = f"""WITH {_RATED},
fit0 AS (SELECT *, avg(timeout) OVER (PARTITION BY datetime, country) AS estimate FROM rated),
{_fit_iteration_ctes(_REWEIGH)} {_fitted_means_sql("robust_mean")}"""


def adaptive_region_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag high region timeout rates against a moving-average baseline that excludes outages."""
    tables = Tables(spark, data_dir)
    return rates.adaptive_baselines(tables.telemetry, tables.region_map)


ADAPTIVE_BASELINES_SQL = f"""WITH RECURSIVE {sql.MATCHED_CTES}, numbered AS MATERIALIZED (
    SELECT *, row_number() OVER (PARTITION BY region_id ORDER BY ts) AS n FROM region_rates
), followed AS (
    SELECT datetime, region_id, rate, rate AS baseline, n FROM numbered WHERE n = 1
    UNION ALL
    SELECT b.datetime, b.region_id, b.rate, CASE WHEN a.rate - baseline >= 0.25 THEN baseline
        ELSE 0.9e0 * baseline + 0.1e0 * a.rate END, b.n
    FROM followed a JOIN numbered b ON b.region_id = a.region_id AND b.n = a.n + 1)
SELECT datetime, region_id, rate, baseline, rate - baseline >= 0.25 AS is_alert FROM followed"""


def telemetry_anomaly_scores(
    spark: SparkSession, data_dir: str, score_from: int = SCORE_FROM
) -> DataFrame:
    """Score each row from `score_from` onward against its country's rates before that time.

    The score is the squared Mahalanobis distance, or null if the training data cannot be fitted.
    """
    return anomalies.anomaly_scores(Tables(spark, data_dir).telemetry, score_from)


ANOMALY_SCORES_SQL = f"""WITH {sql.USABLE_ROWS_CTE}, plausible AS (
    SELECT *, timeout AS x, unreachable AS y FROM used
    WHERE timeout BETWEEN 0 AND 1 AND unreachable BETWEEN 0 AND 1
), fits AS (
    SELECT country, avg(x) AS mx, avg(y) AS my, var_samp(x) AS xx, var_samp(y) AS yy,
        covar_samp(x, y) AS xy
    FROM plausible WHERE ts < {SCORE_FROM} GROUP BY country
    HAVING count(*) >= 30 AND min(x) < max(x) AND min(y) < max(y) AND abs(corr(x, y)) <= 0.9999)
SELECT datetime, {sql.PLACE_KEY}, proportion_timeout, proportion_unreachable,
    (yy * (x - mx) ** 2 - 2 * xy * (x - mx) * (y - my) + xx * (y - my) ** 2) / (xx * yy - xy ** 2)
        AS score
FROM plausible LEFT JOIN fits USING (country) WHERE ts >= {SCORE_FROM}"""


def city_count_change_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each country's strongest city count change point, with the means before and after.

    Each segment needs at least 48 timestamps, so a short outage cannot form one on its own.
    """
    return city_counts.detect_change_points(Tables(spark, data_dir).telemetry)


CHANGE_POINTS_SQL = f"""WITH {sql.USABLE_ROWS_CTE}, counts AS (
    SELECT datetime, country, coalesce(cities, 0) AS cities
    FROM (FROM observed, (SELECT DISTINCT country FROM used))
    LEFT JOIN (SELECT datetime, country, {sql.CITY_COUNT} AS cities FROM used GROUP BY ALL)
        USING (datetime, country)
), splits AS (
    SELECT country, s.datetime AS changed_at,
        count(*) FILTER (c.datetime < s.datetime) AS n1, count(*) - n1 AS n2,
        sum(c.cities) FILTER (c.datetime < s.datetime) AS s1, sum(c.cities) - s1 AS s2
    FROM counts s JOIN counts c USING (country) GROUP BY country, s.datetime)
SELECT country, changed_at, s1 / n1 AS mean_before, s2 / n2 AS mean_after
FROM splits WHERE n1 >= 48 AND n2 >= 48
QUALIFY row_number() OVER (PARTITION BY country
    ORDER BY (s1 * s1 * n2 + s2 * s2 * n1) * 1000000000000 // (n1 * n2) DESC, changed_at) = 1"""


def outage_classifier(
    spark: SparkSession, data_dir: str, score_from: int = SCORE_FROM
) -> DataFrame:
    """Predict the probability of a reportable outage per subdivision and timestamp.

    Trains on reports and telemetry before `score_from`, and scores timestamps from then onward.
    """
    tables = Tables(spark, data_dir)
    return classifier.outage_scores(tables.telemetry, tables.outage_reports, score_from)


def city_count_forecast(
    spark: SparkSession, data_dir: str, forecast_from: int = FORECAST_FROM
) -> DataFrame:
    """Forecast hourly city counts per country over two days, alongside the actual counts."""
    return city_counts.forecast_city_counts(
        Tables(spark, data_dir).telemetry, forecast_from
    )


def city_rhythm_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster places into six daily patterns to distinguish overnight inactivity from outages.

    Returns one row per place with data at 24 or more timestamps.
    """
    return rhythms.rhythm_clusters(Tables(spark, data_dir).telemetry)
