"""Check that sketch-based estimates stay within their error bounds of the exact results."""

import numpy as np
import pytest

from netlapse.conventions import RATE_COLUMNS
from netlapse.queries import estimates
from netlapse.queries import shared_sql as sql
from tests import awkward
from tests.builders import row, values, write_tables
from tests.comparison import run_sql

EXACT_COUNT_SQL = {
    estimates.approx_city_counts: f"""WITH {sql.MATCHED_CTES}
        SELECT datetime, level, location, count(*), {sql.CITY_COUNT} FROM located GROUP BY ALL""",
    estimates.approx_city_rollup: f"""WITH {sql.USABLE_ROWS_CTE}, levels AS (
            SELECT *, unnest(['country', 'continent', 'world']) AS level,
                unnest([country, coalesce(continent, '??'), 'world']) AS location
            FROM used LEFT JOIN continents USING (country))
        SELECT CAST(date_trunc('week', day) AS DATE), level, location, count(*),
            count(DISTINCT [country, label])
        FROM levels GROUP BY ALL""",
    estimates.approx_lookback_cities: f"""WITH {sql.USABLE_ROWS_CTE}
        SELECT now.datetime, country, count(*), {sql.CITY_COUNT}
        FROM (SELECT DISTINCT datetime, ts, country FROM used) now JOIN used USING (country)
        WHERE now.ts - used.ts BETWEEN 0 AND 172800 GROUP BY ALL""",
}


@pytest.fixture(scope="module")
def crowded_dir(tmp_path_factory):
    """The awkward tables, and overlapping crowds of cities that no sketch can hold exactly."""
    rates = np.random.default_rng(1).beta(0.5, 8, size=30000)
    keys = awkward.SUBDIVISION_KEYS
    groups = [(0, keys[0]), (0, keys[2]), (48, keys[2]), (0, keys[5])]
    rows = [
        row(hour, f"Town {city_id}", rates[city_id], rates[-city_id], key=key)
        for index, (hour, key) in enumerate(groups)
        for city_id in range(index * 5000, index * 5000 + 12000)
    ]
    tables = awkward.tables()
    return write_tables(
        tmp_path_factory.mktemp("crowded"),
        **tables | {"telemetry": tables["telemetry"] + rows},
    )


def fetch_exact_rows(statement, data_dir):
    return sorted(
        tuple(record.values()) for record in run_sql(statement, data_dir).to_pylist()
    )


@pytest.mark.parametrize("query", EXACT_COUNT_SQL)
def test_city_estimates_are_within_five_percent(spark, crowded_dir, query):
    approx_rows = values(query(spark, crowded_dir))
    exact_rows = fetch_exact_rows(EXACT_COUNT_SQL[query], crowded_dir)
    assert [record[:-1] for record in approx_rows] == [
        record[:-1] for record in exact_rows
    ]
    assert [record[-1] for record in approx_rows] == pytest.approx(
        [record[-1] for record in exact_rows], rel=0.05
    )


def test_quantiles_are_observed_values_within_rank_tolerance(spark, crowded_dir):
    approx_rows = values(estimates.approx_failure_quantiles(spark, crowded_dir))
    all_values_sql = f"""WITH {sql.USABLE_ROWS_CTE} SELECT day, country, metric, count(*), list(value)
        FROM used UNPIVOT (value FOR metric IN ({", ".join(RATE_COLUMNS)}))
        WHERE isfinite(value) GROUP BY ALL"""
    exact_rows = fetch_exact_rows(all_values_sql, crowded_dir)
    assert [record[:4] for record in approx_rows] == [
        record[:4] for record in exact_rows
    ]
    for approx_row, (*_, count, rates) in zip(approx_rows, exact_rows):
        rates = np.array(rates)
        tolerance = 0.005 + 1 / count
        for probability, quantile in zip((0.5, 0.9, 0.99), approx_row[4:], strict=True):
            assert quantile in rates
            assert (
                (rates < quantile).mean() - tolerance
                <= probability
                <= (rates <= quantile).mean() + tolerance
            )
