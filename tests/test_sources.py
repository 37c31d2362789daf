"""Tests for reading and validating input sources."""

import os
from collections import Counter
from types import SimpleNamespace

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from netlapse.errors import InputError, NoCatalogueError, SchemaError
from netlapse.sources import schemas, scratch
from netlapse.sources.catalogue import current_catalogue, entity_codes, scan_entities
from netlapse.sources.continents import continent_table
from netlapse.sources.region_map import parse_map_lines, scan_region_map
from netlapse.sources.tables import Tables
from netlapse.sources.telemetry import export_raw, read_export, scan_telemetry
from tests.builders import (
    INF,
    NAN,
    to_arrow_table,
    at_hour,
    make_csv_lines,
    evaluate_expression,
    make_dataframe,
    make_response,
    row,
    values,
)
from tests.comparison import assert_same_rows

ROWS = [row(0), row(30.5, "", NAN, None, key=("NA", "", None)), row(None, 'a,"b"\nc')]


@pytest.mark.parametrize("source_format", ["parquet", "orc", "json"])
def test_reads_telemetry_from_files(spark, tmp_path, source_format):
    make_dataframe(spark, ROWS).write.save(str(tmp_path / "rows"), source_format)
    assert_same_rows(
        scan_telemetry(spark, str(tmp_path / "rows"), source_format),
        to_arrow_table(ROWS),
    )


def test_reads_telemetry_from_catalog_table(spark):
    make_dataframe(spark, ROWS).createOrReplaceTempView("raw_telemetry")
    assert_same_rows(
        scan_telemetry(spark, "raw_telemetry", "table"), to_arrow_table(ROWS)
    )


def test_csv_columns_are_resolved_by_name(spark, tmp_path):
    df = make_dataframe(spark, ROWS).select(
        lit("007").alias("probe"), *schemas.TELEMETRY.names[::-1]
    )
    path = export_raw(df, str(tmp_path), None, 0, 1)
    assert_same_rows(scan_telemetry(spark, path, "csv"), df)


def test_naive_timestamps_are_read_as_utc(spark, tmp_path):
    arrow_table = to_arrow_table([row(26.5)])
    naive_table = arrow_table.set_column(
        0, "datetime", arrow_table["datetime"].cast(pa.timestamp("us"))
    )
    pq.write_table(naive_table, tmp_path / "rows.parquet")
    assert values(scan_telemetry(spark, str(tmp_path)), "datetime") == [
        (at_hour(26.5),)
    ]


def test_schema_error_lists_every_mismatch(spark):
    df = (
        make_dataframe(spark, ROWS)
        .drop("city")
        .withColumn("proportion_timeout", lit("0.5"))
    )
    with pytest.raises(
        SchemaError, match="city .* missing; proportion_timeout .* is string"
    ):
        Tables(spark, telemetry=df).telemetry.count()


def test_missing_table_raises_input_error(spark):
    with pytest.raises(InputError, match="continents"):
        Tables(spark).continents.count()


def assert_export_round_trips(spark, output_dir, rows):
    path = export_raw(make_dataframe(spark, rows), str(output_dir), None, 0, 1)
    restored = read_export(spark, path, schemas.TELEMETRY).toArrow().to_pylist()
    original = make_dataframe(spark, rows).toArrow().to_pylist()
    assert sorted(map(repr, restored)) == sorted(map(repr, original))


def test_export_round_trips_edge_case_values(spark, tmp_path):
    # The malformed city names are synthetic test data.
    cities = [
        None,
        "",
        " ",
        "NA",
        "007",
        "null",
        "\\N",
        " a ",
        "a,b",
        '"',
        '""',
        '"a"',
        'a\\"b',
    ]
    cities += [
        "\\",
        "a\nb",
        "a\r\nb",
        "a\rb",
        "\n",
        "\t",
        "#a",
        '"\0',
        "\ufeffa",
        "x" * 50000,
    ]
    rates = [None, NAN, INF, -INF, -0.0, 0.1 + 0.2, 5e-324, 1e308]
    rows = [row(0, city, key=(city, city, city), loaded=1 + 1e-7) for city in cities]
    assert_export_round_trips(
        spark, tmp_path, [*rows, *rows, *(row(None, timeout=x) for x in rates)]
    )


@settings(max_examples=10, deadline=None, derandomize=True, database=None)
@given(
    st.lists(st.tuples(st.text('a ,"\\\n\r\t#') | st.text(), st.floats()), min_size=60)
)
def test_export_round_trips_arbitrary_strings_and_floats(
    spark, tmp_path_factory, city_rates
):
    rows = [row(0, city, rate) for city, rate in city_rates]
    assert_export_round_trips(spark, tmp_path_factory.mktemp("export"), rows)


def test_scan_region_map_preserves_codes_and_line_order(spark, tmp_path):
    header = "\ufeffid,geo_subdivision2,geo_subdivision1,country"
    lines = [header, "9.0,,NA,NA", "x", 'tbd,"",01,GB']
    (tmp_path / "map.csv").write_bytes("\r\n".join([*lines, ""]).encode())
    assert values(
        scan_region_map(spark, str(tmp_path / "map.csv"), id_column="id")
    ) == [
        (2, "NA", "NA", None, 9, None),
        (4, "GB", "01", None, None, None),
    ]


@pytest.mark.parametrize(
    "lines", [[], ["country,geo_subdivision1,geo_subdivision2"], ['"open']]
)
def test_region_map_requires_valid_header(spark, lines):
    with pytest.raises(SchemaError, match="raw_id"):
        parse_map_lines(make_dataframe(spark, make_csv_lines(*lines), "region_map_csv"))


def test_entity_codes_requires_single_complete_json_object(spark):
    # The malformed JSON documents are synthetic test data.
    valid_json = '{"data": [{"code": "NA"}]}'
    cases = {
        f"\n{valid_json}\n": ["NA"],
        '{"data": [1, null, {}, {"code": null}, {"code": "xa "}, {"code": "xa "}]}': [
            "xa "
        ],
        '{"data": []}': [],
        r'{"data": ["{\"code\": \"ZZ\"}", [{"code": "ZZ"}]]}': [],
        f"{valid_json}] <html>error": None,
        valid_json + ', {"sentinel": "guessed"}]': None,
    }
    malformed = [
        "",
        "null",
        valid_json[:-1],
        f"{valid_json} x",
        valid_json * 2,
        f"{valid_json},{valid_json}",
        f"[{valid_json}]",
    ]
    cases |= dict.fromkeys(
        [*malformed, valid_json.replace('"', "'"), '{"data": {"code": "NA"}}'], None
    )
    assert evaluate_expression(spark, entity_codes, cases) == cases


def test_current_catalogue_uses_latest_valid_response(spark):
    failures = [make_response(number=3), make_response("XC", number=4, status=500)]
    responses = [
        make_response("XB", "XA", number=2),
        make_response("XD", number=1),
        *failures,
    ]
    for count, is_stale in ((2, False), (4, True)):
        catalogue = current_catalogue(
            make_dataframe(spark, responses[:count], "entity_responses")
        )
        assert catalogue == (2, ["XA", "XB"], is_stale)
    with pytest.raises(NoCatalogueError):
        current_catalogue(make_dataframe(spark, failures, "entity_responses"))


def test_current_catalogue_uses_most_recently_modified_file(spark, tmp_path):
    for code, mtime in (("XA", 2000), ("XB", 1000)):
        path = tmp_path / f"{code}.json"
        path.write_text(make_response(code)["body"].replace(" ", "\n"))
        os.utime(path, (mtime, mtime))
    assert current_catalogue(scan_entities(spark, str(tmp_path)))[1] == ["XA"]


def test_builtin_continent_table_has_expected_mappings(spark):
    continent_by_country = dict(values(continent_table(spark)))
    expected_counts = {
        "AF": 58,
        "EU": 54,
        "AS": 48,
        "NA": 36,
        "OC": 23,
        "SA": 14,
        "AN": 1,
    }
    assert Counter(continent_by_country.values()) == expected_counts
    edge_cases = {
        "NA": "AF",
        "RU": "EU",
        "TR": "EU",
        "XK": "EU",
        "CW": "SA",
        "SX": None,
    }
    assert {code: continent_by_country.get(code) for code in edge_cases} == edge_cases


def test_materialize_writes_to_configured_checkpoint_dir(spark):
    (file,) = scratch.materialize(spark.range(1, numPartitions=1)).inputFiles()
    assert spark.conf.get("spark.checkpoint.dir") in file


def test_step_cleans_up_only_its_own_scratch_files(spark):
    scratch_root = scratch.get_scratch_root(spark)
    existing_df = scratch.materialize(spark.range(3))
    entries_before = set(os.listdir(scratch_root))
    with scratch.step():
        assert scratch.materialize(existing_df) is existing_df
        assert scratch.materialize(existing_df.where("id > 0")).count() == 2
    assert set(os.listdir(scratch_root)) == entries_before


def test_materialize_step_retains_only_final_result(spark):
    scratch_root = scratch.get_scratch_root(spark)
    count_before = len(os.listdir(scratch_root))
    result = scratch.materialize_step(
        lambda: scratch.materialize(spark.range(3)).where("id > 0")
    )
    assert (result.count(), len(os.listdir(scratch_root))) == (2, count_before + 1)


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_shared_checkpoint_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(InputError, match="spark.checkpoint.dir"):
        scratch.get_scratch_root(SimpleNamespace(conf={}, sparkContext=context))
