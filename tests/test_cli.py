"""End-to-end tests for the command-line interface."""

from unittest.mock import patch

import pytest

from netlapse.cli import main
from netlapse.operators.series import decode_series_records, last_sent_points
from netlapse.plans.series_store import series_table
from netlapse.queries.index import all_queries
from netlapse.sources.brokers import FolderBroker, KafkaBroker
from netlapse.sources.stored import StoredTable
from tests.builders import (
    continents,
    write_delivery,
    make_map_rows,
    make_response,
    row,
    ts,
    values,
    write_tables,
)

ROWS = [row(0, timeout=None, unreachable=0.5, key=("DE", "BY", None))]
EXPECTED_POINTS = [
    (ts(0), "net_tlm.EU.country.DE.proportion_unreachable", 5000000000),
    (ts(0), "net_tlm.EU.country.DE.city_count", 1),
    (ts(0), "net_tlm.EU.region.7.city_count", 0),
]
EXPECTED_LINES = [f"{key} {value} {time}" for time, key, value in EXPECTED_POINTS]


@pytest.fixture
def netlapse(spark):
    return lambda command, *extra_args: main(
        [*command.split(), *map(str, extra_args)], spark
    )


@pytest.fixture(scope="module")
def data(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("tables"),
        telemetry=ROWS,
        region_map=make_map_rows(("DE", "HH", None, "7")),
        continents=continents(DE="EU"),
        entity_responses=[make_response("DE")],
    )


def test_run_publishes_points_to_topic(spark, netlapse, data, tmp_path):
    command = f"run --end {ts(1)} --topic-prefix outages --channel test"
    assert netlapse(command, "--data", data, "--topic-folder", tmp_path) == 0
    records_df = FolderBroker(str(tmp_path)).read(spark, "outages.test")
    assert values(decode_series_records(records_df)) == sorted(EXPECTED_POINTS)


def test_options_are_passed_to_source_and_producer(netlapse, data):
    # The broker address is a placeholder and is never contacted.
    command = (
        f"run --end {ts(1)} --topic-prefix a --channel b --kafka broker.example:9092"
    )
    telemetry_args = (
        "--telemetry",
        data,
        "--telemetry-option",
        "pathGlobFilter=telemetry.*",
    )
    with patch.object(KafkaBroker, "send", autospec=True) as mock_send:
        netlapse(
            command, "--kafka-option", "client.id=a=b", "--data", data, *telemetry_args
        )
    broker, records_df, topic = mock_send.call_args.args
    assert (broker, topic) == (
        KafkaBroker("broker.example:9092", {"client.id": "a=b"}),
        "a.b",
    )
    assert values(decode_series_records(records_df)) == sorted(EXPECTED_POINTS)


def test_save_takes_precedence_over_other_modes(netlapse, data, tmp_path, capsys):
    command = "run --start 0 --end 2024-03-09 --dry-run --topic-prefix a --channel b"
    assert (
        netlapse(
            command, "--data", data, "--topic-folder", tmp_path, "--save", tmp_path
        )
        == 0
    )
    assert [path.name for path in tmp_path.iterdir()] == [f"telemetry_all_0_{ts(0)}"]
    assert capsys.readouterr().out == ""


def test_dry_run_reads_ingested_telemetry_and_raw_files(netlapse, tmp_path, capsys):
    (tmp_path / "map.csv").write_text(
        "country,geo_subdivision1,geo_subdivision2,id\nDE,HH,,7.0\n"
    )
    (tmp_path / "catalogue.json").write_text(make_response("DE")["body"])
    source = write_delivery(tmp_path / "arriving", ROWS)
    assert (
        netlapse("stream ingest", "--source", source, "--folder", tmp_path / "job") == 0
    )
    exit_code = netlapse(
        "run --dry-run --end 2024-03-10 --standard-continents --id-column id",
        *("--telemetry", tmp_path / "job/telemetry", "--telemetry-format", "stored"),
        *(
            "--region-map",
            tmp_path / "map.csv",
            "--catalogue",
            tmp_path / "catalogue.json",
        ),
    )
    assert (exit_code, capsys.readouterr().out.splitlines()) == (0, EXPECTED_LINES)


@pytest.mark.parametrize(
    "command",
    [
        f"backfill --start {ts(0)}",
        "catch-up --first-end 2024-03-09 --last-end 2024-03-12",
    ],
)
def test_backfill_and_catch_up_write_series_table(
    spark, netlapse, data, tmp_path, command
):
    assert netlapse(command, "--data", data, "--series", tmp_path) == 0
    assert values(series_table(spark, str(tmp_path)).read()) == sorted(EXPECTED_POINTS)


@pytest.mark.parametrize(
    ("command", "complaint"),
    [
        ("run --dry-run --country FR", "'FR'"),
        ("run", "--channel"),
        ("run --dry-run --telemetry nowhere", "nowhere"),
        ("run --dry-run --telemetry nowhere --telemetry-format stored", "nowhere"),
        ("query nothing", "names"),
        ("query publish_outage_series --argument start=0", "are: end"),
        ("query publish_outage_series --argument end=soon", "soon"),
        ("stream publish-series --source any --folder any", "--channel"),
    ],
)
def test_invalid_commands_fail_with_error_message(
    netlapse, data, capsys, command, complaint
):
    assert netlapse(command, "--data", data) == 1
    assert complaint in capsys.readouterr().err


@pytest.mark.parametrize(
    ("what", "column"),
    [("region-map", "region_id"), ("catalogue", "code"), ("messages", "value")],
)
def test_reload_leaves_first_write_unreferenced(
    spark, netlapse, awkward_dir, tmp_path, capsys, what, column
):
    assert netlapse(f"load {what}", "--data", awkward_dir, "--folder", tmp_path) == 0
    (first_write_dir,) = (tmp_path / "table/_data").glob("write*")
    assert netlapse(f"load {what}", "--data", awkward_dir, "--folder", tmp_path) == 0
    assert values(StoredTable(spark, str(tmp_path / "table")).read(), column)
    assert netlapse("unused", tmp_path / "table") == 0
    assert capsys.readouterr().out.splitlines() == [str(first_write_dir)]


def test_catch_up_rejects_zero_interval(netlapse, capsys):
    with pytest.raises(SystemExit):
        netlapse("catch-up --series any --first-end 0 --last-end 9 --every-hours 0")
    assert "--every-hours: invalid" in capsys.readouterr().err


def test_queries_are_listed_and_run_by_name(spark, netlapse, data, tmp_path, capsys):
    assert netlapse("query") == 0
    assert [line.split(":")[0] for line in capsys.readouterr().out.splitlines()] == [
        *all_queries()
    ]
    assert (
        netlapse("query region_dimension", "--data", data, "--output", tmp_path / "out")
        == 0
    )
    assert values(spark.read.parquet(str(tmp_path / "out"))) == [(7, "DE", "EU", 1, 1)]


@pytest.mark.parametrize(
    "query",
    [
        "publish_outage_series --argument end=2024-03-10",
        "scheduled_series_refresh --argument run_ends=2024-03-09,2024-03-10,6",
    ],
)
def test_query_accepts_arguments(spark, netlapse, data, tmp_path, query):
    assert netlapse(f"query {query}", "--data", data, "--output", tmp_path / "out") == 0
    assert values(spark.read.parquet(str(tmp_path / "out"))) == sorted(EXPECTED_POINTS)


@pytest.mark.parametrize("job", ["series-refresh", "publish-series", None])
def test_incremental_jobs_publish_stored_points(spark, netlapse, data, tmp_path, job):
    command = (
        "catch-up --first-end 2024-03-10 --last-end 2024-03-10 --series",
        tmp_path / "points",
    )
    if job:
        command = (
            f"stream {job} --source",
            write_delivery(tmp_path / "in", ROWS),
            "--folder",
            tmp_path,
        )
    topic_args = "--topic-prefix", "a", "--channel", "b", "--topic-folder", tmp_path
    assert netlapse(*command, *topic_args, "--data", data) == 0
    assert netlapse("copy", tmp_path / "points", tmp_path / "plain") == 0
    published_df = last_sent_points(FolderBroker(str(tmp_path)).read(spark, "a.b"))
    assert (
        values(published_df)
        == values(spark.read.parquet(str(tmp_path / "plain")))
        == sorted(EXPECTED_POINTS)
    )
