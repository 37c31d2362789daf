"""Test that WARC archives round-trip regardless of split boundaries. All pages are synthetic."""

import base64
import gzip
import hashlib
import io
import random
from collections import Counter
from datetime import UTC, datetime

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from netlapse.errors import InputError
from netlapse.llm import queries, warc
from netlapse.llm.warc_format import (
    GZIP_MAGIC,
    DamagedArchiveError,
    encode_compressed_record,
    read_records_in_range,
)
from tests.builders import values
from tests.llm.documents import generate_text, with_clashing_columns

PAGE_SCHEMA = pa.schema(
    {"page_id": pa.int64(), "url": pa.string(), "html": pa.string()}
)


def make_pages(spark, rows):
    table = pa.Table.from_pylist(
        [dict(zip(PAGE_SCHEMA.names, row)) for row in rows], PAGE_SCHEMA
    )
    return with_clashing_columns(spark.createDataFrame(table).repartition(2))


def summary(page_id, html, original_id=None):
    payload = (html or "").encode()
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    return (
        page_id,
        len(payload),
        digest,
        "response" if original_id is None else "revisit",
        original_id,
    )


def build_archive(blocks, level=6):
    return b"".join(
        encode_compressed_record({"WARC-Type": "resource"}, block, level)
        for block in blocks
    )


def read_archive_blocks(archive, split_bytes):
    return [
        record.block
        for start in range(0, len(archive), split_bytes)
        for record in read_records_in_range(
            io.BytesIO(archive),
            len(archive),
            start,
            min(start + split_bytes, len(archive)),
        )
    ]


@pytest.mark.parametrize("split", [1, 2, 3, 50, 77, 10**6])
def test_each_record_is_read_by_exactly_one_split(split):
    blocks = [
        b"",
        b"a",
        b"\r\n\r\nWARC/1.1\r\n",
        random.Random(1).randbytes(300),
        GZIP_MAGIC * 9,
    ]
    assert read_archive_blocks(build_archive(blocks), split) == blocks


@pytest.mark.parametrize("split", [997, 8192, 70_000])
def test_nested_archives_are_not_parsed_as_records(split):
    rng = random.Random(2)
    nested_archives = [
        build_archive(rng.randbytes(900) for _ in range(count))
        for count in (1, 20, 200)
    ]
    blocks = [*nested_archives, gzip.compress(b"no record"), *nested_archives]
    assert read_archive_blocks(build_archive(blocks, level=0), split) == blocks


@pytest.mark.parametrize("split", [40, 200, 10**6])
def test_detects_truncation_and_corruption_in_any_record(split):
    # The corruption is synthetic test data.
    archive = build_archive(random.Random(seed).randbytes(100) for seed in range(6))
    for offset in range(60, len(archive), len(archive) // 6):
        for corrupted in (
            archive[:offset],
            archive[:offset] + b"??" + archive[offset + 2 :],
        ):
            with pytest.raises(DamagedArchiveError):
                read_archive_blocks(corrupted, split)


def test_rejects_multiple_records_in_one_gzip_member():
    with pytest.raises(DamagedArchiveError, match="not one record"):
        read_archive_blocks(
            gzip.compress(gzip.decompress(build_archive([b"a", b"b"]))), 99
        )


@pytest.mark.parametrize("is_archive", [True, False])
def test_rejects_large_invalid_gzip_member_without_full_read(is_archive):
    prefix = gzip.decompress(build_archive([b"a"])) if is_archive else b""
    member = gzip.compress(
        prefix + random.Random(3).randbytes(20 * 2**20), compresslevel=0
    )
    archive = io.BytesIO(member)
    with pytest.raises(DamagedArchiveError):
        next(read_records_in_range(archive, len(member), 0, len(member)))
    assert archive.tell() < 2**17


def test_reads_record_spanning_multiple_splits():
    blocks = [
        b"before",
        random.Random(4).randbytes(5 * 2**20),
        bytes(5 * 2**20),
        b"after",
    ]
    assert read_archive_blocks(build_archive(blocks, level=1), 2**20) == blocks


def test_supports_arbitrarily_long_headers():
    target_uri = f"data:,{random.Random(5).randbytes(2**20).hex()}"
    member = encode_compressed_record({"WARC-Target-URI": target_uri}, b"a", level=1)
    (record,) = read_records_in_range(io.BytesIO(member), len(member), 0, len(member))
    assert (record.headers["warc-target-uri"], record.block) == (target_uri, b"a")


def test_writes_standard_warc_format(spark, tmp_path):
    pages_df = make_pages(spark, [(7, "http://a.example/é\r\nX: y", "<p>")])
    warc.write_warc(
        pages_df, str(tmp_path), captured_at=datetime(2024, 3, 9, tzinfo=UTC)
    )
    (archive_path,) = tmp_path.glob("*.warc.gz")
    assert {path.name for path in tmp_path.glob("[!.]*")} == {
        archive_path.name,
        "_SUCCESS",
    }
    assert gzip.decompress(archive_path.read_bytes()).decode().split("\r\n") == [
        "WARC/1.1",
        "WARC-Type: response",
        "WARC-Record-ID: <urn:page:7>",
        "WARC-Date: 2024-03-09T00:00:00Z",
        "WARC-Target-URI: http://a.example/%C3%A9%0D%0AX:%20y",
        f"WARC-Payload-Digest: sha1:{summary(7, '<p>')[2]}",
        "Content-Type: application/http; msgtype=response",
        "Content-Length: 81",
        "",
        "HTTP/1.1 200 OK",
        "Content-Type: text/html; charset=utf-8",
        "Content-Length: 3",
        *("", "<p>", "", ""),
    ]
    with pytest.raises(InputError, match="not empty"):
        warc.write_warc(make_pages(spark, []), str(tmp_path))


@pytest.mark.parametrize(("min_revisit_bytes", "empty_original"), [(0, 2), (1, None)])
def test_edge_case_pages(
    spark, tmp_path, without_broadcasts, min_revisit_bytes, empty_original
):
    long_html = generate_text("page", 60_000, "el")
    output_dir = str(tmp_path / "100% odd")
    cases = [
        (1, None, empty_original),
        (2, "", None),
        (-3, long_html, 9),
        (9, long_html, None),
    ]
    cases += [(4, "a\r\n\r\nb", 5)] * 2 + [(5, "a\r\n\r\nb", None), (4, "other", None)]
    cases += [(None, long_html, None)]
    pages_df = make_pages(spark, [(page_id, None, html) for page_id, html, _ in cases])
    warc.write_warc(pages_df, output_dir, min_revisit_bytes)
    records_df = warc.read_warc(spark, output_dir, split_bytes=20_000)
    assert Counter(values(warc.summarise_archived_pages(records_df))) == Counter(
        summary(*case) for case in cases
    )
    assert values(records_df.where("record_id = '<urn:page:9>'"), "payload") == [
        (long_html.encode(),)
    ]


def test_writer_handles_invalid_utf8(spark, tmp_path):
    pages_df = spark.sql(
        "SELECT 1 AS page_id, CAST(X'61ff' AS STRING) AS url, url AS html"
    )
    warc.write_warc(pages_df, str(tmp_path))
    actual = values(warc.read_warc(spark, str(tmp_path)), "target_uri", "payload")
    assert actual == [("a%EF%BF%BD", b"a\xff")]


def test_empty_input(spark, tmp_path):
    warc.write_warc(make_pages(spark, []), str(tmp_path))
    assert (
        values(warc.summarise_archived_pages(warc.read_warc(spark, str(tmp_path))))
        == []
    )


def test_sample_data_round_trip(spark, sample_dir):
    rows = pq.read_table(f"{sample_dir}/pages.parquet").sort_by("page_id").to_pylist()
    max_id_by_html = {row["html"] or "": row["page_id"] for row in rows}
    expected = [
        summary(
            row["page_id"],
            row["html"],
            *{max_id_by_html[row["html"] or ""]} - {row["page_id"]},
        )
        for row in rows
    ]
    assert values(queries.warc_round_trip(spark, sample_dir)) == expected
