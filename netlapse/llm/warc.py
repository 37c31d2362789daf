"""Write web pages to WARC archives and read archives in splits of any size.

Tasks open files directly, so the directory must be shared by all executors and accessible through
an Arrow filesystem: a mounted path, or a `file`, `hdfs`, `s3` or `gs` URI.
"""

import io
import itertools
import string
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    isnotnull,
    lit,
    make_valid_utf8,
    regexp_extract,
    sequence,
    sha2,
    try_element_at,
    unhex,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from netlapse.errors import InputError
from netlapse.llm import warc_format
from netlapse.llm.arrays import split_batches_by_bytes
from netlapse.llm.corpus import prepare_workers
from netlapse.llm.warc_format import DamagedArchiveError, Record
from netlapse.operators.joins import (
    broadcast_if_small,
    get_shuffle_partitions,
    with_group_aggregates,
)
from netlapse.sources.paths import SharedPath
from netlapse.sources.scratch import materialize, step

SPLIT_BYTES = 2**25

_RECORD_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "offset": pa.int64(),
        "record_type": pa.string(),
        "record_id": pa.string(),
        "target_uri": pa.string(),
        "headers": pa.map_(pa.string(), pa.string()),
        "http_headers": pa.map_(pa.string(), pa.string()),
        "payload": pa.binary(),
        "payload_digest": pa.string(),
    }
)
_BATCH_BYTES = 2**22
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def write_warc(
    pages: DataFrame,
    output_dir: str,
    min_revisit_bytes: int = 0,
    captured_at: datetime | None = None,
    level: int = 4,
) -> None:
    """Write one WARC record per `(page_id, url, html)` row to a new or empty directory.

    Payloads of at least `min_revisit_bytes` are deduplicated: the page with the highest id is
    stored as a response, and its duplicates as revisit records that refer to it. A null `html`
    becomes an empty payload, and a null or empty `url` becomes `about:blank`. Rows with a null id
    are always responses, and duplicate rows each get a record. Empty input produces no archive.

    Each task renames its archive to the final name only once it is complete, so a retry overwrites
    an earlier attempt. A `_SUCCESS` marker is written when all tasks have finished.

    Args:
        captured_at: the capture time of the records; defaults to the current time.
        level: the gzip compression level.
    """
    spark = pages.sparkSession
    if SharedPath(spark, output_dir).children():
        raise InputError(f"{output_dir} is not empty")
    prepare_workers(spark)
    output_uri = SharedPath(spark, output_dir).address()
    warc_date = (
        f"{(captured_at or datetime.now(UTC)).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = (
            b"".join(
                _build_page_record(warc_date, level, **page)
                for page in batch.to_pylist()
            )
            for batch in split_batches_by_bytes(batches, "payload")
        )
        _write_file(
            output_uri, f"part-{TaskContext.get().partitionId():05d}.warc.gz", chunks
        )
        yield from ()

    with step():
        write_df = _with_original_ids(pages, min_revisit_bytes).mapInArrow(
            write_partition, "nothing boolean"
        )
        write_df.write.format("noop").mode("append").save()
    SharedPath(spark, f"{output_dir}/_SUCCESS").create(b"")


def read_warc(
    spark: SparkSession, path: str, split_bytes: int = SPLIT_BYTES
) -> DataFrame:
    """Read the `.warc.gz` files at `path`. Each record must be a separate gzip member.

    Files are split into byte ranges without being opened. A task scans its split for the gzip magic
    bytes, finds the first offset at which valid records decode, and reads every record that starts
    in the split. Each record is therefore read exactly once, regardless of file size. A corrupt
    archive fails the job.

    Returns:
        `path`, `offset`, `record_type`, `record_id`, `target_uri`, all `headers` and
        `http_headers` keyed by lower-case name, the raw `payload`, and its `payload_digest`. For a
        revisit record, this is the digest that its header declares for the original payload.
    """
    if split_bytes < 1:
        raise InputError("a split must hold at least one byte")
    prepare_workers(spark)
    files = (
        spark.read.format("binaryFile").option("pathGlobFilter", "*.warc.gz").load(path)
    )
    files = files.where(col("length") > 0).select("path", "length")
    start_offsets = sequence(lit(0), col("length") - 1, lit(split_bytes))
    splits = files.withColumn("start", explode(start_offsets))
    num_full_splits = (files.agg(F.sum("length")).first()[0] or 0) // split_bytes
    num_partitions = max(num_full_splits + 1, get_shuffle_partitions(files))

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for split in batch.to_pylist():
                yield from _read_split(**split, split_bytes=split_bytes)

    return splits.repartition(num_partitions).mapInArrow(
        read_partition, from_arrow_schema(_RECORD_SCHEMA)
    )


def summarise_archived_pages(records: DataFrame) -> DataFrame:
    """Extract page metadata from the records written by `write_warc`.

    Returns:
        `page_id`, the `payload_bytes` and `payload_digest` of the full payload, `record_type`, and
        `refers_to`, the id of the original page for a revisit record.
    """
    content_length = try_element_at("http_headers", lit("content-length")).try_cast(
        "long"
    )
    is_revisit = col("record_type") == "revisit"
    return records.where(col("record_type").isin("response", "revisit")).select(
        _parse_page_id(col("record_id")).alias("page_id"),
        when(is_revisit, content_length)
        .otherwise(F.length("payload"))
        .alias("payload_bytes"),
        "payload_digest",
        "record_type",
        _parse_page_id(try_element_at("headers", lit("warc-refers-to"))).alias(
            "refers_to"
        ),
    )


def _format_record_id(page_id: int | None) -> str:
    return f"<urn:uuid:{uuid.uuid4()}>" if page_id is None else f"<urn:page:{page_id}>"


def _parse_page_id(record_id: Column) -> Column:
    return regexp_extract(record_id, r"^<urn:page:(-?\d+)>$", 1).try_cast("long")


def _with_original_ids(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Add the `original` page id for revisits. Duplicate payloads are matched by digest only."""
    payload = coalesce(col("html").cast("binary"), lit(b""))
    # Deduplicate on SHA-256 because SHA-1 has known collisions.
    hashed = pages.select(
        col("page_id").cast("long").alias("page_id"),
        make_valid_utf8(col("url").cast("string")).alias("url"),
        payload.alias("payload"),
        unhex(sha2(payload, 256)).alias("content"),
    )
    eligible = hashed.where(
        isnotnull("page_id") & (F.length("payload") >= min_revisit_bytes)
    )
    digests = materialize(eligible.select("page_id", "content"))
    originals = with_group_aggregates(
        digests, ["content"], "page_id", original=F.max("page_id")
    )
    revisits = materialize(
        originals.where(col("page_id") != col("original")).distinct()
    )
    return hashed.join(
        broadcast_if_small(revisits), ["page_id", "content"], "left"
    ).drop("content")


def _build_page_record(
    warc_date: str,
    level: int,
    page_id: int | None,
    url: str | None,
    payload: bytes,
    original: int | None,
) -> bytes:
    fields = {
        "WARC-Type": "response" if original is None else "revisit",
        "WARC-Record-ID": _format_record_id(page_id),
        "WARC-Date": warc_date,
        "WARC-Target-URI": quote(url or "about:blank", safe=string.punctuation),
        "WARC-Payload-Digest": f"sha1:{warc_format.payload_digest(payload)}",
        "Content-Type": "application/http; msgtype=response",
    }
    http_header = warc_format.encode_header(
        "HTTP/1.1 200 OK",
        {"Content-Type": "text/html; charset=utf-8", "Content-Length": len(payload)},
    )
    if original is None:
        return warc_format.encode_compressed_record(
            fields, http_header + payload, level
        )
    fields |= {
        "WARC-Profile": _REVISIT_PROFILE,
        "WARC-Refers-To": _format_record_id(original),
    }
    return warc_format.encode_compressed_record(fields, http_header, level)


def _resolve_filesystem_path(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Spark URI, which is not percent-encoded, to an Arrow filesystem and path."""
    return fs.FileSystem.from_uri(quote(uri, safe="/:@"))


def _write_file(directory: str, filename: str, chunks: Iterator[bytes]) -> None:
    if (first_chunk := next(chunks, None)) is None:
        return
    filesystem, directory = _resolve_filesystem_path(directory)
    filesystem.create_dir(directory)
    temp_path = f"{directory}/.{uuid.uuid4().hex}.draft"
    try:
        with filesystem.open_output_stream(temp_path) as stream:
            for chunk in itertools.chain([first_chunk], chunks):
                stream.write(chunk)
        filesystem.move(temp_path, f"{directory}/{filename}")
    finally:
        if filesystem.get_file_info(temp_path).is_file:
            filesystem.delete_file(temp_path)


def _read_split(
    path: str, length: int, start: int, split_bytes: int
) -> Iterator[pa.RecordBatch]:
    filesystem, file_path = _resolve_filesystem_path(path)
    end = min(start + split_bytes, length)
    rows = []
    buffered_bytes = 0
    with io.BufferedReader(filesystem.open_input_file(file_path), 2**20) as archive:
        try:
            for record in warc_format.read_records_in_range(
                archive, length, start, end
            ):
                rows.append(_record_to_row(path, record))
                buffered_bytes += len(record.block) + record.end - record.offset
                if buffered_bytes >= _BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)
                    rows, buffered_bytes = [], 0
        except DamagedArchiveError as error:
            raise DamagedArchiveError(f"{path}: {error}") from error
    yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)


def _record_to_row(path: str, record: Record) -> dict:
    headers, (http_headers, payload) = record.headers, record.message()
    is_revisit = headers.get("warc-type") == "revisit"
    declared_digest = (
        headers.get("warc-payload-digest", "").removeprefix("sha1:") or None
    )
    return {
        "path": path,
        "offset": record.offset,
        "record_type": headers.get("warc-type"),
        "record_id": headers.get("warc-record-id"),
        "target_uri": headers.get("warc-target-uri"),
        "headers": headers,
        "http_headers": http_headers,
        "payload": payload,
        "payload_digest": (
            declared_digest if is_revisit else warc_format.payload_digest(payload)
        ),
    }
