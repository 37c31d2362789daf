"""Shared helpers for corpus operators: text selection, Arrow batch processing and sampling."""

import io
import zipfile
from collections.abc import Callable, Iterator
from importlib.resources import files
from importlib.resources.abc import Traversable
from weakref import WeakSet

import pyarrow as pa
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    inline,
    lit,
    make_valid_utf8,
    pmod,
    struct,
    transform,
    xxhash64,
)
from pyspark.sql.types import StructType

from netlapse.llm.arrays import split_batches_by_bytes
from netlapse.operators.joins import broadcast_if_small
from netlapse.sources.paths import SharedPath
from netlapse.sources.scratch import materialize, new_scratch_path

WHITESPACE_PATTERN = r"[\x20\x09-\x0D]"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_contexts_with_library: WeakSet[SparkContext] = WeakSet()


def select_texts(documents: DataFrame, *extra_columns: Column | str) -> DataFrame:
    """Select `doc_id` as a long, `text` with nulls as empty strings, and any extra columns."""
    text = coalesce(col("text").cast("string"), lit("")).alias("text")
    return documents.select(
        col("doc_id").cast("long").alias("doc_id"), text, *extra_columns
    )


def select_utf8_texts(documents: DataFrame) -> DataFrame:
    """Apply `select_texts` and replace invalid UTF-8 with U+FFFD so the text is safe to decode."""
    return select_texts(documents).withColumn("text", make_valid_utf8("text"))


def select_texts_with_row_struct(
    documents: DataFrame, *extra_columns: Column | str
) -> DataFrame:
    """Apply `select_texts`, nesting the original columns in `row` to avoid name collisions."""
    return select_texts(documents, struct("*").alias("row"), *extra_columns)


def exclude_doc_ids(rows: DataFrame, excluded: DataFrame) -> DataFrame:
    """Anti-join `rows` with `excluded` on `doc_id`. Rows with a null ID are kept."""
    excluded_ids = broadcast_if_small(materialize(excluded.select("doc_id")))
    return rows.join(
        excluded_ids, rows["doc_id"] == excluded_ids["doc_id"], "left_anti"
    )


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once per row, however often `body` references it.

    Spark may inline a plain projected column into a lambda and recompute it per element.
    """
    return transform(array(value), lambda bound: body(bound))[0]


def with_columns_evaluated_once(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add columns through a generator so Spark does not inline them into each filter and lambda."""
    aliased_columns = (column.alias(name) for name, column in columns.items())
    return rows.select("*", inline(array(struct(*aliased_columns))))


def map_batches(
    df: DataFrame,
    batch_fn: Callable[[pa.RecordBatch], dict[str, object]],
    schema: StructType | str,
    sized_by: str = "text",
) -> DataFrame:
    """Map small Arrow batches to named output columns with `batch_fn`, without a shuffle."""
    prepare_workers(df.sparkSession)

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            pa.record_batch(batch_fn(batch))
            for batch in split_batches_by_bytes(batches, sized_by)
        )

    return df.mapInArrow(map_partition, schema)


def prepare_workers(spark: SparkSession) -> None:
    """Limit the Arrow batch size and ship this library so executors can run its NumPy code.

    An executor and its Python worker each hold a few copies of an Arrow batch, which can be 64 MB
    by default. A lower limit is set unless the session already configures one.
    """
    if spark.conf.get(_ARROW_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_CONF, "2m")
    if spark.sparkContext not in _contexts_with_library:
        _ship_library_to_executors(spark)
        _contexts_with_library.add(spark.sparkContext)


def _ship_library_to_executors(spark: SparkSession) -> None:
    zip_buffer = io.BytesIO()
    package = __name__.partition(".")[0]
    with zipfile.ZipFile(zip_buffer, "w") as archive:
        for name, source in _iter_source_files(files(package), package):
            archive.writestr(name, source)
    path = f"{new_scratch_path(spark, package)}.zip"
    SharedPath(spark, path).create(zip_buffer.getvalue())
    SharedPath(spark, path).remove_on_exit()
    spark.sparkContext.addPyFile(path)


def _iter_source_files(
    directory: Traversable, prefix: str
) -> Iterator[tuple[str, bytes]]:
    for entry in directory.iterdir():
        if entry.is_dir():
            yield from _iter_source_files(entry, f"{prefix}/{entry.name}")
        elif entry.name.endswith(".py"):
            yield f"{prefix}/{entry.name}", entry.read_bytes()


def uniform(*columns: Column | str) -> Column:
    """Return a deterministic pseudo-random value in [0, 1) by hashing the given columns."""
    return pmod(xxhash64(*columns), 2**53) / 2**53


def balanced_sample(rows: DataFrame, label_column: str, max_rows: int) -> DataFrame:
    """Sample at most `max_rows` rows, roughly balanced across the non-null labels.

    Sampling uses a hash of `doc_id`, so it is independent of partitioning. The result is ordered
    by the sampling key.
    """
    label_counts = materialize(
        rows.dropna(subset=[label_column])
        .groupBy(label_column)
        .agg(count("*").alias("size"))
    )
    rows_per_label = max_rows / max(label_counts.count(), 1)
    sample_key = uniform("doc_id") * col("size")
    sampled = rows.join(broadcast_if_small(label_counts), label_column).where(
        sample_key < rows_per_label
    )
    return sampled.orderBy(sample_key, "doc_id").limit(max_rows).drop("size")
