"""Helpers that let corpus operators run vectorized code inside Spark tasks with bounded memory."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from itertools import chain, groupby, pairwise
from operator import itemgetter
from uuid import uuid4

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shelfcast.llm.arrays import mix64, pack_binary, find_run_offsets, slice_by_weight

# Vectorized code needs tens of bytes per byte of text, and is fastest when that working set fits in the CPU cache.
PIECE_BYTES = 1 << 19
# Per-row overhead added to the text size, so that chunks of very short texts are also bounded.
_ROW_BYTES = 128
# The JVM and each worker hold several copies of a batch and retain that memory. Spark's default batch size is 64 MB.
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 5 << 20
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_STRIPE_VALUES = 1 << 14
_FILTER_BITS_PER_KEY = 32
_MAX_FILTER_BITS = 1 << 26


def text_column(name: str) -> Column:
    """Cast a column to valid UTF-8, substituting the replacement character for invalid byte sequences."""
    return F.make_valid_utf8(F.col(name).cast("string"))


def slice_text_batch(
    texts: pa.Array, chunk_bytes: int = PIECE_BYTES
) -> Iterator[slice]:
    """Split a batch into slices of about `chunk_bytes`, without splitting any individual text."""
    return slice_by_weight(
        pc.binary_length(texts).fill_null(0).to_numpy() + _ROW_BYTES, chunk_bytes
    )


def annotate(
    docs: DataFrame,
    text_col: str,
    compute_fields: Callable[[pa.Array], Sequence],
    schema: str,
    chunk_bytes: int = PIECE_BYTES,
) -> DataFrame:
    """Add the columns in `schema`, replacing any with the same names. Only the text column leaves the JVM.

    `compute_fields` takes an array of texts and returns one array per field.
    """
    _set_default_batch_size(docs)
    struct_type = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(struct_type)

    @F.arrow_udf(struct_type)
    def annotate_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for chunk in slice_text_batch(texts, chunk_bytes):
                yield _to_record_batch(
                    compute_fields(texts[chunk]), arrow_schema
                ).to_struct_array()
            pa.default_memory_pool().release_unused()

    # Mark the UDF nondeterministic so that filtering on an output field does not make Catalyst evaluate it twice.
    return with_struct_fields(
        docs,
        annotate_batches.asNondeterministic()(text_column(text_col)),
        struct_type.names,
    )


def with_struct_fields(
    df: DataFrame, struct: Column, names: Sequence[str]
) -> DataFrame:
    """Compute a struct once and add its fields as columns, replacing any with the same names."""
    temp_col = temp_column_name()
    return (
        df.withColumn(temp_col, struct)
        .withColumns({name: F.col(temp_col)[name] for name in names})
        .drop(temp_col)
    )


def temp_column_name() -> str:
    """Generate a temporary column name that cannot collide with the caller's columns."""
    return f"_{uuid4().hex}"


def first_n_per_group(
    df: DataFrame, keys: Sequence[str], order_by: str, n: int
) -> DataFrame:
    """Return the first `n` rows of each group. Each task applies the limit locally before the shuffle."""
    rank_col = temp_column_name()
    ranked = df.withColumn(
        rank_col, F.row_number().over(Window.partitionBy(*keys).orderBy(order_by))
    )
    return ranked.where(F.col(rank_col) <= n).drop(rank_col)


def map_texts(
    df: DataFrame,
    transform: Callable[[pa.RecordBatch], Sequence],
    schema: str,
    chunk_bytes: int = PIECE_BYTES,
) -> DataFrame:
    """Map chunks of rows, sized by their `text` column, to any number of rows matching `schema`."""
    _set_default_batch_size(df)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def transform_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in slice_text_batch(batch["text"], chunk_bytes):
                yield _to_record_batch(transform(batch[chunk]), arrow_schema)

    return df.mapInArrow(transform_partition, schema)


def map_groups(
    df: DataFrame,
    key: str,
    transform: Callable[[pa.RecordBatch], Sequence],
    schema: str,
) -> DataFrame:
    """Group by an integer `key` and map each group to rows matching `schema`. The caller must bound group sizes.

    Unlike `applyInArrow`, this transfers many groups per batch, which matters when most have only two or three rows.
    """
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def transform_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        pending = []
        for batch in batches:
            batch = pa.concat_batches([*pending, batch])
            groups = [
                batch[start:end]
                for start, end in pairwise(find_run_offsets(batch[key].to_numpy()))
            ]
            pending = groups[-1:]
            if len(groups) > 1:
                yield pa.concat_batches(
                    [
                        _to_record_batch(transform(group), arrow_schema)
                        for group in groups[:-1]
                    ]
                )
        for group in pending:
            yield _to_record_batch(transform(group), arrow_schema)

    return (
        df.repartition(key)
        .sortWithinPartitions(key)
        .mapInArrow(transform_partition, schema)
    )


def stream_batches(
    df: DataFrame,
    transform: Callable[[Iterable[pa.RecordBatch]], Iterable[dict]],
    schema: str,
) -> DataFrame:
    """Apply `transform` to each partition's batches, buffering the rows it yields into batches matching `schema`."""
    _set_default_batch_size(df)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def transform_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer, size = [], 0
        for row in transform(batches):
            buffer.append(row)
            size += sum(
                len(value) if isinstance(value, (str, bytes, list)) else _ROW_BYTES
                for value in row.values()
            )
            if size >= _BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(buffer, arrow_schema)
                buffer, size = [], 0
        if buffer:
            yield pa.RecordBatch.from_pylist(buffer, arrow_schema)

    return df.mapInArrow(transform_partition, schema)


def stream_rows(
    df: DataFrame, transform: Callable[[dict], Iterable[dict]], schema: str
) -> DataFrame:
    """Flat-map each row to rows matching `schema`. Best suited to a small number of large rows."""
    return stream_batches(
        df,
        lambda batches: chain.from_iterable(map(transform, _iter_rows(batches))),
        schema,
    )


def stream_groups(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    transform: Callable[[Iterator[dict]], Iterable[dict]],
    schema: str,
) -> DataFrame:
    """Stream each group's rows through `transform`, sorted ascending by `order_by` with nulls first.

    Groups can be any size, because Spark's sort spills to disk and only one batch is held in memory at a time.
    """
    # Spark 4.1 skips repartitioning by the raw keys after a union whose inputs are already partitioned by them, and may
    # then coalesce each input differently, which splits groups. Repartitioning by the key hash forces a shuffle.
    partitioned = df.repartition(F.xxhash64(*keys))
    return stream_sorted_groups(
        partitioned.sortWithinPartitions(*keys, *order_by), keys, transform, schema
    )


def stream_sorted_groups(
    df: DataFrame,
    keys: Sequence[str],
    transform: Callable[[Iterator[dict]], Iterable[dict]],
    schema: str,
) -> DataFrame:
    """Like `stream_groups`, for input that the caller has just partitioned and sorted by `keys`."""

    def transform_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
        return chain.from_iterable(
            transform(group)
            for _, group in groupby(_iter_rows(batches), itemgetter(*keys))
        )

    return stream_batches(df, transform_partition, schema)


@contextmanager
def passing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Temporarily make Spark delete shuffle files when an action ends, instead of waiting for garbage collection.

    A sequence of steps that each materialize their result then only needs disk space for the largest step.
    """
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, True)
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def aggregate_array_sum(
    df: DataFrame,
    accumulate: Callable[[np.ndarray, pa.RecordBatch], None],
    shape: tuple[int, ...],
    dtype: type = np.float64,
) -> np.ndarray:
    """Sum a fixed-shape array over all rows. `accumulate` adds a batch to the task's partial sum in place.

    Partial sums are merged in stripes on the executors, so the driver collects one array regardless of task count.
    """
    _set_default_batch_size(df)
    size = int(np.prod(shape))
    stripe_offsets = np.append(np.arange(0, size, _STRIPE_VALUES), size)
    schema = "start long, total binary"

    def sum_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(shape, dtype)
        for batch in batches:
            accumulate(total, batch)
        if total.any():
            yield pa.record_batch(
                {
                    "start": stripe_offsets[:-1],
                    "total": pack_binary(total.ravel(), stripe_offsets),
                }
            )

    def sum_stripes(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = {}
        for batch in batches:
            for start, partial_sum in zip(batch["start"].to_pylist(), batch["total"]):
                totals[start] = totals.get(start, dtype(0)) + np.frombuffer(
                    partial_sum.as_buffer(), dtype
                )
        for start, total in totals.items():
            yield pa.record_batch({"start": [start], "total": [total.tobytes()]})

    result = np.zeros(size, dtype)
    for start, total in (
        df.mapInArrow(sum_partition, schema)
        .repartition("start")
        .mapInArrow(sum_stripes, schema)
        .collect()
    ):
        result[start : start + _STRIPE_VALUES] = np.frombuffer(total, dtype)
    return result.reshape(shape)


def bloom_prefilter(df: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Drop most rows whose integer `key` is not in the materialized `keys_df`, so a join shuffles fewer wide rows.

    Uses a Bloom filter of at most 8 MB. If that is too small for the keys, it only raises the false positive rate.
    """
    n_bits = min(_FILTER_BITS_PER_KEY * (keys_df.count() + 1), _MAX_FILTER_BITS)

    def get_bit_indices(keys: pa.Array) -> np.ndarray:
        return mix64(keys.fill_null(0).to_numpy().astype(np.uint64)) % n_bits

    def set_bits(bitmap: np.ndarray, batch: pa.RecordBatch) -> None:
        bitmap[get_bit_indices(batch[key])] = True

    bits = np.packbits(
        aggregate_array_sum(keys_df.select(key), set_bits, (n_bits,), np.bool_),
        bitorder="little",
    )

    @F.arrow_udf("boolean")
    def might_contain(keys: pa.Array) -> pa.Array:
        byte_index, bit_offset = np.divmod(get_bit_indices(keys), 8)
        return pa.array(bits[byte_index] >> bit_offset & 1 == 1)

    return df.where(might_contain.asNondeterministic()(key))


def _set_default_batch_size(df: DataFrame) -> None:
    """Set the session's Arrow batch size unless it is already configured. This does not affect results."""
    if df.sparkSession.conf.get(_BATCH_SETTING, None) is None:
        df.sparkSession.conf.set(_BATCH_SETTING, _BATCH_BYTES)


def _iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    return chain.from_iterable(batch.to_pylist() for batch in batches)


def _to_record_batch(columns: Sequence, schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(list(columns), schema=schema)
