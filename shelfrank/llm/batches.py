"""Helpers for applying vectorized functions to a DataFrame in Arrow batches of bounded size."""

import ctypes
import gc
import pickle
import sys
from collections.abc import Callable, Iterable, Iterator, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shelfrank.llm.arrays import bounded_slices, run_offsets
from shelfrank.llm.columns import unique_column_name

# Maximum bytes of text a task processes at once, unless a single text exceeds it.
CHUNK_BYTES = 1 << 20
_BATCH_BYTES = 4_000_000

# One array or list per column of a schema.
Columns = Sequence[Sequence]


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to a few chunks, unless the session already configures a limit.

    Spark's default is much larger, and each task holds several copies of a batch in off-heap
    memory, which is limited on executors.
    """
    config_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    if spark.conf.get(config_key, None) is None:
        spark.conf.set(config_key, _BATCH_BYTES)


def arrow_schema(schema: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(schema))


def as_bytes(texts: pa.Array) -> list[bytes]:
    """Return texts as UTF-8 bytes, on which `split`, `strip` and `lower` are ASCII-only."""
    return texts.cast(pa.large_binary()).to_pylist()


def text_chunks(texts: pa.Array, max_bytes: int = CHUNK_BYTES) -> Iterator[slice]:
    """Group non-null texts into slices of at most `max_bytes`, never splitting a single text."""
    return bounded_slices(pc.binary_length(texts).to_numpy(), max_bytes)


def annotate(
    df: DataFrame,
    inputs: Sequence[Column],
    func: Callable[..., Columns],
    schema: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Add or replace the columns in `schema` without a shuffle.

    `func` receives one Arrow array per input, the first of which must hold texts, and returns one
    row per input row. The other columns stay in the JVM, where they can be pruned and filtered.
    """
    fields = arrow_schema(schema)

    def process_chunks(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        _release_memory()
        for batch in batches:
            for chunk in text_chunks(batch.field(0), chunk_bytes):
                yield _to_batch(func(*batch[chunk].flatten()), fields).to_struct_array()

    temp_col = unique_column_name(df, "computed")
    udf_result = F.arrow_udf(process_chunks, schema)(F.struct(*inputs))
    # The explode blocks predicate pushdown, which would otherwise evaluate the UDF twice.
    result_df = df.select("*", F.explode(F.array(udf_result)).alias(temp_col))
    return result_df.withColumns(
        {field: F.col(temp_col)[field] for field in fields.names}
    ).drop(temp_col)


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Apply `mapInArrow` with a function that yields plain columns instead of record batches."""
    fields = arrow_schema(schema)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        _release_memory()
        for columns in func(batches):
            yield _to_batch(columns, fields)

    return df.mapInArrow(process_batches, schema)


def map_groups(
    df: DataFrame,
    key: str,
    func: Callable[[pa.RecordBatch], Iterable[Columns]],
    schema: str,
    order: Sequence[str] = (),
) -> DataFrame:
    """Apply `func` to batches of complete groups, sorted by the integer `key` and then by `order`.

    Unlike `applyInArrow`, this has no per-group call overhead, which matters when most groups have
    two rows. The caller must ensure that group sizes are bounded.
    """
    partitioned_df = df.repartition(key).sortWithinPartitions(key, *order)

    def process_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in _align_batches_to_groups(batches, key):
            yield from func(batch)

    return map_batches(partitioned_df, process_groups, schema)


def broadcast_with_class(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast an object of bounded size with its class, so executors don't need the package.

    Each Python worker deserializes the object once and reuses it across tasks.
    """
    return spark.sparkContext.broadcast(_CloudpickleWrapper(value))


class _CloudpickleWrapper:
    def __init__(self, value: object):
        self._value = value

    def __reduce__(self):
        return pickle.loads, (cloudpickle.dumps(self._value),)


def _release_memory() -> None:
    """Release memory left by earlier tasks in this worker, such as models from finished stages.

    Vectorized code rarely triggers garbage collection, and both the Arrow memory pool and malloc
    retain freed memory.
    """
    gc.collect()
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        trim(0)


def _to_batch(columns: Columns, fields: pa.Schema) -> pa.RecordBatch:
    arrays = [
        pa.array(column, field.type)
        for column, field in zip(columns, fields, strict=True)
    ]
    return pa.RecordBatch.from_arrays(arrays, schema=fields)


def _align_batches_to_groups(
    batches: Iterator[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Yield complete groups, buffering each batch's last group in case the next continues it."""
    pending = None
    for batch in batches:
        if pending is not None:
            batch = pa.concat_batches([pending, batch])
        last_group_start = run_offsets(batch[key].to_numpy())[-2]
        if last_group_start:
            yield batch.slice(0, last_group_start)
        pending = batch.slice(last_group_start)
    if pending is not None:
        yield pending
