"""Helpers for running NumPy and Arrow code on bounded DataFrame blocks and checkpointing results."""

import copy
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from itertools import pairwise
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, coalesce, lit, make_valid_utf8
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cabinvoice.llm.ragged import run_offsets
from cabinvoice.session import checkpoint, overridden

# Batch output: either a mapping of column names to values or a list of records.
BatchData = Mapping[str, Any] | list[dict]

BLOCK_BYTES = 2 << 20

# Fixed per-row overhead, so that blocks of empty strings are also bounded in size.
_ROW_BYTES = 256

_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

# Each batch is copied several times across JVM buffers and Python, so stay below the 64 MB default.
_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 8 << 20


def store(df: DataFrame) -> DataFrame:
    """Checkpoint `df` to the shared directory and let Spark clean up its upstream shuffle files."""
    with overridden(df.sparkSession, _SHUFFLE_CLEANUP_CONF):
        # Spark reads this setting when the DataFrame is created, not when it is executed.
        df = df.select("*")
    return checkpoint(df)


def checkpoint_with_total(df: DataFrame, amount: Column) -> tuple[DataFrame, int]:
    """Checkpoint `df` and sum `amount` in the same pass. Retries may inflate the sum."""
    observation = Observation()
    checkpointed_df = store(df.observe(observation, F.sum(amount).alias("total")))
    return checkpointed_df, observation.get.get("total") or 0


def sanitize_text(column: str) -> Column:
    """Replace nulls with empty strings and invalid UTF-8 sequences with U+FFFD."""
    return coalesce(make_valid_utf8(column), lit("")).alias(column)


def iter_block_bounds(values: pa.Array, block_bytes: int) -> Iterator[tuple[int, int]]:
    """Yield (start, end) row ranges of about `block_bytes` each. Values are never split."""
    sizes = (
        pc.binary_length(values).fill_null(0).to_numpy().astype(np.int64) + _ROW_BYTES
    )
    return pairwise(run_offsets((np.cumsum(sizes) - sizes) // block_bytes).tolist())


def iter_blocks(
    batches: Iterable[pa.RecordBatch], column: str, block_bytes: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start, end in iter_block_bounds(batch[column], block_bytes):
            yield batch[start:end]


def map_blocks(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], BatchData],
    schema: str,
    block_bytes: int = BLOCK_BYTES,
    column: str = "text",
) -> DataFrame:
    """Apply `func` to blocks of rows, each holding about `block_bytes` of `column` data."""
    _limit_arrow_batch_size()
    arrow_schema = _ddl_to_arrow_schema(schema)

    def process_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Use a copy so that any state cached between blocks is freed after the last block.
        local_func = copy.deepcopy(func)
        for block in iter_blocks(batches, column, block_bytes):
            yield _to_record_batch(local_func(block), arrow_schema)

    return df.mapInArrow(_with_memory_release(process_blocks), schema)


def map_texts(
    columns: Sequence[Column],
    func: Callable[..., BatchData],
    schema: str,
    block_bytes: int = BLOCK_BYTES,
    pinned: bool = False,
) -> Column:
    """Compute a struct per row by applying `func` to blocks of `columns`, text column first.

    Spark inlines the UDF into downstream filters on its result, which doubles both the work and
    the number of Python workers. Set `pinned` to prevent this by marking it nondeterministic.
    """
    _limit_arrow_batch_size()
    arrow_schema = _ddl_to_arrow_schema(schema)

    def process_texts(*arrays: pa.Array) -> pa.Array:
        with _release_memory_on_exit():
            results = [
                _to_record_batch(
                    func(*(array[start:end] for array in arrays)), arrow_schema
                )
                for start, end in iter_block_bounds(arrays[0], block_bytes)
            ]
        return pa.concat_batches(results).to_struct_array()

    udf = arrow_udf(process_texts, StructType.fromDDL(schema))
    return (udf.asNondeterministic() if pinned else udf)(*columns)


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    func: Callable[[pa.RecordBatch], BatchData],
    schema: str,
) -> DataFrame:
    """Apply `func` to each group of rows. The caller must bound the group size.

    Unlike with `applyInArrow`, small groups share Arrow batches, keeping per-group overhead low.
    """
    _limit_arrow_batch_size()
    arrow_schema = _ddl_to_arrow_schema(schema)

    def process_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        results, buffered_bytes = [], 0
        for group in _iter_sorted_groups(batches, keys):
            results.append(_to_record_batch(func(group), arrow_schema))
            buffered_bytes += results[-1].get_total_buffer_size() + _ROW_BYTES
            if buffered_bytes >= BLOCK_BYTES:
                yield pa.concat_batches(results)
                results, buffered_bytes = [], 0
        if results:
            yield pa.concat_batches(results)

    sorted_df = df.repartition(*keys).sortWithinPartitions(*keys)
    return sorted_df.mapInArrow(_with_memory_release(process_groups), schema)


def _iter_sorted_groups(
    batches: Iterator[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    current_key, parts = None, []
    for batch in batches:
        key_columns = [batch[key].to_numpy(zero_copy_only=False) for key in keys]
        for start, end in pairwise(run_offsets(*key_columns).tolist()):
            key = [column[start] for column in key_columns]
            if parts and key != current_key:
                yield pa.concat_batches(parts)
                parts = []
            current_key = key
            parts.append(batch[start:end])
    if parts:
        yield pa.concat_batches(parts)


def _limit_arrow_batch_size() -> None:
    """Cap the Arrow batch size for the rest of the session, unless a limit is already set."""
    conf = SparkSession.active().conf
    if conf.get(_BATCH_BYTES_KEY, None) is None:
        conf.set(_BATCH_BYTES_KEY, _BATCH_BYTES)


def _with_memory_release(
    func: Callable[[Iterator], Iterator],
) -> Callable[[Iterator], Iterator]:
    def wrapper(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with _release_memory_on_exit():
            yield from func(batches)

    return wrapper


@contextmanager
def _release_memory_on_exit() -> Iterator[None]:
    """Make Arrow share the system allocator with NumPy, and release unused memory on exit.

    Python workers are reused across tasks and would otherwise retain their peak memory while idle.
    """
    previous_pool = pa.default_memory_pool()
    system_pool = pa.system_memory_pool()
    pa.set_memory_pool(system_pool)
    try:
        yield
    finally:
        pa.set_memory_pool(previous_pool)
        previous_pool.release_unused()
        system_pool.release_unused()


def _ddl_to_arrow_schema(schema: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(schema))


def _to_record_batch(data: BatchData, arrow_schema: pa.Schema) -> pa.RecordBatch:
    if isinstance(data, list):
        return pa.RecordBatch.from_pylist(data, arrow_schema)
    return pa.RecordBatch.from_pydict(data, arrow_schema)
