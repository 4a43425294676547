"""Lookup joins that use a broadcast join for small tables and a salted join otherwise."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    ceil,
    coalesce,
    col,
    desc,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
    spark_partition_id,
)
from pyspark.sql.types import (
    ArrayType,
    AtomicType,
    BinaryType,
    DataType,
    StringType,
    StructType,
)

from cabinvoice.functions.numbers import total
from cabinvoice.session import checkpoint, checkpoint_with_metrics
from cabinvoice.settings import BROADCAST_BYTES, ROWS_PER_SHARD

# Caps the broadcast list of hot keys. Any key beyond the cap accounts for less than
# 1 / _MAX_HOT_KEYS of the rows and is joined without salting.
_MAX_HOT_KEYS = 10_000

_CACHED_ROWS_PER_TASK = 4_000_000


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join on `keys`, treating nulls as equal. Keeps the left side's key columns."""
    right_keys = {key: f"_right_{key}" for key in keys}
    conditions = [
        col(key).eqNullSafe(col(right_key)) for key, right_key in right_keys.items()
    ]
    return left.join(right.withColumnsRenamed(right_keys), conditions, how).drop(
        *right_keys.values()
    )


def estimate_row_bytes(rows: DataFrame) -> Column:
    """Estimate each row's broadcast size: a header, 8 bytes per value and variable-length data."""
    sizes = (
        _estimate_value_bytes(col(field.name), field.dataType) for field in rows.schema
    )
    return sum(sizes, lit(8).cast("long"))


def _estimate_value_bytes(value: Column, data_type: DataType) -> Column | int:
    if isinstance(data_type, (StringType, BinaryType)):
        return 8 + coalesce(octet_length(value), lit(0))
    if isinstance(data_type, AtomicType):
        return 8
    if isinstance(data_type, StructType):
        return 16 + sum(
            _estimate_value_bytes(value[field.name], field.dataType)
            for field in data_type
        )
    if isinstance(data_type, ArrayType):
        header_bytes = lit(24).cast("long")
        array_bytes = aggregate(
            value,
            header_bytes,
            lambda acc, x: acc + _estimate_value_bytes(x, data_type.elementType),
        )
        return coalesce(array_bytes, header_bytes)
    raise TypeError(f"Cannot measure values of type {data_type.simpleString()}")


def _materialize_and_check_size(table: DataFrame) -> tuple[DataFrame, bool]:
    checkpointed_df, metrics = checkpoint_with_metrics(
        table, bytes=total(estimate_row_bytes(table))
    )
    return checkpointed_df, metrics["bytes"] <= BROADCAST_BYTES.get(table.sparkSession)


def broadcast_if_small(table: DataFrame) -> DataFrame:
    """Checkpoint `table` and add a broadcast hint if its size is within the broadcast threshold."""
    checkpointed_df, is_small = _materialize_and_check_size(table)
    return broadcast(checkpointed_df) if is_small else checkpointed_df


class _HotKeySalter:
    """Salts each hot key across a number of shards proportional to its row count.

    `counts` has two columns: the key and its row count.
    """

    def __init__(self, counts: DataFrame):
        self._key, count_col = counts.columns
        num_shards = ceil(col(count_col) / ROWS_PER_SHARD.get(counts.sparkSession))
        hot_keys_df = counts.select(self._key, num_shards.alias("_shards")).filter(
            col("_shards") > 1
        )
        self._hot = checkpoint(
            hot_keys_df.orderBy(desc("_shards")).limit(_MAX_HOT_KEYS)
        )

    def scatter(self, rows: DataFrame) -> DataFrame:
        """Salt rows by input partition ID, so shard assignment is stable across task retries."""
        return self._with_shard(rows, pmod(spark_partition_id(), col("_shards")))

    def replicate(self, table: DataFrame) -> DataFrame:
        return self._with_shard(table, explode(sequence(lit(0), col("_shards") - 1)))

    def _with_shard(self, rows: DataFrame, shard: Column) -> DataFrame:
        joined_df = null_safe_join(
            rows, broadcast(self._hot), [self._key], "left"
        ).fillna({"_shards": 1})
        return joined_df.withColumn("_shard", shard).drop("_shards")


def salted_join(
    rows: DataFrame, table: DataFrame, key: str, how: str, count: str | None = None
) -> DataFrame:
    """Shuffle-join `rows` to a materialized `table` with few rows per key, salting hot keys.

    `count` optionally names a column of `table` holding each key's frequency in `rows`, which
    avoids an extra scan of `rows` to find the hot keys.
    """
    salter = _HotKeySalter(
        table.select(key, count) if count else rows.groupBy(key).count()
    )
    return (
        salter.scatter(rows)
        .join(salter.replicate(table), [key, "_shard"], how)
        .drop("_shard")
    )


class LookupTable:
    """A table with one row per key, checkpointed and sized once for reuse across joins.

    It is broadcast if it is small, and otherwise joined by `salted_join` with the given `count`.
    """

    def __init__(self, table: DataFrame, key: str, count: str | None = None):
        self._key, self._count = key, count
        self.table, self._is_small = _materialize_and_check_size(table)

    def attach(self, rows: DataFrame, how: str = "left") -> DataFrame:
        if self._is_small:
            return rows.join(broadcast(self.table), self._key, how)
        return salted_join(rows, self.table, self._key, how, self._count)


class RepeatedJoin:
    """Caches rows that an iterative algorithm repeatedly joins to a few changing values per key.

    The rows are shuffled once. If the values fit in a broadcast, the rows are partitioned by
    `next_key`, the downstream aggregation key, so iterations need no shuffle. Otherwise they are
    partitioned and sorted by salted key, and the join shuffles only the values.
    Use as a context manager to unpersist the cached rows on exit.
    """

    def __init__(self, rows: DataFrame, key: str, next_key: str, numbers_per_key: int):
        spark = rows.sparkSession
        bytes_per_key = estimate_row_bytes(rows.select(key)) + 8 * numbers_per_key
        total_bytes, row_count = (
            rows.groupBy(key).count().agg(total(bytes_per_key), total("count")).first()
        )
        self._key, self._next_key = key, next_key
        if total_bytes <= BROADCAST_BYTES.get(spark):
            self._salt = None
            partition_cols = [next_key]
        else:
            self._salt = _HotKeySalter(rows.groupBy(key).count())
            rows = self._salt.scatter(rows)
            partition_cols = [key, "_shard"]
        # AQE does not resize cached partitions, so set the partition count explicitly.
        num_partitions = max(
            spark.sparkContext.defaultParallelism, row_count // _CACHED_ROWS_PER_TASK
        )
        self._tasks = num_partitions
        self._rows = (
            rows.repartition(num_partitions, *partition_cols)
            .sortWithinPartitions(*partition_cols)
            .persist()
        )

    def join(self, values_df: DataFrame) -> DataFrame:
        if self._salt is None:
            return self._rows.join(broadcast(values_df), self._key)
        return self._rows.join(
            self._salt.replicate(values_df), [self._key, "_shard"]
        ).drop("_shard")

    def join_grouped(self, values_df: DataFrame, *columns: Column | str) -> DataFrame:
        """Join and select `next_key` and `columns`, partitioned for a window over `next_key`."""
        joined_df = self.join(values_df).select(self._next_key, *columns)
        return (
            joined_df
            if self._salt is None
            else joined_df.repartition(self._tasks, self._next_key)
        )

    def __enter__(self) -> "RepeatedJoin":
        return self

    def __exit__(self, *_) -> None:
        self._rows.unpersist()
