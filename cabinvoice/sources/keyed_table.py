"""A versioned Parquet table that supports batch upserts and deletes."""

from collections.abc import Collection, Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, max_by, pmod, struct, xxhash64
from pyspark.sql.types import StructType

from cabinvoice.operators.joins import broadcast_if_small, null_safe_join
from cabinvoice.session import checkpoint
from cabinvoice.settings import ROWS_PER_PART
from cabinvoice.sources import folders
from cabinvoice.sources.tables import create_empty_df

DELETED_COLUMN = "_deleted"

_PARTITION_COLUMN = "part"
_CHANGES, _SNAPSHOT = "changes", "snapshot_of_"


class _TableState(NamedTuple):
    """The partition count, latest snapshot path per partition (if any), and later change logs."""

    parts: int
    snapshots: dict[int, str]
    changes: list[str]


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table with one row per key, stored as snapshots plus per-version change logs.

    Snapshots are hash-partitioned by the keys, or by the subset in `spread_by`. A batch reads only
    the partitions containing its keys and writes only changed rows. Writes are idempotent per
    version, so replaying a batch is safe. After `snapshot_every` versions, the affected partitions
    are compacted into a new snapshot, and the superseded folders are no longer read.
    Null is a valid key. Concurrent writers are not supported.
    """

    spark: SparkSession
    path: str
    schema: StructType
    keys: Sequence[str]
    snapshot_every: int = 16
    spread_by: Sequence[str] = ()

    def version(self) -> int | None:
        """Return the latest committed version, or None for a new table."""
        return next((version for version, _ in self._folders()), None)

    def has_version(self, version: int) -> bool:
        latest_version = self.version()
        return latest_version is not None and latest_version >= version

    def initialize(self, df: DataFrame) -> None:
        """Write `df` as version 0, unless the table is already initialized."""
        if self.version() is None:
            df = checkpoint(
                df.select(*self.schema.names, lit(False).alias(DELETED_COLUMN))
            )
            self._write_snapshot(df, 0, self._parts_for(df))

    def upsert(self, changes_df: DataFrame, version: int) -> None:
        """Upsert one row per key, deleting keys whose optional `_deleted` column is true."""
        is_deleted = (
            col(DELETED_COLUMN) if DELETED_COLUMN in changes_df.columns else lit(False)
        )
        metadata_cols = is_deleted.alias(DELETED_COLUMN), lit(version).cast(
            "long"
        ).alias("_version")
        folders.write_if_incomplete(
            changes_df.select(*self.schema.names, *metadata_cols),
            self._folder(version, _CHANGES),
        )
        state = self._state(version + 1)
        if len(state.changes) >= self.snapshot_every:
            self._compact(state, version)

    def plus(self, deltas_df: DataFrame, version: int) -> DataFrame:
        """For each key in `deltas_df`, return its deltas added to the values before `version`."""
        deltas_df = checkpoint(deltas_df)
        existing_df = self.read(before=version, matching=deltas_df.select(*self.keys))
        sum_exprs = [
            F.sum(name).alias(name)
            for name in deltas_df.columns
            if name not in self.keys
        ]
        return (
            existing_df.select(*deltas_df.columns)
            .union(deltas_df)
            .groupBy(*self.keys)
            .agg(*sum_exprs)
        )

    def read(
        self, before: int | None = None, matching: DataFrame | None = None
    ) -> DataFrame:
        """Return the current rows, or the rows as they were just before version `before`.

        `matching` filters by key and must contain the key columns, or at least those in
        `spread_by`. It is used for partition pruning and is applied before any shuffle.
        """
        state = self._state(before)
        partition_ids = state.snapshots.keys()
        if matching is not None and (state.snapshots or state.changes):
            matching = broadcast_if_small(matching)
            partition_ids = self._touched(matching, state.parts)
        return (
            self._rows(state, partition_ids, matching)
            .filter(~col(DELETED_COLUMN))
            .drop(DELETED_COLUMN)
        )

    def _rows(
        self,
        state: _TableState,
        partition_ids: Collection[int],
        matching: DataFrame | None = None,
    ) -> DataFrame:
        """Merge the partitions' non-deleted snapshot rows with the latest change for every key."""
        paths = [
            folder
            for partition_id, folder in state.snapshots.items()
            if partition_id in partition_ids
        ]
        snapshot_df = (
            self._scan(paths, matching).filter(~col(DELETED_COLUMN)).drop("_version")
        )
        if not state.changes:
            return snapshot_df
        changes_df = self._scan(state.changes, matching)
        value_cols = [name for name in self.schema.names if name not in self.keys]
        latest_df = (
            changes_df.groupBy(*self.keys)
            .agg(
                max_by(struct(*value_cols, DELETED_COLUMN), "_version").alias("_latest")
            )
            .select(*self.keys, "_latest.*")
        )
        return null_safe_join(
            snapshot_df, changes_df.select(*self.keys), self.keys, "anti"
        ).unionByName(latest_df)

    def _scan(self, paths: list[str], matching: DataFrame | None = None) -> DataFrame:
        schema = (
            StructType([*self.schema])
            .add(DELETED_COLUMN, "boolean")
            .add("_version", "long")
        )
        if not paths:
            return create_empty_df(self.spark, schema)
        reader = self.spark.read.schema(schema).option("recursiveFileLookup", True)
        df = reader.parquet(*map(folders.literal, paths))
        return (
            df
            if matching is None
            else null_safe_join(df, matching, matching.columns, "semi")
        )

    def _compact(self, state: _TableState, version: int) -> None:
        """Merge changes into the affected partitions, or repartition the table if they are too big.

        The changes' tombstones stay in the new snapshot, so an emptied partition still has a folder.
        """
        affected_partitions = self._touched(self._scan(state.changes), state.parts)
        df = self._rows(state, affected_partitions)
        num_partitions = state.parts
        if self._parts_for(df) > 2 * len(affected_partitions):
            full_df = self._rows(state, state.snapshots.keys())
            if (required_partitions := self._parts_for(full_df)) >= 2 * num_partitions:
                df, num_partitions = full_df, required_partitions
        self._write_snapshot(df, version, num_partitions)

    def _write_snapshot(self, df: DataFrame, version: int, num_partitions: int) -> None:
        df = df.withColumn(_PARTITION_COLUMN, self._part(num_partitions)).repartition(
            _PARTITION_COLUMN
        )
        folders.write_if_incomplete(
            df,
            self._folder(version, f"{_SNAPSHOT}{num_partitions}"),
            [_PARTITION_COLUMN],
        )

    def _parts_for(self, df: DataFrame) -> int:
        return df.count() // ROWS_PER_PART.get(self.spark) + 1

    def _part(self, num_partitions: int) -> Column:
        key_cols = (
            col(key).cast(self.schema[key].dataType)
            for key in self.spread_by or self.keys
        )
        return pmod(xxhash64(*key_cols), lit(num_partitions))

    def _touched(self, keys_df: DataFrame, num_partitions: int) -> set[int]:
        if num_partitions == 1:
            return {0}
        return {
            partition_id
            for (partition_id,) in keys_df.select(self._part(num_partitions))
            .distinct()
            .collect()
        }

    def _folder(self, version: int, kind: str) -> str:
        return f"{self.path}/{version:010d}-{kind}"

    def _folders(self) -> Iterator[tuple[int, str]]:
        """Yield the version and kind of each committed folder, newest first."""
        names = folders.iter_completed_subdirs(self.spark, self.path)
        return (
            (int(version), kind)
            for version, kind in (name.split("-") for name in names)
        )

    def _state(self, before: int | None) -> _TableState:
        """Build the state by scanning versions newest first until every partition has a snapshot."""
        num_partitions = 0
        snapshots = {}
        change_paths = []
        for version, kind in self._folders():
            folder = self._folder(version, kind)
            if (before is not None and version >= before) or (
                num_partitions and kind == _CHANGES
            ):
                continue
            if kind == _CHANGES:
                change_paths.append(folder)
                continue
            num_partitions = num_partitions or int(kind.removeprefix(_SNAPSHOT))
            if kind != f"{_SNAPSHOT}{num_partitions}":
                break
            for partition_id in folders.list_partition_values(
                self.spark, folder, _PARTITION_COLUMN
            ):
                snapshots.setdefault(
                    int(partition_id), f"{folder}/{_PARTITION_COLUMN}={partition_id}"
                )
            if len(snapshots) == num_partitions:
                break
        return _TableState(num_partitions or 1, snapshots, change_paths)
