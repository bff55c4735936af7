"""Versioned Parquet tables with atomic commits per output folder.

Every run, wave or micro-batch writes new files under ``<table>/version=<id>/`` and then renames the single marker in
``_commits/``, which defines the range of visible versions. A job that fails before the rename has no visible effect.
A *full* commit supersedes all earlier versions; any other commit upserts by key. Obsolete files from earlier runs are
moved to a sibling archive folder, ``<folder>.replaced``, which the owner is responsible for cleaning up.

Only one writer per folder is supported at a time.
"""

import re
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, expr
from pyspark.sql.types import StructType

from waveframe.functions.arrow import array_columns
from waveframe.functions.columns import floor_div
from waveframe.operators.joins import broadcast_if_small, lookup_join, salted_join
from waveframe.sources.filesystem import Folder, NewFolder
from waveframe.sources.scratch import write_table

# Number of pages or time buckets per partition of a range-partitioned table.
_RANGE_LENGTH = 64
# Lookups of up to this many keys are pushed down to the scan as a filter.
_FILTER_KEYS = 1 << 14

# Use zstd: Snappy barely compresses arrays of times and positions, and published tables are stored long term.
_COMPRESSION_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "1",
}

_VERSION_FOLDER_PATTERN = re.compile(r"version=[0-9]{8}-[0-9a-f]{8}")
_COMMIT_MARKER_PATTERN = re.compile(r"([0-9]{8}-[0-9a-f]{8})\.since-([0-9]+)\.(.*)")


@dataclass(frozen=True)
class Table:
    """Definition of a table in a :class:`Store`.

    A table without a ``key`` is append-only. Otherwise, a commit replaces all earlier rows for the keys it wrote to
    the ``claims`` table, which defaults to this one. A separate ``claims`` table lets a commit delete a key's rows.
    For keys that are never null and may be heavily skewed, ``index`` names the integer column used for salting.
    History tables are range-partitioned on ``along``, the integer column giving the position within each record.
    """

    name: str
    schema: str
    key: Sequence[str] = ()
    claims: "Table | None" = None
    index: str | None = None
    along: str | None = None


class Commit(NamedTuple):
    """A folder's latest ``version`` and its first visible version number, ``since``."""

    version: str
    since: int
    label: str

    @property
    def number(self) -> int:
        return _number(self.version)

    @property
    def marker(self) -> str:
        return f"{self.version}.since-{self.since}.{self.label}"


class Snapshot:
    """A view of a folder's tables over a range of version numbers."""

    def __init__(self, spark: SparkSession, uri: str, numbers: range) -> None:
        self.spark = spark
        self.uri = uri
        self.numbers = numbers

    def read(self, table: Table, among: DataFrame | None = None) -> DataFrame:
        """Return the current rows, optionally semi-joined with ``among`` on its (key) columns."""
        data_versions = self._versions_with(table)
        claims_table = table.claims or table
        filter_keys = (
            _build_key_filter(among, table)
            if data_versions and among is not None
            else lambda df: df
        )
        df = filter_keys(self._scan(table, data_versions))
        claim_versions = (
            self._versions_with(claims_table) if table.key and data_versions else []
        )
        if newer_versions := [
            version for version in claim_versions if version > data_versions[0]
        ]:
            latest_versions_df = (
                filter_keys(self._scan(claims_table, newer_versions))
                .groupBy(*table.key)
                .agg(F.max("version").alias("version"))
            )
            df = _drop_superseded_rows(df, latest_versions_df, table)
        return df.drop("version", "range")

    def history(self, table: Table) -> DataFrame:
        """Return all rows since the last full commit, including superseded ones, with their ``version``."""
        return self._scan(table, self._versions_with(table)).drop("range")

    def _versions_with(self, table: Table) -> list[str]:
        all_versions = _list_versions(self.spark, self.uri, table.name)
        return [version for version in all_versions if _number(version) in self.numbers]

    def _scan(self, table: Table, versions: Sequence[str]) -> DataFrame:
        partition_schema = (
            "version string, range bigint" if table.along else "version string"
        )
        schema = f"{table.schema}, {partition_schema}"
        base_path = f"{self.uri}/{table.name}"
        if not versions:
            return self.spark.createDataFrame([], schema).limit(0)
        paths = [f"{base_path}/version={version}" for version in versions]
        return (
            self.spark.read.schema(schema).option("basePath", base_path).parquet(*paths)
        )


class Transaction(Snapshot):
    """An in-progress commit. It reads its own writes, which stay invisible to other readers until committed."""

    def __init__(self, store: "Store", commit: Commit) -> None:
        super().__init__(store.spark, store.uri, range(commit.since, commit.number + 1))
        self._store, self.version = store, commit.version

    def subfolder(self, name: str) -> str:
        """Return this commit's output path for the dataset ``name``, relative to the store."""
        return f"{name}/version={self.version}"

    def working_folder(self, name: str) -> NewFolder:
        """Create a folder in :meth:`subfolder` that is kept past the commit, until :meth:`Store.remove_working_folders`."""
        self._store.working_folders.append(
            NewFolder(self.spark, f"{self.uri}/{self.subfolder(name)}/work")
        )
        return self._store.working_folders[-1]

    def write(self, table: Table, df: DataFrame) -> DataFrame:
        """Write ``df`` to ``table`` in this commit and return the rows read back from storage."""
        folder = NewFolder(self.spark, f"{self.uri}/{self.subfolder(table.name)}")
        self._store.own_versions[folder.uri] = folder
        df = df.select(StructType.fromDDL(table.schema).names)
        if not table.along:
            return write_table(df, folder.uri, mode="append", **_COMPRESSION_OPTIONS)
        with_range_df = df.withColumn("range", floor_div(table.along, _RANGE_LENGTH))
        with_range_df = with_range_df.sortWithinPartitions(
            "range", "record_id", table.along
        )
        return write_table(
            with_range_df, folder.uri, ["range"], mode="append", **_COMPRESSION_OPTIONS
        ).drop("range")


class Store:
    """A folder of versioned tables and files on any Hadoop file system."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.uri = Folder(spark, path).uri
        self.archive = f"{self.uri}.replaced"
        # Folders created by this instance's commits. Nothing else is ever deleted.
        self.working_folders: list[NewFolder] = []
        self.own_versions: dict[str, NewFolder] = {}
        self._markers = Folder(spark, f"{self.uri}/_commits")
        self._is_swept = False

    def last_commit(self) -> Commit | None:
        # On file systems that implement rename as a copy, two markers can briefly coexist.
        if not (marker_names := self._markers.names()):
            return None
        if not (match := _COMMIT_MARKER_PATTERN.fullmatch(marker_names[-1])):
            raise ValueError(
                f"{self.uri} has the layout of an earlier release; run the job into a new folder"
            )
        return Commit(match[1], int(match[2]), match[3])

    def snapshot(self) -> Snapshot:
        latest = self.last_commit()
        return Snapshot(
            self.spark,
            self.uri,
            range(latest.since, latest.number + 1) if latest else range(0),
        )

    def read(self, table: Table) -> DataFrame:
        return self.snapshot().read(table)

    @contextmanager
    def commit(self, label: str, full: bool = False) -> Iterator[Transaction]:
        """Open a transaction and commit its writes if the block exits without an error."""
        previous = self.last_commit()
        number = previous.number + 1 if previous else 0
        commit = Commit(
            f"{number:08d}-{uuid.uuid4().hex[:8]}",
            previous.since if previous and not full else number,
            label,
        )
        if not self._is_swept:
            # Clean up failed attempts, which would otherwise become visible once their version number is committed.
            self._set_aside(
                self._version_folders(lambda version: _number(version) >= number)
            )
        self._is_swept = False
        yield Transaction(self, commit)
        if self.last_commit() != previous:
            self._set_aside(self._version_folders(commit.version.__eq__))
            raise RuntimeError(
                f"Another writer committed to {self.uri} in the meantime; nothing was published"
            )
        if previous:
            self._markers.rename(previous.marker, commit.marker)
        else:
            self._markers.touch(commit.marker)
        self._is_swept = True

    def compact(self, tables: Sequence[Table], label: str = "compact") -> None:
        """Rewrite the current rows as one full commit. ``tables`` must cover every dataset in the folder.

        Superseded versions are retained until the next compaction so that active readers have time to finish.
        """
        if missing := set(self._data_folders()) - {table.name for table in tables}:
            raise ValueError(
                f"Compacting {self.uri} would hide {', '.join(sorted(missing))}"
            )
        self.clear_retired()
        snapshot = self.snapshot()
        with self.commit(label, full=True) as txn:
            for table in tables:
                txn.write(table, _cluster_rows(snapshot.read(table), table))

    def pin(self, **settings: object) -> None:
        """Persist the settings that stored keys depend on, and raise if they differ on a later call."""
        folder = Folder(self.spark, f"{self.uri}/_settings")
        requested = ",".join(
            f"{name}={value}" for name, value in sorted(settings.items())
        )
        pinned = folder.names()
        if not pinned:
            folder.touch(requested)
        elif pinned != [requested]:
            raise ValueError(
                f"{self.uri} was written with {pinned[0]}, not {requested}"
            )

    def retired(self) -> list[str]:
        """List the version folders outside the current snapshot: superseded commits and failed attempts.

        Call this only while no job is writing, since an in-progress commit looks the same as a failed attempt.
        """
        visible_numbers = self.snapshot().numbers
        return self._version_folders(
            lambda version: _number(version) not in visible_numbers
        )

    def clear_retired(self) -> None:
        """Archive the :meth:`retired` folders. Those written by this instance are deleted instead."""
        self._set_aside(self.retired())

    def remove_working_folders(self) -> None:
        while self.working_folders:
            self.working_folders.pop().remove()

    def _set_aside(self, uris: Sequence[str]) -> None:
        for uri in uris:
            if uri in self.own_versions:
                self.own_versions.pop(uri).remove()
            else:
                Folder(self.spark, uri).move_into(
                    Folder(self.spark, f"{self.archive}/{uri.split('/')[-2]}")
                )

    def _version_folders(self, predicate: Callable[[str], bool]) -> list[str]:
        return [
            f"{self.uri}/{name}/version={version}"
            for name in self._data_folders()
            for version in filter(predicate, _list_versions(self.spark, self.uri, name))
        ]

    def _data_folders(self) -> list[str]:
        return [
            name
            for name in Folder(self.spark, self.uri).names()
            if not name.startswith("_")
        ]


def _build_key_filter(
    among: DataFrame, table: Table
) -> Callable[[DataFrame], DataFrame]:
    """Build a semi-join with ``among``. Small key sets are also pushed down to prune partitions and row groups."""
    key_columns = among.columns
    keys_df = among.dropna().distinct()
    keys = keys_df.limit(_FILTER_KEYS + 1).toArrow()

    def semi_join(df: DataFrame) -> DataFrame:
        if table.along and table.along not in key_columns:
            return salted_join(
                df, keys_df, key_columns, table.along, "left_semi"
            ).select(df.columns)
        lookup_df = broadcast_if_small(keys_df) if array_columns(df) else keys_df
        return df.join(lookup_df, key_columns, "left_semi").select(df.columns)

    def semi_join_with_pushdown(df: DataFrame) -> DataFrame:
        filter_values = {
            name: set(keys[name].to_pylist())
            for name in key_columns
            if pa.types.is_integer(keys[name].type)
        }
        if table.along in filter_values:
            filter_values["range"] = {
                value // _RANGE_LENGTH for value in filter_values[table.along]
            }
        for name, values in filter_values.items():
            df = df.filter(
                f"{name} IN ({', '.join(map(str, values))})" if values else "false"
            )
        lookup_df = among.sparkSession.createDataFrame(keys, keys_df.schema)
        return df.join(broadcast(lookup_df), key_columns, "left_semi").select(
            df.columns
        )

    return semi_join if len(keys) > _FILTER_KEYS else semi_join_with_pushdown


def _drop_superseded_rows(
    df: DataFrame, latest_versions_df: DataFrame, table: Table
) -> DataFrame:
    if table.index:
        joined_df = lookup_join(
            df,
            latest_versions_df.withColumnRenamed("version", "_newest"),
            table.key,
            table.index,
            "left",
        )
        return joined_df.filter("_newest IS NULL OR version >= _newest").select(
            df.columns
        )
    if array_columns(df):
        latest_versions_df = broadcast_if_small(latest_versions_df)
    superseded_sql = " AND ".join(
        [
            *(f"old.{key} <=> new.{key}" for key in table.key),
            "old.version < new.version",
        ]
    )
    return df.alias("old").join(
        latest_versions_df.alias("new"), expr(superseded_sql), "left_anti"
    )


def _cluster_rows(df: DataFrame, table: Table) -> DataFrame:
    sort_columns = (
        ["record_id", table.along]
        if table.along
        else [name for name in (*table.key, table.index) if name]
    )
    return (
        df.repartitionByRange(*sort_columns).sortWithinPartitions(*sort_columns)
        if sort_columns
        else df.hint("rebalance")
    )


def _list_versions(spark: SparkSession, uri: str, name: str) -> list[str]:
    folder_names = filter(
        _VERSION_FOLDER_PATTERN.fullmatch, Folder(spark, f"{uri}/{name}").names()
    )
    return [name.removeprefix("version=") for name in folder_names]


def _number(version: str) -> int:
    return int(version.partition("-")[0])
