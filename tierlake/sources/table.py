"""Versioned tables with snapshot reads and atomic commits.

A job can overwrite a table while reading it, and an interrupted job leaves the table intact.
Spark's built-in overwrite deletes the old files before writing the new ones. Here Spark writes plain
partitioned files to a new folder, and a small manifest file, created last, lists the folders that
make up the table::

    <table>/data/tierlake_write=w1f3/dt_sid=20240304/part-*.parquet
    <table>/versions/0000000002.json

External readers access the table by its name in the Spark catalog.
"""

from __future__ import annotations

import json
from bisect import bisect_left
from collections import Counter
from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import asdict, dataclass, field
from typing import Any, NamedTuple
from urllib.parse import quote, unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from tierlake.functions.columns import quoted
from tierlake.sources.catalog import CatalogEntry
from tierlake.sources.files import (
    Folder,
    escape_glob,
    make_unique_path,
    remove_if_owned,
)
from tierlake.sources.small_lists import collect_bounded, create_local_df

# Partition column values, as the strings Spark uses in folder names.
Partition = tuple[str | None, ...]
CommitMetadata = Mapping[str, Any] | Callable[[], Mapping[str, Any]] | None

# Spark treats the write directory as an extra partition column, so this column name is reserved.
_WRITE_ID_COLUMN = "tierlake_write"
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


class TableNotFoundError(LookupError):
    """Raised when a job references a table that does not exist."""


class Snapshot(NamedTuple):
    """A point-in-time view of a table's rows, with its partition columns."""

    rows: DataFrame
    partition_by: Sequence[str] = ()


@dataclass(frozen=True)
class _Manifest:
    version: int = 0
    schema: dict | None = None
    partition_by: list[str] = field(default_factory=list)
    folders: list[str] = field(default_factory=list)
    notes: dict = field(default_factory=dict)
    file_format: str = "parquet"


def _parse_path_values(folder: str) -> Partition:
    values = (segment.partition("=")[2] for segment in folder.split("/"))
    return tuple(
        None if value == _NULL_PARTITION else unquote(value) for value in values
    )


def _parse_partition(folder: str) -> Partition:
    return _parse_path_values(folder)[1:]


def _get_write_dir(folder: str) -> str:
    return folder.partition("/")[0]


def escape_folder_name(name: str) -> str:
    """Escape a name from the manually maintained control table as one path segment, preventing path traversal."""
    return quote(name, safe=" &").replace(".", "%2E") or "%"


def rebalance_for_write(df: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    """Rebalance by the partition columns before writing. Spark splits large partitions and coalesces small ones."""
    return df.hint("rebalance", *map(quoted, partition_by)) if partition_by else df


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Reorder and cast columns to match ``schema``. Missing columns become null; extra ones raise ``ValueError``."""
    extra_columns = {name.lower() for name in df.columns} - {
        name.lower() for name in schema.names
    }
    if extra_columns:
        raise ValueError(f"the table has no columns {sorted(extra_columns)}")
    return df.to(schema.toNullable())


class StoredTable:
    """A handle to a versioned table with optimistic concurrency control.

    The handle sees the table as it was when opened, plus its own writes. If another writer has committed
    since then, a write fails with ``FileExistsError`` instead of overwriting that commit.

    The write methods share two options. ``notes`` is commit metadata, such as the last load applied, that
    is committed atomically with the data and persists until overwritten; a callable is evaluated after the
    data is written, so it can report metrics observed during the write. ``shuffle=False`` skips the
    rebalance for input that is already clustered by partition.

    ``file_format`` is the format used to create the table, and ``entry`` is a catalog entry updated on every commit.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        file_format: str = "parquet",
        entry: CatalogEntry | None = None,
    ):
        self.spark = spark
        self.path = path.rstrip("/")
        self.entry = entry
        self._folder = Folder(spark, self.path)
        self._first_format = file_format
        self.refresh()

    def refresh(self) -> None:
        """Load the latest manifest to pick up commits from other writers."""

        def is_missing(version: int) -> bool:
            return not self._folder.has(self._pointer_name(version))

        # Version numbers are contiguous, so exponential search finds the latest without a directory listing.
        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        latest_version = (
            bisect_left(range(upper_bound), True, upper_bound // 2 + 1, key=is_missing)
            - 1
        )
        self._pointer = (
            self._load(self._pointer_name(latest_version))
            if latest_version
            else _Manifest()
        )
        self._update_entry()

    @property
    def file_format(self) -> str:
        """The format of the data files."""
        return self._pointer.file_format if self.exists else self._first_format

    @property
    def exists(self) -> bool:
        """Whether the table has been created and not dropped since."""
        return self._pointer.schema is not None

    @property
    def schema(self) -> StructType:
        """The table schema, including partition columns, in read order."""
        if not self.exists:
            raise TableNotFoundError(f"there is no table at {self.path}")
        return StructType.fromJson(self._pointer.schema)

    @property
    def partition_by(self) -> list[str]:
        """The table's partition columns."""
        return list(self._pointer.partition_by)

    @property
    def partitions(self) -> set[Partition]:
        """The existing partitions. An unpartitioned table has the single partition ``()``."""
        return set(self._writes_per_partition())

    @property
    def version(self) -> int:
        """The current table version, equal to the number of commits."""
        return self._pointer.version

    @property
    def notes(self) -> Mapping[str, Any]:
        """The commit metadata accumulated up to the current version."""
        return self._pointer.notes

    def read(self, partitions: Collection[Partition] | None = None) -> DataFrame:
        """Read a snapshot of the table or of the given partitions. Later writes do not affect the result."""
        folders = self._pointer.folders
        return self._read(
            [
                name
                for name in folders
                if partitions is None or _parse_partition(name) in partitions
            ]
        )

    def partitions_of(self, df: DataFrame) -> set[Partition]:
        """Return the table partitions that the rows of ``df`` belong to."""
        if not self.partition_by:
            return {()}
        distinct_df = df.select(*self.partition_by).distinct()
        string_df = distinct_df.select(
            *[col(name).cast("string") for name in self.partition_by]
        )
        return {
            tuple(value or None for value in row)
            for row in collect_bounded(string_df, f"partitions of {self.path}")
        }

    def partitions_matching(
        self, df: DataFrame, keys: Collection[str]
    ) -> set[Partition]:
        """Return the existing partitions that may contain rows matching ``df`` on ``keys``."""
        existing = self.partitions
        return (
            existing & self.partitions_of(df)
            if existing and set(self.partition_by) <= set(keys)
            else existing
        )

    def create_if_absent(
        self, schema: StructType, partition_by: Sequence[str] = ()
    ) -> StoredTable:
        """Create an empty table if it does not exist."""
        if not self.exists:
            self._publish(schema, partition_by, [], None)
        return self

    def set_schema(self, schema: StructType) -> None:
        """Add or reorder columns without rewriting data files. New columns read as null for existing rows."""
        self._publish(schema, self.partition_by, self._pointer.folders, None)

    def annotate(self, notes: CommitMetadata) -> None:
        """Update the commit metadata without changing any data."""
        self._publish(self.schema, self.partition_by, self._pointer.folders, notes)

    def replace(
        self,
        df: DataFrame,
        partition_by: Sequence[str] = (),
        notes: CommitMetadata = None,
        shuffle: bool = True,
    ) -> StoredTable:
        """Create or replace the table with the data and schema of ``df`` and the given partitioning."""
        self._publish(
            df.schema, partition_by, self._write(df, partition_by, shuffle), notes
        )
        return self

    def append(
        self, df: DataFrame, notes: CommitMetadata = None, shuffle: bool = True
    ) -> None:
        """Append rows without reading or modifying existing data files."""
        self.rewrite((), df, notes, shuffle)

    def rewrite(
        self,
        partitions: Collection[Partition],
        df: DataFrame,
        notes: CommitMetadata = None,
        shuffle: bool = True,
    ) -> None:
        """Atomically drop ``partitions`` and append ``df``. Files in other partitions are left unchanged."""
        retained_folders = [
            name
            for name in self._pointer.folders
            if _parse_partition(name) not in partitions
        ]
        new_folders = self._write(
            conform_to_schema(df, self.schema), self.partition_by, shuffle
        )
        self._publish(
            self.schema, self.partition_by, retained_folders + new_folders, notes
        )

    def convert(self, file_format: str) -> None:
        """Rewrite the table in ``file_format`` unless it already uses that format."""
        if file_format != self.file_format:
            folders = self._write(self.read(), self.partition_by, False, file_format)
            self._publish(self.schema, self.partition_by, folders, None, file_format)

    def compact(self) -> None:
        """Compact the partitions that contain files from multiple writes."""
        write_counts = self._writes_per_partition()
        self._merge_folders(
            {
                name
                for name in self._pointer.folders
                if write_counts[_parse_partition(name)] > 1
            }
        )

    def merge_newest(self, num_writes: int) -> None:
        """Compact the files from the latest ``num_writes`` writes into a single write."""
        latest_writes = list(dict.fromkeys(map(_get_write_dir, self._pointer.folders)))[
            -num_writes:
        ]
        self._merge_folders(
            {
                name
                for name in self._pointer.folders
                if _get_write_dir(name) in latest_writes
            }
        )

    def drop(self) -> None:
        """Drop the table if it exists. Its data remains in storage and is listed by ``unused_folders``."""
        if self.exists:
            self._store(_Manifest(self.version + 1))

    def unused_folders(self) -> list[str]:
        """List data folders this version does not reference, for a retention policy to delete while no job runs."""
        active_folders = set(self._pointer.folders)
        active_writes = set(map(_get_write_dir, active_folders))
        all_writes = {
            name.removeprefix("data/")
            for name in self._folder.glob(f"data/{_WRITE_ID_COLUMN}=*")
        }
        superseded = {
            name
            for write in active_writes
            for name in self._leaves(write, self.partition_by)
        } - active_folders
        return sorted(
            f"{self.path}/data/{name}"
            for name in (all_writes - active_writes) | superseded
        )

    def free_superseded(self) -> list[str]:
        """Delete and return the ``unused_folders`` written by this process. Only safe once no reader needs them."""
        self.refresh()
        return [
            path for path in self.unused_folders() if remove_if_owned(self.spark, path)
        ]

    def _writes_per_partition(self) -> Counter[Partition]:
        return Counter(map(_parse_partition, self._pointer.folders))

    def _read(self, folders: Collection[str]) -> DataFrame:
        schema = self.schema
        paths = [escape_glob(f"{self.path}/data/{name}") for name in folders]
        if not paths:
            return create_local_df(self.spark, [], schema)
        return self.spark.read.load(
            paths, self.file_format, schema, basePath=f"{self.path}/data"
        ).to(schema)

    def _merge_folders(self, folders: Collection[str]) -> None:
        if folders:
            retained_folders = [
                name for name in self._pointer.folders if name not in folders
            ]
            df = self._read(folders).hint("rebalance", *map(quoted, self.partition_by))
            self._publish(
                self.schema,
                self.partition_by,
                retained_folders + self._write(df, self.partition_by, False),
                None,
            )

    def _write(
        self,
        df: DataFrame,
        partition_by: Sequence[str],
        shuffle: bool,
        file_format: str = "",
    ) -> list[str]:
        path = make_unique_path(f"{self.path}/data/{_WRITE_ID_COLUMN}=w")
        writer = (
            rebalance_for_write(df, partition_by) if shuffle else df
        ).write.partitionBy(*partition_by)
        writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false")
        writer.save(path, file_format or self.file_format)
        return self._leaves(path.rpartition("/")[2], partition_by)

    def _leaves(self, write_dir: str, partition_by: Sequence[str]) -> list[str]:
        pattern = "/".join(["data", write_dir, *["*=*"] * len(partition_by)])
        return [name.removeprefix("data/") for name in self._folder.glob(pattern)]

    def _publish(
        self,
        schema: StructType,
        partition_by: Sequence[str],
        folders: list[str],
        notes: CommitMetadata,
        file_format: str = "",
    ) -> None:
        merged_metadata = {
            **self.notes,
            **((notes() if callable(notes) else notes) or {}),
        }
        layout = (schema.toNullable().jsonValue(), list(partition_by), folders)
        self._store(
            _Manifest(
                self.version + 1,
                *layout,
                merged_metadata,
                file_format or self.file_format,
            )
        )

    def _store(self, manifest: _Manifest) -> None:
        if not self.version:
            self._folder.make("versions")
        self._folder.create_text(
            self._pointer_name(manifest.version), json.dumps(asdict(manifest))
        )
        self._pointer = manifest
        self._update_entry()

    def _update_entry(self) -> None:
        if self.entry and self.version and not self.exists:
            self.entry.withdraw()
        elif self.entry and self.entry.version() < self.version:
            table_spec = (
                f"{self._folder.path}/data",
                self.file_format,
                self.schema,
                [_WRITE_ID_COLUMN, *self.partition_by],
            )
            self.entry.publish(
                self.version,
                *table_spec,
                map(_parse_path_values, self._pointer.folders),
            )

    def _load(self, name: str) -> _Manifest:
        return _Manifest(**json.loads(self._folder.read_text(name)))

    @staticmethod
    def _pointer_name(version: int) -> str:
        return f"versions/{version:010d}.json"


@dataclass(frozen=True)
class Lakehouse:
    """A folder of stored tables, addressed by name.

    New tables are written in ``file_format``. If ``namespace`` is set, each table that is opened or written is also
    registered under its name in that schema of the Spark catalog.
    """

    spark: SparkSession
    root: str
    file_format: str = "parquet"
    namespace: str | None = None

    def table(self, name: str) -> StoredTable:
        """Return a handle to the named table, whether or not it exists."""
        entry = (
            CatalogEntry(self.spark, self.namespace, name) if self.namespace else None
        )
        return StoredTable(
            self.spark,
            f"{self.root}/{escape_folder_name(name)}",
            self.file_format,
            entry,
        )

    def find(self, name: str | None) -> Snapshot | None:
        """Return a snapshot of the named table, or None if it does not exist."""
        table = None if name is None else self.table(name)
        return (
            Snapshot(table.read(), table.partition_by)
            if table and table.exists
            else None
        )

    def tables(self) -> dict[str, StoredTable]:
        """Return the existing tables, keyed by name."""
        names = [
            unquote(match.partition("/")[0])
            for match in Folder(self.spark, self.root).glob("*/versions")
        ]
        return {name: table for name in names if (table := self.table(name)).exists}

    def register_views(self) -> list[str]:
        """Register each table as a temporary view of the same name for ``spark.sql``, and return the names."""
        tables = self.tables()
        for name, table in tables.items():
            table.read().createOrReplaceTempView(quoted(name))
        return list(tables)
