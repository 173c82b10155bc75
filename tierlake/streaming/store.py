"""Streaming sinks: tables in bronze, silver and gold namespaces, each with its own checkpoint."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tierlake.functions.columns import quoted
from tierlake.session import scoped_settings
from tierlake.sources.files import Folder
from tierlake.sources.table import StoredTable

# Micro-batch input limits for stages whose output does not depend on batch boundaries.
# They bound the amount of data reprocessed after a restart.
BATCH_BYTES = 32 << 30
BATCH_RECORDS = 100_000_000

_MERGED_AT_ONCE = 32


class StreamTable(NamedTuple):
    """The layer and name of a streaming sink table."""

    layer: str
    name: str


@dataclass(frozen=True)
class StreamStore:
    """Manage the tables and checkpoints of a set of streaming queries under ``root``.

    ``prefix`` is prepended to namespace names to isolate environments that share a catalog. By default,
    queries process all available data and the write methods block until they terminate. With ``live``,
    the methods return immediately and the queries keep running. Both modes resume from the checkpoint.
    """

    spark: SparkSession
    root: str
    prefix: str = ""
    live: bool = False

    def read(self, table: StreamTable) -> DataFrame:
        """Read the rows appended to a table so far, even if it is not registered in this session's catalog."""
        if not self.spark.catalog.tableExists(self._catalog_name(table)):
            return self.spark.read.parquet(self._path(table))
        self.spark.catalog.refreshTable(self._catalog_name(table))
        return self.spark.table(self._catalog_name(table))

    def stream(self, table: StreamTable, batch_bytes: int | None = None) -> DataFrame:
        """Read a table as a streaming source for the next stage. By default, any backlog is read in one micro-batch."""
        options = {"maxBytesPerTrigger": batch_bytes} if batch_bytes else {}
        return self.spark.readStream.options(**options).table(self._catalog_name(table))

    def stored(self, table: StreamTable) -> StoredTable:
        """Return a ``StoredTable`` for ``each_batch`` handlers, which, unlike ``append``, can also update rows."""
        return StoredTable(self.spark, self._path(table))

    def append(
        self,
        stream_df: DataFrame,
        table: StreamTable,
        settings: Mapping[str, str] | None = None,
    ) -> StreamingQuery:
        """Append a stream to a catalog table exactly once, creating the namespace and the table if absent."""
        create_schema_sql = f"CREATE SCHEMA IF NOT EXISTS {quoted(self.prefix + table.layer)} LOCATION :location"
        self.spark.sql(
            create_schema_sql, {"location": f"{self._folder.path}/{table.layer}"}
        )
        self._folder.make(f"{table.layer}/{table.name}")
        writer = (
            self._writer(stream_df, table)
            .format("parquet")
            .option("path", self._path(table))
        )
        return self._run(
            lambda: writer.toTable(self._catalog_name(table)), settings or {}
        )

    def each_batch(
        self,
        stream_df: DataFrame,
        table: StreamTable,
        handler: Callable[[DataFrame, int], None],
    ) -> StreamingQuery:
        """Call ``handler`` with each micro-batch and its ID. The last batch may be replayed after a restart."""
        return self._run(self._writer(stream_df, table).foreachBatch(handler).start, {})

    @cached_property
    def _folder(self) -> Folder:
        """The root folder with an absolute path, since the catalog resolves relative paths against its warehouse."""
        return Folder(self.spark, self.root)

    def _catalog_name(self, table: StreamTable) -> str:
        return f"{quoted(self.prefix + table.layer)}.{quoted(table.name)}"

    def _path(self, table: StreamTable) -> str:
        return f"{self._folder.path}/{table.layer}/{table.name}"

    def _writer(self, stream_df: DataFrame, table: StreamTable) -> DataStreamWriter:
        writer = stream_df.writeStream.option(
            "checkpointLocation", f"{self.root}/checkpoints/{table.layer}/{table.name}"
        )
        return writer if self.live else writer.trigger(availableNow=True)

    def _run(
        self, start_query: Callable[[], StreamingQuery], settings: Mapping[str, str]
    ) -> StreamingQuery:
        # A query copies the session config on start, so the overrides can then be reverted for other jobs.
        with scoped_settings(self.spark, settings):
            query = start_query()
        if not self.live:
            query.awaitTermination()
        return query


def build_batch_metadata(batch_id: int) -> dict[str, int]:
    """Build the table metadata that records the last committed batch ID."""
    return {"batch": batch_id}


def is_batch_committed(table: StoredTable, batch_id: int) -> bool:
    """Return whether the batch is already committed to the table, to detect replays after a restart."""
    return table.notes.get("batch", -1) >= batch_id


def append_batch(
    table: StoredTable,
    batch_df: DataFrame,
    batch_id: int,
    get_metadata: Callable[[], dict] = dict,
) -> None:
    """Append a micro-batch unless it is already committed.

    Every 32 batches are compacted, as are every 32 compacted outputs, so the table's directory count grows
    logarithmically with the number of batches.
    """
    if not is_batch_committed(table, batch_id):
        count = table.notes.get("batch_count", 0) + 1
        table.append(
            batch_df,
            lambda: {
                **build_batch_metadata(batch_id),
                "batch_count": count,
                **get_metadata(),
            },
        )
        while count % _MERGED_AT_ONCE == 0:
            table.merge_newest(_MERGED_AT_ONCE)
            count //= _MERGED_AT_ONCE
