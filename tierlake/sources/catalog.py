"""Register stored tables in Spark's catalog so that they can be queried without this library.

Each entry is a view over an external table that registers only the active partition directories. Each version
gets its own external table, and replacing the view switches all readers to it atomically.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from itertools import batched

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from tierlake.functions.columns import quoted

_PARTITIONS_PER_STATEMENT = 500


def normalize_identifier(name: str) -> str:
    """Hex-escape characters outside ``[a-z0-9_]`` so that names stay valid and distinguishable in any catalog."""
    return re.sub(r"[^a-z0-9_]", lambda match: f"_{ord(match[0]):x}_", name)


def _sql_literal(text: str | None) -> str:
    return (
        "NULL"
        if text is None
        else "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
    )


@dataclass(frozen=True)
class CatalogEntry:
    """The catalog entry for ``namespace.table``. Operations are metadata-only and never modify data files."""

    spark: SparkSession
    namespace: str
    table: str

    @property
    def name(self) -> str:
        """The qualified name to pass to ``spark.table``."""
        return self._qualified("")

    def version(self) -> int:
        """Return the published version, or 0 if the entry is not registered."""
        catalog = self.spark.catalog
        return (
            int(catalog.getTable(self.name).description.split()[-1])
            if catalog.tableExists(self.name)
            else 0
        )

    def publish(
        self,
        version: int,
        location: str,
        file_format: str,
        schema: StructType,
        partition_columns: Sequence[str],
        partitions: Iterable[Sequence[str | None]],
    ) -> None:
        """Point the view at ``partitions`` under ``location``, each given as its values of ``partition_columns``."""
        previous_version = self.version()
        external_table = self._qualified(f"__v{version}")
        hidden_columns = [
            f"{quoted(name)} string"
            for name in partition_columns
            if name not in schema.names
        ]
        self.spark.sql(f"CREATE SCHEMA IF NOT EXISTS {quoted(self.namespace)}")
        self.spark.sql(
            f"""CREATE TABLE IF NOT EXISTS {external_table} ({", ".join([schema.toDDL(), *hidden_columns])}) USING {quoted(file_format)}
                PARTITIONED BY ({", ".join(map(quoted, partition_columns))}) LOCATION {_sql_literal(location)}"""
        )
        for batch in batched(partitions, _PARTITIONS_PER_STATEMENT):
            specs = (
                ", ".join(
                    map(
                        "{} = {}".format,
                        map(quoted, partition_columns),
                        map(_sql_literal, values),
                    )
                )
                for values in batch
            )
            self.spark.sql(
                f"ALTER TABLE {external_table} ADD IF NOT EXISTS {' '.join(f'PARTITION ({spec})' for spec in specs)}"
            )
        columns = ", ".join(map(quoted, schema.names))
        view_clause = f"{self.name} COMMENT 'tierlake version {version}'"
        self.spark.sql(
            f"CREATE OR REPLACE VIEW {view_clause} AS SELECT {columns} FROM {external_table}"
        )
        self._forget(previous_version)

    def withdraw(self) -> None:
        """Drop the view and its external table if the entry is registered."""
        if current_version := self.version():
            self.spark.sql(f"DROP VIEW {self.name}")
            self._forget(current_version)

    def _forget(self, version: int) -> None:
        self.spark.sql(f"DROP TABLE IF EXISTS {self._qualified(f'__v{version}')}")

    def _qualified(self, suffix: str) -> str:
        return f"{quoted(self.namespace)}.{quoted(normalize_identifier(self.table) + suffix)}"
