"""Read source extracts, each a file or directory named after its table and format, e.g. ``<name>.parquet``."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tierlake.sources.files import Folder, escape_glob
from tierlake.sources.schemas import SCHEMAS
from tierlake.sources.table import TableNotFoundError

# Standard CSV with a header: quotes are escaped by doubling, and whitespace and line breaks are preserved.
# Multiline CSV is not splittable, so a large extract should be delivered as a directory of many files.
CSV_DIALECT = {
    "header": "true",
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


@dataclass(frozen=True)
class ExtractReader:
    """Reads extracts by name, in any of Spark's file formats.

    Set ``hybrid_calendar`` for Parquet from legacy writers that use the Julian calendar for dates before 1582.
    """

    spark: SparkSession
    folder: str
    file_format: str = "parquet"
    hybrid_calendar: bool = False

    def read(self, name: str) -> DataFrame:
        """Read an extract using its declared schema, which avoids schema inference."""
        reader = self.spark.read.options(**self._options()).schema(SCHEMAS[name])
        return reader.load(
            escape_glob(f"{self.folder}/{self._file_name(name)}"), self.file_format
        )

    def read_as_delivered(self, name: str) -> DataFrame:
        """Read any extract using the schema of its files, so that columns added upstream are preserved."""
        if "/" in name or not Folder(self.spark, self.folder).has(
            self._file_name(name)
        ):
            raise TableNotFoundError(f"there is no extract {name!r} in {self.folder}")
        reader = self.spark.read.options(**self._options())
        return reader.load(
            escape_glob(f"{self.folder}/{self._file_name(name)}"), self.file_format
        )

    def stream(self, name: str, batch_bytes: int | None = None) -> DataFrame:
        """Stream an extract from the start using its declared schema. By default, the backlog is one micro-batch."""
        rate_limit = {"maxBytesPerTrigger": batch_bytes} if batch_bytes else {}
        reader = self.spark.readStream.options(**self._options(), **rate_limit).schema(
            SCHEMAS[name]
        )
        # The file source rejects a plain path to a single file, but accepts it as a single-item glob.
        return reader.load(
            f"{escape_glob(str(self.folder))}/{{{self._file_name(name)}}}",
            self.file_format,
        )

    def _file_name(self, name: str) -> str:
        return f"{name}.{self.file_format}"

    def _options(self) -> dict[str, str]:
        if self.file_format == "csv":
            return CSV_DIALECT
        rebase_mode = "LEGACY" if self.hybrid_calendar else "CORRECTED"
        return {"datetimeRebaseMode": rebase_mode, "int96RebaseMode": rebase_mode}
