"""Field mappings for mainframe files: the order, COBOL picture clause and Spark type of each field."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Collection, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, explode, isnotnull, lit

from tierlake.functions.mainframe import Picture
from tierlake.sources.extracts import CSV_DIALECT
from tierlake.sources.small_lists import collect_bounded, create_local_df
from tierlake.sources.table import StoredTable

MAPPING_TABLE = "field_mapping"
MAPPING_SCHEMA = "vsam_file_name string, vsam_field_name string, col_order int, cobol_data_type string, spark_data_type string"


class Field(NamedTuple):
    """A field definition for a mainframe file."""

    name: str
    order: int
    picture: str | None
    type_name: str | None

    @property
    def storage(self) -> Picture:
        """The field's storage layout in a binary record."""
        if self.picture is None:
            raise ValueError(
                f"field {self.name!r} has no picture, so later fields cannot be located"
            )
        return Picture.of(self.picture)


def fields_from_types(types_by_name: Mapping[str, str]) -> list[Field]:
    """Build text field definitions from an ordered mapping of names to Spark types."""
    return [
        Field(name, order, None, type_name)
        for order, (name, type_name) in enumerate(types_by_name.items(), 1)
    ]


def build_mapping_df(
    spark: SparkSession, fields_by_file: Mapping[str, Sequence[Field]]
) -> DataFrame:
    """Build a mapping DataFrame for files whose fields are declared in code."""
    rows = [
        (file_name, *field)
        for file_name, fields in fields_by_file.items()
        for field in fields
    ]
    return create_local_df(spark, rows, MAPPING_SCHEMA)


def read_mapping_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a mapping CSV using the declared schema. Empty strings become null; malformed records raise an error."""
    return (
        spark.read.schema(MAPPING_SCHEMA)
        .options(**CSV_DIALECT, mode="FAILFAST")
        .csv(path)
    )


def extract_control_mapping(control_df: DataFrame) -> DataFrame:
    """Explode the control table's ``field_mapping`` arrays into mapping rows."""
    entries_df = control_df.select(
        concat("target_schema", lit("_"), "target_table").alias("vsam_file_name"),
        explode("field_mapping").alias("entry"),
    )
    return entries_df.filter(isnotnull("entry")).select("vsam_file_name", "entry.*")


def write_mapping_if_absent(table: StoredTable, mapping_df: DataFrame) -> bool:
    """Write the mapping to ``table`` unless the table already exists. Return True if written."""
    if table.exists:
        return False
    table.replace(mapping_df)
    return True


def get_fields_by_file(
    mapping_df: DataFrame, file_names: Collection[str]
) -> dict[str, list[Field]]:
    """Return each requested file's distinct fields in column order, skipping those without a name or position."""
    valid_df = mapping_df.filter(col("vsam_file_name").isin(list(file_names))).filter(
        "trim(vsam_field_name) != '' AND col_order IS NOT NULL"
    )
    fields_by_file = defaultdict(set)
    for file_name, *field_values in collect_bounded(valid_df, "mapped fields"):
        fields_by_file[file_name].add(Field(*field_values))
    return {
        name: sorted(fields, key=lambda field: (field.order, str(field)))
        for name, fields in fields_by_file.items()
    }
