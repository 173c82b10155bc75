"""DataFrame helpers shared by the text operators."""

from __future__ import annotations

from collections.abc import Callable, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    explode,
    isnotnull,
    least,
    lit,
    sequence,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tierlake.functions.columns import evaluate_once
from tierlake.llm.texts import TextBatch, iter_text_batches
from tierlake.session import get_shuffle_partitions

Columns = Mapping[str, np.ndarray | pa.Array | list]

# Chunk size for splitting the copies of one row across tasks.
COPIES_PER_TASK = 10_000


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    name = f"_{name}"
    while name in existing_names:
        name += "_"
    return name


def document_join_key(id_col: str, text_col: str) -> Column:
    """Build a compact, non-null join key that distinguishes documents even when ids are null or duplicated."""
    # Make the hash nullable to match its stored schema. Otherwise joins would cast the key and add a shuffle.
    return F.struct(
        col(id_col).alias("id"),
        when(isnotnull(text_col), xxhash64(text_col)).alias("text_hash"),
    )


def packed(docs: DataFrame, **columns: str) -> DataFrame:
    """Pack each row into a ``row`` struct to avoid name collisions, and select the aliased ``columns`` alongside it."""
    return docs.select(
        F.struct("*").alias("row"),
        *[col(name).alias(alias) for alias, name in columns.items()],
    )


def expand_struct(df: DataFrame, struct: Column) -> DataFrame:
    """Evaluate an expensive struct once and expand its fields into columns, replacing any with the same name."""
    struct_col = unique_column_name(df, "fields")
    df = df.withColumn(struct_col, evaluate_once(struct))
    return df.withColumns(
        {
            field: col(struct_col)[field]
            for field in df.schema[struct_col].dataType.names
        }
    ).drop(struct_col)


def map_text_batches(
    text: Column | str, schema: str, batch_fn: Callable[[TextBatch], Columns]
) -> Column:
    """Apply ``batch_fn`` to bounded text batches and return a struct column. Only the text is sent to Python."""
    struct_type = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(struct_type)

    @arrow_udf(struct_type)
    def apply_batch_fn(column: pa.Array) -> pa.Array:
        batches = [
            pa.record_batch(dict(batch_fn(texts)), arrow_schema)
            for _, texts in iter_text_batches(column)
        ]
        return pa.concat_batches(batches).to_struct_array()

    return apply_batch_fn(text)


def sample_labelled_docs(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str,
    max_rows: int,
    id_col: str,
    text_col: str,
) -> DataFrame:
    """Sample up to ``max_rows`` labelled documents by id hash, returning the id, binary label and text of each.

    Null ids and null labels are dropped. Duplicate ids are reduced to one row with the maximum label and text.
    """
    binary_labels = labels.select(
        col(id_col).alias("id"),
        col(label_col).cast("boolean").cast("int").alias("label"),
    )
    labels_by_id = (
        binary_labels.dropna().groupBy("id").agg(F.max("label").alias("label"))
    )
    sampled_labels = labels_by_id.join(
        docs.select(col(id_col).alias("id")).distinct(), "id"
    )
    sampled_labels = sampled_labels.orderBy(xxhash64("id"), "id").limit(max_rows)
    texts = docs.select(col(id_col).alias("id"), col(text_col).alias("text"))
    return (
        texts.join(broadcast(sampled_labels), "id")
        .groupBy("id", "label")
        .agg(F.max("text").alias("text"))
    )


def replicate_rows(df: DataFrame, count_col: str, most: float) -> DataFrame:
    """Replicate each row ``count_col`` times, overwriting that column with a zero-based copy index.

    ``most`` is an upper bound on the counts. If it is large, each row's copies are split into chunks and
    repartitioned before they are exploded, to avoid skew.
    """
    count, start = col(count_col), lit(0)
    df, start_col = df.where(count > 0), unique_column_name(df, "first_copy")
    if most > COPIES_PER_TASK:
        start = col(start_col)
        df = df.withColumn(
            start_col, explode(sequence(lit(0), count - 1, lit(COPIES_PER_TASK)))
        )
        df = df.repartition(get_shuffle_partitions(df.sparkSession))
    copy_indices = sequence(start, least(count, start + COPIES_PER_TASK) - 1)
    return df.withColumn(count_col, explode(copy_indices)).drop(start_col)
