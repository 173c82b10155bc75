"""Input table reader for the text processing jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tierlake.sources.files import escape_glob


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read all columns of ``<name>.parquet`` from ``data_dir``. The jobs expect these tables and columns:

    - ``documents``: doc_id, text, lang, source, n_chars
    - ``labels``, for a subset of the documents: doc_id, quality (0 or 1), toxic (0 or 1)
    - ``benchmark``: item_id, text
    - ``pages``: page_id, url, html
    """
    return spark.read.parquet(escape_glob(f"{data_dir}/{name}.parquet"))
