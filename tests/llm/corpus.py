"""Small corpora for testing the text operators. All text is synthetic."""

from __future__ import annotations

import random
import re
from collections import Counter
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tierlake.sources.small_lists import create_local_df

_SYLLABLES = [
    "an",
    "be",
    "ció",
    "da",
    "en",
    "für",
    "go",
    "hi",
    "ju",
    "ka",
    "le",
    "mo",
    "ñu",
    "or",
    "ß",
    "ti",
]

_EDGE_CASE_CHARACTERS = (
    "ÄÖ İ \N{KELVIN SIGN}\N{NO-BREAK SPACE}x\N{EM SPACE}y \N{GRINNING FACE} \x00 \x1f z"
)
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\r\x0b\x0c",
    "One",
    "Two words",
    _EDGE_CASE_CHARACTERS,
    "a\n\na\n \na",
]

# Names that the operators use for their own output and intermediate columns.
CONFLICTING_COLUMN_NAMES = """kept removed key _key _fields _ranges _pieces _place _more _draw _source _distribution row copy rate
    score count fingerprint contaminated item_ids n_words label block anchor start end id""".split()


def generate_text(seed: int, num_words: int) -> str:
    """Generate sentences of synthetic words, where shorter words are more frequent."""
    rng = random.Random(seed)
    separators = [" "] * 16 + [", ", ". ", ". ", ".\n"]
    parts = (
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 3))) + rng.choice(separators)
        for _ in range(num_words)
    )
    return "".join(parts).strip()


def lower_ascii(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def with_edge_case_rows(texts: Iterable[str | None]) -> list[tuple]:
    """Enumerate the texts and append edge-case texts, a duplicate row, a duplicate id and two rows with null ids."""
    rows = list(enumerate([*texts, *EDGE_CASE_TEXTS]))
    return [
        *rows,
        rows[0],
        (1, generate_text(901, 90)),
        (None, generate_text(902, 90)),
        (None, None),
    ]


def documents(spark: SparkSession, rows: Sequence[tuple]) -> DataFrame:
    return create_local_df(spark, rows, "doc_id long, text string")


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: lit("mine") for name in [*CONFLICTING_COLUMN_NAMES, "a.b"]}
    )


def collect_row_counts(df: DataFrame, *columns: str) -> Counter:
    """Collect the given columns as a multiset of tuples, converting list values to tuples."""
    return Counter(
        tuple(tuple(value) if isinstance(value, list) else value for value in row)
        for row in df.select(*columns).collect()
    )
