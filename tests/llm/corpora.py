"""Small test corpora and helpers for building DataFrames from them."""

import random
from collections.abc import Iterable

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

Document = tuple[int | None, str | None]

# Column names that the operators use internally.
CLASHING_COLUMNS = (
    "key row repeat name block content document lot node spans ids kept failures n_words "
    "measured matches part text_hash"
).split()
_SYLLABLES = ("ba", "ne", "lo", "ri", "su", "té", "ka", "mi", "do", "ve")


def generate_prose(seed: int, n_words: int, vocabulary: int = 5000) -> str:
    """Generate synthetic text that passes the quality rules and shares no passage across seeds."""
    rng = random.Random(seed)

    def make_word(word_id: int) -> str:
        return "".join(_SYLLABLES[int(digit)] for digit in str(word_id))

    separators = [" "] * 12 + [", ", ". ", ".\n"]
    words = (
        make_word(rng.randrange(vocabulary)) + rng.choice(separators)
        for _ in range(n_words)
    )
    return "".join(words).rstrip()


def apply_random_edits(text: str, n_edits: int, seed: int) -> str:
    """Return the text with ``n_edits`` random word replacements or deletions."""
    rng, words = random.Random(seed), text.split(" ")
    for _ in range(n_edits):
        index = rng.randrange(len(words))
        words[index : index + 1] = rng.choice([[], [f"edit{rng.randrange(3)}"]])
    return " ".join(words)


EDGE_CASE_DOCUMENTS: list[Document] = [
    (1, None),
    (2, ""),
    (3, " \t\r\n\x0b\x0c"),
    (4, "x"),
    (5, "naïve 日本語 😀 \x00     ▁ ﻿ \x1c\x85 end"),
    (6, generate_prose(6, 80)),
    (6, generate_prose(6, 80)),
    (6, generate_prose(7, 80)),
    (None, generate_prose(6, 80)),
    (None, generate_prose(8, 80)),
    (None, None),
    (-(2**63), generate_prose(9, 60)),
    (2**63 - 2, generate_prose(9, 60).upper()),
    (10, generate_prose(10, 60_000)),
    (11, "z" * 70_000),
    (12, "z" * 300 + " " * 5000 + "zy" * 3000),
]


def documents(
    spark: SparkSession, rows: Iterable[Document], partitions: int = 3
) -> DataFrame:
    """Build a documents DataFrame with extra columns that collide with internal column names."""
    rows = list(rows)
    columns = {
        "doc_id": pa.array([doc_id for doc_id, _ in rows], pa.int64()),
        "text": pa.array([text for _, text in rows], pa.string()),
        "n_chars": pa.array(
            [text and len(text) or None for _, text in rows], pa.int64()
        ),
        "lang": pa.array([None] * len(rows), pa.string()),
        **{
            name: pa.array([name] * len(rows), pa.string()) for name in CLASHING_COLUMNS
        },
    }
    return spark.createDataFrame(pa.table(columns)).coalesce(partitions)


def load_sample_documents(data_dir: str) -> list[Document]:
    """Load ``(doc_id, text)`` pairs from a sample data directory."""
    table = pq.read_table(f"{data_dir}/documents.parquet")
    return list(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))


def distinct(rows: Iterable[Document]) -> list[tuple[int | None, str]]:
    """Return distinct documents sorted by id (nulls last), treating null text as empty."""
    unique_rows = {(doc_id, text or "") for doc_id, text in rows}
    return sorted(unique_rows, key=lambda row: (row[0] is None, row[0] or 0, row[1]))


def uses_python_workers(df: DataFrame) -> bool:
    """Return whether the DataFrame's physical plan runs Python on the executors."""
    return any(name in get_physical_plan(df) for name in ("Python", "Arrow", "Pandas"))


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()
