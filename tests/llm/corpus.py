"""Small synthetic corpora and shared helpers for the operator tests."""

import random
import re
from collections.abc import Iterable

import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import create_df

DOCUMENT_SCHEMA = "doc_id long, text string"
# Column names that operators use internally.
CONFLICTING_COLUMNS = [
    "id",
    "version",
    "digest",
    "start",
    "end",
    "copies",
    "row",
    "shard",
    "lot",
    "count",
    "_hash",
    "a.b",
]
EDGE_CASE_TEXTS = [None, "", " \t\n", "one", "\n\n\n", "é ß ▁x\x00\r\n😀"]


def generate_text(seed: int, word_count: int, vocab_size: int = 5000) -> str:
    rng = random.Random(seed)
    return " ".join(
        f"w{rng.randrange(vocab_size)}é"[: rng.randint(4, 7)] for _ in range(word_count)
    )


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def spark_hash(*fields: bytes) -> int:
    """Compute Spark's ``xxhash64`` over byte-encoded values. Numbers must be little-endian."""
    state = 42
    for field in fields:
        state = xxhash.xxh64_intdigest(field, state)
    return to_signed_int64(state)


def to_signed_int64(number: int) -> int:
    return (number + 2**63) % 2**64 - 2**63


def apply_random_edits(text: str, edit_count: int, seed: int) -> str:
    words, rng = words_of(text), random.Random(seed)
    for index in rng.sample(range(len(words)), edit_count):
        words[index] = f"edit{seed}x{index}"
    return " ".join(words)


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a DataFrame of documents with IDs starting at 0, including the conflicting columns."""
    return with_conflicting_columns(
        create_df(spark, DOCUMENT_SCHEMA, list(enumerate(texts)))
    )


def with_conflicting_columns(df: DataFrame, *result_columns: str) -> DataFrame:
    return df.withColumns(
        {name: lit("mine") for name in (*CONFLICTING_COLUMNS, *result_columns)}
    )


def by_id(df: DataFrame, id_column: str = "doc_id") -> list[dict]:
    """Collect rows sorted by ID, nulls last, and assert that the conflicting columns were preserved."""
    rows = df.toArrow().to_pylist()
    assert len(set(map(str.lower, df.columns))) == len(df.columns)
    assert all(row[name] == "mine" for row in rows for name in CONFLICTING_COLUMNS)
    return sorted(rows, key=lambda row: (row[id_column] is None, row[id_column] or 0))


def label_components(adjacency: list[list[int]]) -> list[int]:
    """Label each row with the smallest row index in its connected component."""
    labels = list(range(len(adjacency)))
    while (
        updated := [
            min(labels[j] for j in [i, *neighbors])
            for i, neighbors in enumerate(adjacency)
        ]
    ) != labels:
        labels = updated
    return labels
