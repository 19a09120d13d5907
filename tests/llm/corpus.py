"""Helpers for building small synthetic corpora with duplicates, edits and edge cases, and reading exported tables."""

import random
from collections.abc import Callable
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from survey_lake.specs import get_spec_sql
from tests.compare import frame

Row = tuple[int | None, str | None]

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n",
    "x",
    "?!",
    "É é ß İ 𝒳 漢字",
    "a\x00b",
    "tab\tand\r\nreturn",
    "\\ $1 \\1",
]
# Column names that the operators use internally.
COLLIDING_COLUMN_NAMES = [
    "row",
    "found",
    "version",
    "node",
    "size",
    "count",
    "lines",
    "staying",
    "spans",
    "bucket",
    "part",
    "a.b",
]


def generate_text(rng: random.Random, n_words: int, vocab_size: int = 400) -> str:
    """Generate synthetic text with a heavily skewed word frequency distribution."""
    return " ".join(
        f"w{int(vocab_size ** rng.random())}{rng.choice(['', 'é', 'Z'])}"
        for _ in range(n_words)
    )


def apply_random_edits(rng: random.Random, text: str, n_edits: int) -> str:
    """Return the text with ``n_edits`` random word substitutions or insertions."""
    words = text.split(" ")
    for _ in range(n_edits):
        index = rng.randrange(len(words))
        words[index : index + rng.randrange(2)] = [f"e{rng.randrange(10**6)}"][
            : rng.randrange(3)
        ] or words[:1]
    return " ".join(words)


def assign_random_ids(rng: random.Random, texts: list[str | None]) -> list[Row]:
    """Pair each text with a unique random id, which may be negative."""
    return list(zip(rng.sample(range(-20, 10 * len(texts) + 20), len(texts)), texts))


def documents(spark: SparkSession, rows: list[Row]) -> DataFrame:
    """Create a multi-partition documents DataFrame with extra columns that collide with internal names."""
    df = frame(
        spark,
        [{"doc_id": doc_id, "text": text} for doc_id, text in rows],
        "doc_id long, text string",
    )
    return df.repartition(3).select(
        "*", *[F.lit(name).alias(name) for name in COLLIDING_COLUMN_NAMES]
    )


def read_exported_rows(data_dir: str, table_name: str) -> list[dict]:
    """Read an exported table as a list of dictionaries."""
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def run_spec(data_dir: str, query: Callable) -> pa.Table:
    """Run a query's SQL spec in DuckDB against the tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(path.stem)
        return connection.sql(get_spec_sql(query)).to_arrow_table()


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()
