"""Helpers for building small test corpora. All words, keys and pages in the tests are synthetic."""

import random
import string
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from smeltery.operators.rows import create_small_df
from smeltery.specs import render_spec_sql
from smeltery.warehouse.table import BIGINT, INT, TEXT

# Column names that the operators use internally, added to test inputs to catch name collisions.
CONFLICTING_COLUMNS = """
    anchor block copies count doc draw first group key kept label place rank row score shard site
    size spans start target taken text_id tokens vector weight _origin _slice
""".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\r\x0b\x0c",
    "\n" * 50,
    "a",
    "é😀\x00",
    "x" * 5000,
    "ab " * 3000,
]


def generate_words(count: int, seed: int) -> list[str]:
    rng = random.Random(seed)
    return [
        "".join(rng.choices(string.ascii_lowercase, k=rng.randint(2, 9)))
        for _ in range(count)
    ]


def generate_prose(num_sentences: int, seed: int) -> str:
    """Generate lines of capitalised sentences from a small, fixed vocabulary."""
    rng = random.Random(seed)
    vocabulary = generate_words(300, 0)
    return "".join(
        " ".join(rng.choices(vocabulary, k=rng.randint(4, 12))).capitalize()
        + rng.choice([". ", ".\n"])
        for _ in range(num_sentences)
    ).strip()


def junk(num_lines: int, seed: int) -> str:
    rng = random.Random(seed)
    format_line = rng.choice(
        [" | ".join, "$$$ ".join, lambda words: "!! ".join(words).upper()]
    )
    return "\n".join(
        format_line(generate_words(rng.randint(4, 12), rng.randrange(10**6)))
        for _ in range(num_lines)
    )


def add_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(dict.fromkeys(CONFLICTING_COLUMNS, lit("other")))


def documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Create a DataFrame from `(doc_id, text[, source])` rows and add `CONFLICTING_COLUMNS`."""
    columns = {"doc_id": BIGINT, "text": TEXT, "source": TEXT}
    return add_conflicting_columns(
        create_small_df(spark, columns, [(*row, None)[:3] for row in rows]).coalesce(3)
    )


def labels(
    spark: SparkSession, label_column: str, rows: Iterable[Sequence]
) -> DataFrame:
    return add_conflicting_columns(
        create_small_df(spark, {"doc_id": BIGINT, label_column: INT}, rows)
    )


def run_reference_sql(spec_name: str, data_dir: str) -> list[tuple]:
    path = Path(data_dir) / "documents.parquet"
    with duckdb.connect() as connection:
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW documents AS FROM read_parquet('{files}')")
        return connection.execute(render_spec_sql(spec_name)).fetchall()
