"""Test data builders and assertions for the corpus tests. All text is synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from stayledger.definitions import build_sql_definition
from tests.comparing import rows

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    *(
        "content",
        "hash",
        "row",
        "listed_id",
        "_salt",
        "count",
        "score",
        "term",
        "doc",
        "version",
    ),
    *(
        "position",
        "words",
        "shingles",
        "start",
        "key",
        "section",
        "toxic",
        "draw",
        "a.b",
    ),
)
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "x",
    "é😀 İß   \x00",
    "<|endoftext|>",
    "word " * 30_000,
]
# Syllables for two synthetic languages; the second uses both Latin and Greek scripts.
PLAIN = "ka ti mo ru ne"
LATIN = "sch ung ell ür bäx"
GREEK = "λο γα πε σι ξυ"


def table(spark: SparkSession, ddl: str, values: Iterable[tuple]) -> DataFrame:
    """Create a three-partition DataFrame with extra columns to expose column name collisions."""
    schema = to_arrow_schema(StructType.fromDDL(ddl))
    arrow_table = pa.Table.from_pylist(
        [dict(zip(schema.names, row)) for row in values], schema
    )
    extra_columns = (
        F.lit("extra").alias(name)
        for name in CONFLICTING_COLUMN_NAMES
        if name not in schema.names
    )
    return spark.createDataFrame(arrow_table).repartition(3).select("*", *extra_columns)


def documents(spark: SparkSession, values: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame with `doc_id`, `text` and the extra conflicting columns."""
    return table(spark, "doc_id long, text string", values)


def generate_words(seed: int, n_words: int, vocabulary: int = 5000) -> list[str]:
    """Generate `n_words` random words from a vocabulary of the given size."""
    rng = random.Random(seed)
    return [f"w{rng.randrange(vocabulary)}" for _ in range(n_words)]


def generate_text_from_syllables(syllables: str, seed: int, n_words: int = 40) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(syllables.split(), k=3)) for _ in range(n_words)
    )


def read_sample_rows(folder: Path, table_name: str, *columns: str) -> list[tuple]:
    """Read a sample table as sorted tuples."""
    return rows(pq.read_table(folder / f"{table_name}.parquet"), *columns)


def assert_matches_sql(result: DataFrame, query_name: str, folder: Path) -> None:
    """Assert that `result` has the same columns and rows as the named SQL query run on `folder`."""
    with duckdb.connect() as connection:
        for view in ("documents", "benchmark"):
            connection.sql(f"CREATE VIEW {view} AS FROM '{folder}/{view}.parquet'")
        expected = connection.sql(build_sql_definition(query_name)).to_arrow_table()
    assert result.columns == expected.column_names
    assert rows(result) == rows(expected)
