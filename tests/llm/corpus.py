"""Small test corpora. All texts, including the malformed ones, are synthetic."""

from __future__ import annotations

import os
from collections.abc import Iterable, Sequence
from random import Random

import duckdb
import pyarrow
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tallyhouse.llm.bounded import MAX_BROADCAST_ROWS
from tallyhouse.specs import spec_sql
from tests.support import LARGE_DATA_CONF, frame

DOCUMENTS_SCHEMA = "doc_id long, text string"

# Forces the code paths used when a corpus's auxiliary tables are too large to broadcast.
NO_BROADCAST_CONF = LARGE_DATA_CONF | {MAX_BROADCAST_ROWS.key: -1}

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r",
    "word",
    "  Two\r\nLINES, İß É\u00a0\u2003x \x00 \x1c\x85",
    "漢字かな 😀👩\u200d👩\u200d👧 e\u0301",
    "12 345 ### <|endoftext|> it's we'll",
    "again\nagain\n \n \nagain and again and again and again",
]

# Column names that the operators use internally, plus one that requires quoting.
CONFLICTING_COLUMNS = (
    "size",
    "rate",
    "count",
    "id",
    "digest",
    "score",
    "quotes",
    "row",
    "trusted",
    "label",
    "a.b",
    "Prefix",
)


def generate_text(
    rng: Random,
    num_words: int,
    syllables: Sequence[str] = ("ka", "lo", "mi", "tur", "sen", "vo", "pi"),
) -> str:
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    return frame(spark, DOCUMENTS_SCHEMA, enumerate(texts))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(lit("mine").alias(name) for name in CONFLICTING_COLUMNS))


def run_reference_query(query_name: str, **tables: pyarrow.Table) -> pyarrow.Table:
    """Run one of the library's reference SQL queries in DuckDB against the given tables."""
    with duckdb.connect() as connection:
        for table_name, table in tables.items():
            connection.register(table_name, table)
        return connection.sql(spec_sql(query_name)).to_arrow_table()


def tokenizer_path(name: str) -> str:
    return f"{os.environ['TOKENIZER_DIR']}/{name}"
