"""Helpers for building small test corpora. All text is synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "embeddings": "vec_id long, embedding array<float>",
    "benchmark": "item_id long, text string",
    "labels": "doc_id long, toxic int",
    "conversations": "conv_id long, turn long, role string, text string",
}
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\v\f",
    "one",
    "ONE",
    "Two words",
    "two  WORDS\n",
    "no break  wide \x1cfile \x85next 　 end  ",
    "İstanbul STRAßE ǅ é é",
    "日本語のテキスト 😀👩‍👩‍👧 \U0010ffff \x00 nul",
    "it's we'll I'M <s> </s> <unk> <0x41> <|endoftext|> ▁ ▁▁a",
    "12 345 6789.00 ½ ²",
    "a" * 1001,
    " " * 333 + "x" + "\n" * 77 + "-" * 129,
    "ab" * 500,
    "same " * 300,
]


def generate_words(
    rng: random.Random, count: int, alphabet: str = "abcdefghijklmnop"
) -> list[str]:
    return ["".join(rng.choices(alphabet, k=rng.randint(2, 11))) for _ in range(count)]


def make_documents_df(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a documents DataFrame with sequential `doc_id` values starting at 0."""
    return spark.createDataFrame(
        list(enumerate(texts)), "doc_id long, text string"
    ).coalesce(3)


def collect_in_doc_order(df: DataFrame, *columns: str) -> list:
    """Collect the given columns in `doc_id` order as tuples, or as scalars for a single column."""
    rows = [
        tuple(row[1:])
        for row in sorted(
            df.select("doc_id", *columns).collect(), key=lambda row: row[0]
        )
    ]
    return [row[0] for row in rows] if len(columns) == 1 else rows


def write_corpus(data_dir: Path, **tables: Iterable[dict]) -> str:
    """Write the corpus tables to `data_dir` as Parquet and return its path. Omitted tables are written empty."""
    for name, ddl in SCHEMAS.items():
        table = pa.Table.from_pylist(
            list(tables.get(name, ())), to_arrow_schema(StructType.fromDDL(ddl))
        )
        pq.write_table(table, data_dir / f"{name}.parquet")
    return str(data_dir)


def run_sql(data_dir: str, statement: str, **extra_tables: pa.Table) -> pa.Table:
    """Run a SQL statement in DuckDB against the tables in `data_dir` and any extra Arrow tables."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        for name, table in extra_tables.items():
            connection.register(name, table)
        return connection.sql(statement).to_arrow_table()
