"""Helpers for generating synthetic documents and reading the sample tables without Spark."""

import random
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from tests.helpers import get_sql_path

# Column names that the operators use internally.
INTERNAL_COLUMN_NAMES = (
    "row id key size part position id_hash text_hash fingerprint leads leader item start length "
    "stream draw label features link original count _salt"
).split()


def prose(seed: int, num_words: int) -> str:
    """Generate sentences of random words, deterministically for a given seed."""
    rng = random.Random(seed)
    syllables = "ba ke li mo nu ra se ti vo zu an el is or um".split()
    words = [
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    ]
    return " ".join(word + "." * (n % 11 == 10) for n, word in enumerate(words))


def make_documents_df(spark, rows):
    """Build a DataFrame from ``(doc_id, text)`` tuples, or from texts with their index as the ID."""
    rows = [row if isinstance(row, tuple) else (n, row) for n, row in enumerate(rows)]
    return spark.createDataFrame(rows, "doc_id long, text string")


def with_colliding_columns(df, *extra_names: str):
    """Add columns set to "mine" whose names may collide with an operator's internal columns."""
    names = [
        name
        for name in (*INTERNAL_COLUMN_NAMES, *extra_names)
        if name not in df.columns
    ]
    return df.withColumns(dict.fromkeys(names, F.lit("mine")))


def table(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(Path(data_dir) / f"{name}.parquet").to_pylist()


def run_reference_sql(job, data_dir: str, table_name: str) -> pa.Table:
    """Run a job's reference SQL against its single input table."""
    connection = duckdb.connect()
    connection.read_parquet(f"{data_dir}/{table_name}.parquet").create_view(table_name)
    return connection.sql(
        get_sql_path(job).read_text(encoding="utf-8")
    ).to_arrow_table()


def get_executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
