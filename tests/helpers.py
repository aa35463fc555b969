"""Helpers for building small test tables and comparing results with reference SQL."""

import json
import math
import sys
from contextlib import contextmanager, suppress
from datetime import datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from linernotes import schemas

TABLE_SCHEMAS = {
    "tracks": schemas.LISTING_SCHEMA,
    "track_updates": schemas.UPDATE_SCHEMA,
    "export_records": schemas.EXPORT_RECORD_SCHEMA,
    "genres": schemas.GENRE_SCHEMA,
    "column_rules": schemas.COLUMN_RULE_SCHEMA,
}

FEED_START = datetime(2025, 3, 3)


def feed_timestamp(**offset) -> datetime:
    """Return the timestamp at ``offset`` from the start of the synthetic feed."""
    return FEED_START + timedelta(**offset)


@contextmanager
def settings(spark, values):
    original_values = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_values.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def make_arrow_table(name: str, rows: list[dict]) -> pa.Table:
    """Build an input table, defaulting IDs and required columns. Other missing values are null."""
    rows_with_defaults = [
        {
            "number": n,
            "update_id": n,
            "record_id": n,
            "published_at": FEED_START,
            "removed": False,
        }
        | row
        for n, row in enumerate(rows)
    ]
    return pa.Table.from_pylist(
        rows_with_defaults, to_arrow_schema(TABLE_SCHEMAS[name])
    )


def make_listings_df(spark, rows: list[dict]):
    return spark.createDataFrame(
        make_arrow_table("tracks", rows), schemas.LISTING_SCHEMA
    )


def make_updates_df(spark, rows: list[dict]):
    return spark.createDataFrame(
        make_arrow_table("track_updates", rows), schemas.UPDATE_SCHEMA
    )


def make_records(column_names: str, *rows) -> list[dict]:
    """Convert tuples to dicts keyed by the space-separated ``column_names``."""
    return [dict(zip(column_names.split(), row, strict=True)) for row in rows]


def write_catalogue(folder: Path, **tables: list[dict]) -> str:
    """Write all input tables to ``folder`` as Parquet, leaving unspecified tables empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name in TABLE_SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def read_json_lines(folder) -> list[dict]:
    """Read records from the JSON Lines part files in ``folder``, in filename order."""
    files = sorted(Path(folder).glob("part-*"))
    return [
        json.loads(line) for file in files for line in file.read_bytes().splitlines()
    ]


def read_json_documents(folder) -> dict[str, dict]:
    """Read the JSON documents in ``folder``, keyed by file stem."""
    return {
        file.stem: json.loads(file.read_bytes()) for file in Path(folder).glob("*.json")
    }


def get_file_mtimes(folder: Path) -> dict[Path, int]:
    """Return the modification time of every file under ``folder``."""
    return {
        file: file.stat().st_mtime_ns for file in folder.rglob("*") if file.is_file()
    }


def measure_shuffle_bytes(spark, action) -> int:
    """Return the total size of the shuffle files left by calling ``action`` in a local session."""
    disk_manager = spark.sparkContext._jsc.sc().env().blockManager().diskBlockManager()

    def list_shuffle_files() -> set[Path]:
        return {
            f
            for local_dir in disk_manager.localDirsString()
            for f in Path(local_dir).glob("*/shuffle_*.data")
        }

    existing_files = list_shuffle_files()
    total_bytes = 0
    action()
    for file in list_shuffle_files() - existing_files:
        with suppress(FileNotFoundError):
            total_bytes += file.stat().st_size
    return total_bytes


def with_row_counter(df):
    """Return a pass-through DataFrame and an accumulator that counts the rows read."""
    rows_read = df.sparkSession.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    return df.mapInArrow(count_rows, df.schema), rows_read


def collect_tuples(df, *columns) -> list[tuple]:
    """Collect ``columns`` (all by default) as tuples in a deterministic order."""
    return sort_rows(df.select(*columns or df.columns).toArrow())


def sort_rows(table: pa.Table) -> list[tuple]:
    """Sort rows by their non-float columns first, so that rounding cannot change the order."""

    def sort_key(row):
        exact_values = [
            v
            for v, field in zip(row, table.schema)
            if not pa.types.is_floating(field.type)
        ]
        return [
            (v is None, repr(v) if isinstance(v, list) else v) for v in exact_values
        ], repr(row)

    return sorted(zip(*(column.to_pylist() for column in table.columns)), key=sort_key)


def _same_value(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return (
            math.isclose(a, b, rel_tol=1e-9, abs_tol=1.1e-9)
            or math.isnan(a)
            and math.isnan(b)
        )
    return a == b


def _get_column_types(table: pa.Table) -> list[pa.DataType]:
    return [
        pa.list_(t.value_type) if pa.types.is_list(t) else t for t in table.schema.types
    ]


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that columns, types and rows match, ignoring row order and floating-point rounding."""
    assert actual.schema.names == expected.schema.names
    assert _get_column_types(actual) == _get_column_types(expected)
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(sort_rows(actual), sort_rows(expected)):
        assert all(
            map(_same_value, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def connect_duckdb(data_dir) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each table in ``data_dir``."""
    connection = duckdb.connect()
    for name in TABLE_SCHEMAS:
        path = Path(data_dir) / f"{name}.parquet"
        files = path / "*.parquet" if path.is_dir() else path
        connection.read_parquet(str(files)).create_view(name)
    return connection


def get_sql_path(job) -> Path:
    return (
        Path(sys.modules[job.__module__].__file__).parent
        / "sql"
        / f"{job.__name__}.sql"
    )


def expected_rows(job, data_dir) -> pa.Table:
    """Run a job's reference SQL against the tables in ``data_dir``."""
    return (
        connect_duckdb(data_dir)
        .sql(get_sql_path(job).read_text(encoding="utf-8"))
        .to_arrow_table()
    )
