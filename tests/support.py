"""Helpers for building small inputs and comparing results."""

import math
import uuid
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from cupel.sources.schemas import INPUT_TABLES
from cupel.sources.tables import to_struct_type

_SPARK_TYPES = {
    "BIGINT": "bigint",
    "BOOLEAN": "boolean",
    "DATE": "date",
    "DOUBLE": "double",
    "INTEGER": "int",
    "TIMESTAMP": "timestamp_ntz",
    "VARCHAR": "string",
}


def connect_duckdb(sf_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each input table in `sf_dir`."""
    conn = duckdb.connect()
    for path in Path(sf_dir).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        conn.read_parquet(str(files)).create_view(path.stem)
    return conn


def write_inputs(
    folder: Path, files: int = 1, **tables: Iterable[Sequence | Mapping]
) -> str:
    """Append rows to each input table as `files` new files. Missing dict keys become null."""
    for name, rows in tables.items():
        schema = to_arrow_schema(to_struct_type(INPUT_TABLES[name]))
        records = [
            row if isinstance(row, Mapping) else dict(zip(schema.names, row))
            for row in rows
        ]
        table_dir = folder / f"{name}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        for part in range(files):
            arrow_table = pa.Table.from_pylist(records[part::files], schema)
            pq.write_table(arrow_table, table_dir / f"{uuid.uuid4().hex}.parquet")
    return str(folder)


def assert_rows(
    actual: DataFrame | Iterable[Sequence], expected: Iterable[Sequence]
) -> None:
    """Assert that the rows match in any order, comparing doubles with a 1e-9 tolerance."""
    actual_rows = _sort_rows(
        actual.collect() if isinstance(actual, DataFrame) else actual
    )
    expected_rows = _sort_rows(expected)
    for row, expected_row in zip(actual_rows, expected_rows):
        matches = len(row) == len(expected_row) and all(
            map(_is_close, row, expected_row)
        )
        assert matches, f"found {row}, expected {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"found {len(actual_rows)} rows, expected {len(expected_rows)}"


def assert_matches_sql(df: DataFrame, sf_dir: str, statement: str) -> None:
    """Assert that the column names, types and rows match the statement's result in DuckDB."""
    with connect_duckdb(sf_dir) as conn:
        expected = conn.sql(statement)
        dtypes = list(
            zip(
                expected.columns, (_SPARK_TYPES[str(dtype)] for dtype in expected.types)
            )
        )
        assert df.dtypes == dtypes, f"found {df.dtypes}, expected {dtypes}"
        assert_rows(df, expected.fetchall())


def get_physical_plan(df: DataFrame) -> str:
    """Return the DataFrame's physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override the shared Spark session's configuration."""
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def _sort_rows(rows: Iterable[Sequence]) -> list[tuple]:
    def sort_key(row: tuple) -> tuple:
        exact_values = [None if isinstance(value, float) else value for value in row]
        doubles = [
            (index, value)
            for index, value in enumerate(row)
            if isinstance(value, float)
        ]
        return repr(exact_values), doubles

    return sorted(map(tuple, rows), key=sort_key)


def _is_close(found, wanted) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return found == wanted
