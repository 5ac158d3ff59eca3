"""Helpers for building small tables and comparing results."""

import math
from collections.abc import Iterable, Mapping
from contextlib import redirect_stdout
from datetime import UTC, datetime, timedelta
from io import StringIO
from pathlib import Path
from typing import Any

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from docketry.sources.schemas import FIELDS, get_schema_ddl

Record = dict[str, Any]
Rows = DataFrame | pa.Table | Iterable[Mapping[str, Any]]

NEW_YEAR = datetime(2024, 1, 1, tzinfo=UTC)


def at(**offset: float) -> datetime:
    """Return a timestamp relative to the snapshot time, such as ``at(days=-3)``."""
    return NEW_YEAR + timedelta(**offset)


def make_arrow_table(rows: Iterable[Mapping[str, Any]], schema: str) -> pa.Table:
    """Build an Arrow table. ``schema`` is a table name or DDL string. Omitted fields are null."""
    ddl = get_schema_ddl(schema) if schema in FIELDS else schema
    return pa.Table.from_pylist(list(rows), to_arrow_schema(StructType.fromDDL(ddl)))


def make_df(
    spark: SparkSession, rows: Iterable[Mapping[str, Any]], schema: str
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(rows, schema))


def write_tables(folder: Path, **tables: Iterable[Mapping[str, Any]]) -> str:
    """Write every input table to ``folder`` as Parquet. Omitted tables are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name in FIELDS:
        pq.write_table(
            make_arrow_table(tables.get(name, []), name), folder / f"{name}.parquet"
        )
    return str(folder)


def read_records(data_dir: str, table: str) -> list[Record]:
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def to_records(rows: Rows) -> list[Record]:
    if isinstance(rows, DataFrame):
        rows = rows.toArrow()
    return (
        rows.to_pylist() if isinstance(rows, pa.Table) else [dict(row) for row in rows]
    )


def values(rows: Rows, *columns: str) -> list[Any]:
    """Return the sorted values of one column, or sorted tuples for multiple columns."""
    selected = [tuple(row[name] for name in columns) for row in to_records(rows)]
    return [
        row if len(columns) > 1 else row[0] for row in sorted(selected, key=_sort_key)
    ]


def explain_plan(df: DataFrame) -> str:
    with redirect_stdout(StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def get_file_mtimes(folder: Path) -> dict[Path, int]:
    """Return each file's modification time, for asserting that nothing has changed."""
    return {
        path: path.stat().st_mtime_ns for path in folder.rglob("*") if path.is_file()
    }


def run_sql(data_dir: str, statement: str) -> pa.Table:
    """Run a SQL statement in DuckDB, with each table in ``data_dir`` registered as a view."""
    with duckdb.connect() as connection:
        for name in FIELDS:
            path = Path(data_dir, f"{name}.parquet")
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{files}')"
            )
        return connection.sql(statement).to_arrow_table()


def assert_same_rows(actual: Rows, expected: Rows) -> None:
    """Assert that the rows are equal, ignoring order, with a 1e-9 tolerance for floats."""
    actual_rows, expected_rows = (
        sorted(
            to_records(rows),
            key=lambda row: _sort_key([row[name] for name in sorted(row)]),
        )
        for rows in (actual, expected)
    )
    for left, right in zip(actual_rows, expected_rows, strict=False):
        assert left.keys() == right.keys()
        mismatched = [
            name for name in left if not _values_match(left[name], right[name])
        ]
        assert (
            not mismatched
        ), f"{mismatched} differ:\n  got    {left}\n  wanted {right}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"got {len(actual_rows)} rows, wanted {len(expected_rows)}"


def _values_match(left: Any, right: Any) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right


def _sort_key(row: Iterable[Any]) -> list[tuple]:
    """Build a sort key that ignores floats and nested values, so rounding can't reorder rows."""
    return [
        (0,) if v is None or isinstance(v, float | list | dict) else (1, v) for v in row
    ]
