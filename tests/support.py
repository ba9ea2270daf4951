"""Helpers for building small tables and comparing results."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tallyworks.sources.raw import SCHEMAS, get_declared_types

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}


def make_arrow_table(table_name: str, rows: list[tuple | dict]) -> pa.Table:
    """Build a raw Arrow table from tuples or dicts. Missing fields are null, and dates may be ISO strings."""
    column_types = get_declared_types(table_name)
    records = [
        row if isinstance(row, dict) else dict(zip(column_types, row)) for row in rows
    ]
    assert all(record.keys() <= column_types.keys() for record in records)
    return pa.table(
        {
            column: pa.array([record.get(column) for record in records]).cast(
                _ARROW_TYPES[data_type]
            )
            for column, data_type in column_types.items()
        }
    )


def make_raw_df(
    spark: SparkSession, table_name: str, rows: list[tuple | dict]
) -> DataFrame:
    return spark.createDataFrame(
        make_arrow_table(table_name, rows), SCHEMAS[table_name]
    )


def write_tables(folder: Path, **tables: list[tuple | dict]) -> str:
    """Write the given tables as Parquet. Other raw tables are left unchanged, or created empty if missing."""
    folder.mkdir(parents=True, exist_ok=True)
    for table_name in SCHEMAS:
        path = folder / f"{table_name}.parquet"
        if table_name in tables or not path.exists():
            pq.write_table(
                make_arrow_table(table_name, tables.get(table_name, [])), path
            )
    return str(folder)


def collect_sorted_rows(result: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect rows as tuples in a stable order with nulls first, optionally selecting only `columns`."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    table = table.select(columns) if columns else table
    rows = zip(*(column.to_pylist() for column in table.columns))
    return sorted(rows, key=lambda row: [_sort_key(value) for value in row])


def _sort_key(value: object) -> tuple:
    if isinstance(value, float):
        return (2,) if math.isnan(value) else (1, round(value, 5))
    return (0,) if value is None else (1, value)


def run_duckdb_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the raw tables in `data_dir`."""
    with duckdb.connect() as conn:
        for table_name in SCHEMAS:
            path = Path(data_dir, f"{table_name}.parquet")
            source = path / "*.parquet" if path.is_dir() else path
            conn.execute(f"CREATE VIEW {table_name} AS SELECT * FROM '{source}'")
        return conn.sql(sql).to_arrow_table()


def assert_same_result(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns, types and rows match, ignoring row order and floating-point rounding error."""
    actual, expected = (
        t.toArrow() if isinstance(t, DataFrame) else t for t in (actual, expected)
    )
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    for got, wanted in zip(collect_sorted_rows(actual), collect_sorted_rows(expected)):
        assert got == wanted or all(
            map(_values_match, got, wanted)
        ), f"{got} != {wanted}"
    assert actual.num_rows == expected.num_rows


def _values_match(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        both_nan = math.isnan(got) and math.isnan(wanted)
        return both_nan or math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-7)
    return got == wanted


def get_executed_plan(df: DataFrame) -> str:
    """Execute the query and return its final physical plan, excluding the initial AQE plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )
