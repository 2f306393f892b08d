"""Helpers for building small test tables and comparing results."""

from __future__ import annotations

import math
from collections.abc import Iterable, Mapping
from datetime import datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from assayer.sources.schemas import SCHEMAS


def at(day: int = 1, hours: float = 0) -> datetime:
    """Return a timestamp for the given day of February 2025, offset by `hours`."""
    return datetime(2025, 2, 1) + timedelta(days=day - 1, hours=hours)


def write_part(
    folder: Path, table_name: str, rows: Iterable[Mapping] | pa.Table
) -> None:
    """Append a Parquet part file to an exported table. Columns missing from a row are null."""
    table_dir = folder / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    if not isinstance(rows, pa.Table):
        rows = pa.Table.from_pylist(
            list(rows), to_arrow_schema(StructType.fromDDL(SCHEMAS[table_name]))
        )
    pq.write_table(rows, table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet")


def export_tables(folder: Path, **tables: Iterable[Mapping]) -> str:
    """Write every table in `SCHEMAS` to `folder` and return its path. Omitted tables are written empty."""
    for table_name in SCHEMAS:
        write_part(folder, table_name, tables.get(table_name, []))
    return str(folder)


def run_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for table_name in SCHEMAS:
            path = Path(data_dir, f"{table_name}.parquet")
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(table_name)
        return pa.table(connection.sql(sql))


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples in a deterministic order, optionally selecting only `columns`."""
    return _to_sorted_rows((df.select(*columns) if columns else df).toArrow())


def assert_tables_equal(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns, types and rows match, ignoring row order. Float tolerance is 1e-9 (1e-6 for p-values)."""
    actual, expected = (
        table.toArrow() if isinstance(table, DataFrame) else table
        for table in (actual, expected)
    )
    assert actual.column_names == expected.column_names
    assert [field.type.id for field in actual.schema] == [
        field.type.id for field in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    tolerances = [1e-6 if name == "p_value" else 1e-9 for name in actual.column_names]
    for actual_row, expected_row in zip(
        _to_sorted_rows(actual), _to_sorted_rows(expected), strict=True
    ):
        assert all(
            map(_values_match, actual_row, expected_row, tolerances)
        ), f"{actual.column_names}\n{actual_row}\n{expected_row}"


def _to_sorted_rows(table: pa.Table) -> list[tuple]:
    def sort_key(row: tuple) -> list:
        cells = sorted(
            zip(table.schema.types, row, strict=True),
            key=lambda cell: pa.types.is_floating(cell[0]),
        )
        return [
            (
                (0,)
                if value is None
                else (1, value if isinstance(value, int | str) else repr(value))
            )
            for _, value in cells
        ]

    return sorted(
        zip(*[column.to_pylist() for column in table.columns], strict=True),
        key=sort_key,
    )


def _values_match(got: object, wanted: object, margin: float) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=margin) or (
            math.isnan(got) and math.isnan(wanted)
        )
    return got == wanted
