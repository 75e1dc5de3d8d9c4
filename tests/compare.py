"""Helpers for comparing results regardless of row order."""

import math
from datetime import datetime
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame


def collect_dicts(df: DataFrame) -> list[dict]:
    """Collect rows as dicts, converting timestamps to naive UTC datetimes."""
    return [
        {name: _normalize_value(value) for name, value in row.items()}
        for row in df.toArrow().to_pylist()
    ]


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as a sorted list of tuples."""
    return sort_rows(
        tuple(row.values())
        for row in collect_dicts(df.select(*columns) if columns else df)
    )


def data_files(directory: str) -> set[Path]:
    """List data files recursively. Every write uses new file names, so equal sets mean nothing was rewritten."""
    return set(Path(directory).rglob("part-*"))


def run_duckdb(sql: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query against an archive's tables and return the column names and rows."""
    connection = duckdb.connect()
    for table_path in Path(data_dir).glob("*.parquet"):
        file_pattern = table_path / "*.parquet" if table_path.is_dir() else table_path
        connection.execute(
            f"CREATE VIEW {table_path.stem} AS FROM read_parquet('{file_pattern}')"
        )
    result = connection.execute(sql)
    return [column[0] for column in result.description], result.fetchall()


def assert_rows(df: DataFrame, expected) -> None:
    """Assert that the DataFrame contains exactly the expected rows, comparing doubles to nine significant digits."""
    actual, expected = collect_sorted_tuples(df), sort_rows(expected)
    mismatches = [
        (row, expected_row)
        for row, expected_row in zip(actual, expected)
        if not _rows_match(row, expected_row)
    ]
    assert mismatches[:3] == []
    assert len(actual) == len(expected)


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    columns, expected = run_duckdb(sql, data_dir)
    assert df.columns == columns
    assert_rows(df, expected)


def sort_rows(rows) -> list[tuple]:
    def sort_key(row):
        return [
            (
                value is not None,
                float(f"{value:.6e}") if isinstance(value, float) else value,
            )
            for value in row
        ]

    return sorted((tuple(row) for row in rows), key=sort_key)


def _normalize_value(value):
    if isinstance(value, datetime):
        return value.replace(tzinfo=None) - value.utcoffset()
    return value


def _rows_match(actual: tuple, expected: tuple) -> bool:
    return all(
        (
            math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-14)
            if isinstance(a, float) and b is not None
            else a == b
        )
        for a, b in zip(actual, expected, strict=True)
    )
