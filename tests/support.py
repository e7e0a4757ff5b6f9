"""Test helpers for building small input datasets and comparing results."""

from __future__ import annotations

import json
import math
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from datetime import datetime
from itertools import count
from typing import Any
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tvmeasure import Tables
from tvmeasure.sources import files
from tvmeasure.sources.schemas import SCHEMAS

at = datetime.fromisoformat


def create_arrow_table(schema: str, rows: Iterable[Mapping[str, Any]]) -> pa.Table:
    """Create an Arrow table with the given DDL schema, filling missing columns with nulls."""
    return pa.Table.from_pylist(list(rows), to_arrow_schema(StructType.fromDDL(schema)))


def create_df(spark: SparkSession, schema: str, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame from tuples and a DDL schema."""
    column_names = StructType.fromDDL(schema).names
    return spark.createDataFrame(
        create_arrow_table(schema, (dict(zip(column_names, row)) for row in rows)),
        schema,
    )


def create_tables(spark: SparkSession, **rows_by_table: list[dict]) -> Tables:
    """Create input tables from the given rows. Unspecified tables are empty."""

    def read_table(name: str) -> DataFrame:
        return spark.createDataFrame(
            create_arrow_table(SCHEMAS[name], rows_by_table.get(name, [])),
            SCHEMAS[name],
        )

    return Tables(spark, read_table, lambda name: read_table(name).schema)


@contextmanager
def using_settings(
    spark: SparkSession, settings: Mapping[str, str | int]
) -> Iterator[None]:
    """Temporarily set Spark config options. Keys are unset on exit, not restored."""
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key in settings:
            spark.conf.unset(key)


class SimulatedFailure(Exception):
    """Raised to simulate a job failing before it completes."""


@contextmanager
def stop_before_commit(table: str, after: int = 0) -> Iterator[None]:
    """Allow ``after`` commits to ``table``, then fail between writing data files and committing."""
    original_create_text = files.create_text
    commit_counter = count()

    def create_text_or_fail(spark: SparkSession, path: str, text: str) -> None:
        if f"/{table}/version=" in path and next(commit_counter) >= after:
            raise SimulatedFailure("stopped")
        original_create_text(spark, path, text)

    with patch.object(files, "create_text", create_text_or_fail):
        yield


def _sort_key(row: tuple) -> tuple:
    return tuple(
        (value is None, value) for value in row if not isinstance(value, float)
    )


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples sorted by their non-float values, nulls last."""
    selected_df = df.select(*columns) if columns else df
    return sorted(map(tuple, selected_df.collect()), key=_sort_key)


def approx_rows(rows: Iterable[tuple], rel: float = 1e-9) -> list[tuple]:
    """Wrap floats in ``pytest.approx`` so row comparisons tolerate rounding errors."""
    return [
        tuple(
            pytest.approx(value, rel=rel) if isinstance(value, float) else value
            for value in row
        )
        for row in rows
    ]


def connect_duckdb(folder: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each input table."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        connection.sql(f"CREATE VIEW {name} AS FROM '{folder}/{name}.parquet'")
    return connection


def _normalize_rows(table: pa.Table) -> list[tuple]:
    """Return sorted rows with float columns last and JSON payload formatting normalized."""
    column_names = sorted(
        table.column_names, key=lambda name: pa.types.is_floating(table[name].type)
    )
    columns = {name: table[name].to_pylist() for name in column_names}
    if "payload" in columns:
        columns["payload"] = [
            payload and json.dumps(json.loads(payload))
            for payload in columns["payload"]
        ]
    return sorted(zip(*columns.values()), key=_sort_key)


def _values_match(found: Any, expected: Any) -> bool:
    if isinstance(found, float) and isinstance(expected, float):
        return math.isclose(found, expected, rel_tol=1e-9, abs_tol=1e-12)
    return found == expected


def assert_same_table(found: pa.Table, expected: pa.Table) -> None:
    """Assert equal column names, types and rows, ignoring row order."""
    assert found.column_names == expected.column_names
    assert found.schema.types == expected.schema.types
    actual_rows = _normalize_rows(found)
    expected_rows = _normalize_rows(expected)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"found {actual_row}, expected {expected_row}"
    assert len(actual_rows) == len(expected_rows)
