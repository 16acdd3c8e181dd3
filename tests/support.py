"""Helpers for comparing results, counting model calls and injecting job failures."""

import math
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from itertools import product
from unittest.mock import patch
from uuid import uuid4

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame

from crowdtone.plans import sql
from crowdtone.schemas import INPUT_TABLES
from crowdtone.storage import files


def parametrize_queries(
    *queries: str, tables: Iterable[str] = ("realistic", "awkward")
):
    """Parametrize a test so that its ``result`` fixture covers each query on each dataset."""
    return pytest.mark.parametrize("query, tables", list(product(queries, tables)))


def records(result: DataFrame | pa.Table) -> list[dict]:
    """Collect rows as dicts, converting timestamps to naive UTC datetimes."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    fields = [
        (
            field.with_type(pa.timestamp("us"))
            if pa.types.is_timestamp(field.type)
            else field
        )
        for field in table.schema
    ]
    return table.cast(pa.schema(fields)).to_pylist()


def run_sql(statement: str, data_dir: str) -> list[dict]:
    with duckdb.connect() as connection:
        for name in INPUT_TABLES:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return records(pa.table(connection.sql(statement)))


def run_named_sql(name: str, data_dir: str) -> list[dict]:
    """Run one of the library's DuckDB statements by name and return its rows."""
    return run_sql(sql.build_statement(name), data_dir)


def values(df: DataFrame, *columns: str) -> list:
    """Collect ``columns`` in sorted order, as scalars for one column or tuples for several."""
    rows = [
        tuple(row.values()) for row in records(df.select(*columns).orderBy(*columns))
    ]
    return rows if len(columns) > 1 else [value for (value,) in rows]


def group_rows_by(rows: Iterable[Mapping], column: str) -> dict[object, list]:
    groups = {}
    for row in rows:
        groups.setdefault(row[column], []).append(row)
    return groups


def assert_same_rows(
    actual: DataFrame | Iterable[Mapping], expected: Iterable[Mapping]
) -> None:
    """Assert that rows are equal, ignoring order and allowing a float tolerance of 1e-9."""
    actual = records(actual) if isinstance(actual, DataFrame) else actual
    actual, expected = (sorted(rows, key=_sort_key) for rows in (actual, expected))
    for actual_row, expected_row in zip(actual, expected):
        assert actual_row.keys() == expected_row.keys()
        mismatched_columns = [
            name
            for name in expected_row
            if not _values_match(actual_row[name], expected_row[name])
        ]
        assert (
            not mismatched_columns
        ), f"{mismatched_columns} differ:\n  found  {actual_row}\n  wanted {expected_row}"
    assert len(actual) == len(expected)


def _sort_key(row: Mapping) -> tuple:
    fields = [row[name] for name in sorted(row)]
    non_float_key = [repr(value) for value in fields if not isinstance(value, float)]
    return non_float_key, [value for value in fields if isinstance(value, float)]


def _values_match(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-12, abs_tol=1e-9)
    return actual == expected


def make_logging_model_loader(folder, predict):
    """Return a loader for a stub model that logs each processed text to a separate file."""

    def model(batch):
        predictions = [predict(text) for text in batch]
        for text in batch:
            (folder / f"call-{uuid4().hex}").write_text(text)
        return predictions

    return lambda: model


def read_logged_calls(folder) -> list[str]:
    return sorted(path.read_text() for path in folder.glob("call-*"))


@contextmanager
def crash_after_write(path: str) -> Iterator[None]:
    """Simulate a crash by raising right after any data files are moved under ``path``."""
    original_move = files.move

    def move_and_crash(spark, source: str, destination: str) -> None:
        original_move(spark, source, destination)
        if destination.startswith(path) and "/_" not in destination.removeprefix(path):
            raise OSError("power cut, made up for the test")

    with patch.object(files, "move", move_and_crash):
        yield


@contextmanager
def setting(spark, key: str, value: object) -> Iterator[None]:
    spark.conf.set(key, value)
    try:
        yield
    finally:
        spark.conf.unset(key)
