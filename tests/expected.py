"""Helpers for computing expected job results with DuckDB and comparing results."""

import importlib
import importlib.util
import math
from collections.abc import Sequence
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tillwatch.jobs import JOBS


def get_reference_sql(job: str) -> str | None:
    """Return the SQL constant named after a job from its sibling ``*_sql`` module, if any."""
    module = f"{JOBS[job].__module__}_sql"
    if importlib.util.find_spec(module) is None:
        return None
    return getattr(importlib.import_module(module), job.upper(), None)


def run_sql(data_dir: Path | str, sql: str) -> pa.Table:
    """Run SQL over the Parquet tables in ``data_dir``, each a single file or a directory."""
    with duckdb.connect() as connection:
        for table in Path(data_dir).glob("*.parquet"):
            files = table / "*.parquet" if table.is_dir() else table
            connection.execute(f"CREATE VIEW {table.stem} AS SELECT * FROM '{files}'")
        return connection.sql(sql).to_arrow_table()


def assert_matches_sql(job: str, result: DataFrame, data_dir: Path | str) -> None:
    assert_same_rows(result, run_sql(data_dir, get_reference_sql(job)))


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns, types and rows match, ignoring row order and float rounding error."""
    actual, expected = (
        r.toArrow() if isinstance(r, DataFrame) else r for r in (actual, expected)
    )
    assert _column_types(actual) == _column_types(expected)
    assert actual.num_rows == expected.num_rows
    for found, wanted in zip(_sorted_rows(actual), _sorted_rows(expected)):
        assert _is_close(
            list(found.values()), list(wanted.values())
        ), f"{found} != {wanted}"


def _column_types(table: pa.Table) -> list[tuple]:
    return [
        (
            field.name,
            [field.type.value_type] if pa.types.is_list(field.type) else field.type,
        )
        for field in table.schema
    ]


def _sorted_rows(table: pa.Table) -> list[dict]:
    sortable = [field for field in table.schema if not pa.types.is_nested(field.type)]
    sort_fields = sorted(sortable, key=lambda field: pa.types.is_floating(field.type))
    return table.sort_by(
        [(field.name, "ascending") for field in sort_fields]
    ).to_pylist()


def _is_close(found, wanted) -> bool:
    if isinstance(found, list) and isinstance(wanted, list):
        return len(found) == len(wanted) and all(map(_is_close, found, wanted))
    if isinstance(found, float) and isinstance(wanted, float):
        both_nan = math.isnan(found) and math.isnan(wanted)
        return both_nan or math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return found == wanted


def average_precision(labels: Sequence[int], scores: Sequence[float]) -> float:
    """Return the mean precision, using the score of each fraud case as a threshold."""
    labels, scores = np.asarray(labels), np.asarray(scores)
    return float(
        np.mean([labels[scores >= score].mean() for score in scores[labels == 1]])
    )
