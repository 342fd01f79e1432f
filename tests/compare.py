"""Comparing results with DuckDB's."""

import json
import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from tapeline.plans.sql import load_query, with_shared_ctes


def run_sql(data_dir: str, query: str) -> pa.Table:
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{files}')"
            )
        return connection.sql(query).to_arrow_table()


def fetch_sql_rows(data_dir: str, query: str) -> list[dict]:
    """The rows of a query, which may use the shared relations."""
    return run_sql(data_dir, with_shared_ctes(query)).to_pylist()


def collect_sorted(frame: DataFrame) -> list[tuple]:
    """A frame's rows as tuples, in a fixed order."""
    return _sorted_rows(frame.toArrow())


def read_reports(out_dir: str | Path, subject: str) -> list[dict]:
    """The figures that jobs reported on ``subject``, oldest first."""
    return [
        json.loads(path.read_text())
        for path in sorted(Path(out_dir, "reports").glob(f"{subject}-*.json"))
    ]


def assert_matches_sql(result: DataFrame, data_dir: str, job: str) -> None:
    """Names, types and rows must be equal; floats may differ in their last digits."""
    actual = result.toArrow()
    expected = run_sql(data_dir, load_query(job))
    assert (actual.schema.names, actual.schema.types) == (
        expected.schema.names,
        expected.schema.types,
    )
    actual_rows = _sorted_rows(actual)
    expected_rows = _sorted_rows(expected)
    for ours, theirs in zip(actual_rows, expected_rows, strict=False):
        assert all(map(_values_match, ours, theirs)), f"{job}: {ours} != {theirs}"
    assert len(actual_rows) == len(expected_rows)


def _sorted_rows(table: pa.Table) -> list[tuple]:
    columns = [
        (
            [_canonical_json(text) for text in column.to_pylist()]
            if name.endswith("_json")
            else column.to_pylist()
        )
        for name, column in zip(table.column_names, table.columns, strict=True)
    ]
    # Floats order the rows last, so that rounding cannot pair the wrong ones.
    order = sorted(
        range(table.num_columns),
        key=lambda index: pa.types.is_floating(table.schema[index].type),
    )
    return sorted(
        zip(*columns, strict=True),
        key=lambda row: [_sort_key(row[index]) for index in order],
    )


def _canonical_json(text: str | None) -> str | None:
    return text and json.dumps(json.loads(text), sort_keys=True)


def _sort_key(value) -> tuple:
    if value is None:
        return (0,)
    return (2,) if isinstance(value, float) and math.isnan(value) else (1, value)


def _values_match(ours, theirs) -> bool:
    if isinstance(ours, float) and isinstance(theirs, float):
        return math.isclose(ours, theirs, rel_tol=1e-9, abs_tol=1e-10) or (
            math.isnan(ours) and math.isnan(theirs)
        )
    return ours == theirs
