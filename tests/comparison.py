"""Helpers for comparing a DataFrame with reference results that DuckDB computes from the same tables."""

from contextlib import redirect_stdout
from io import StringIO
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from milepost import plans


def load_expected_sql() -> dict[str, str]:
    """Load the `.sql` files stored next to the reports, keyed by file stem."""
    return {
        file.stem: file.read_text(encoding="utf-8")
        for file in Path(plans.__file__).parent.rglob("*.sql")
    }


def run_sql(statement: str, data_dir: str) -> pa.Table:
    """Run a SQL statement in DuckDB, with each Parquet table in `data_dir` registered as a view."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(path.stem)
        return connection.sql(statement).to_arrow_table()


def assert_same_rows(result: DataFrame | pa.Table, expected: pa.Table) -> None:
    """Assert equal columns, types and rows, ignoring row order. Floats get a tolerance for summation order."""
    actual = result.toArrow() if isinstance(result, DataFrame) else result
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    fields_doubles_last = sorted(
        actual.schema, key=lambda field: pa.types.is_float64(field.type)
    )
    sort_keys = [(field.name, "ascending") for field in fields_doubles_last]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in actual.column_names:
        mismatches = np.flatnonzero(~_values_match(actual[name], expected[name]))[:3]
        assert not len(
            mismatches
        ), f"{name} differs: {actual.take(mismatches).to_pylist()} != {expected.take(mismatches).to_pylist()}"


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as text. Once `df` has been collected, this is the final executed plan."""
    with redirect_stdout(StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def _values_match(actual: pa.ChunkedArray, expected: pa.ChunkedArray) -> np.ndarray:
    nulls_match = pc.equal(actual.is_null(), expected.is_null()).to_numpy()
    if pa.types.is_floating(actual.type):
        return nulls_match & np.isclose(
            actual.to_numpy(), expected.to_numpy(), 1e-9, 1e-12, equal_nan=True
        )
    return nulls_match & pc.equal(actual, expected).fill_null(True).to_numpy()
