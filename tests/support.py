"""Helpers for building small tables and comparing results."""

from datetime import date, timedelta
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame

from seatcast.features.matrix import Matrix
from seatcast.functions.arrow import to_list_array


def day(offset: int) -> date:
    """Return the date ``offset`` days after 2024-01-01."""
    return date(2024, 1, 1) + timedelta(days=int(offset))


def make_matrix(spark, values: np.ndarray, labels: np.ndarray) -> Matrix:
    """Build a single-route feature matrix with one journey per day and features x0, x1, etc."""
    ids = np.arange(len(values))
    keys = {
        "row_id": ids,
        "srcid": 0 * ids,
        "destid": 0 * ids,
        "doj": list(map(day, ids)),
    }
    table = pa.table(
        keys | {"final_seatcount": labels, "feature_values": to_list_array(values)}
    )
    return Matrix(
        spark.createDataFrame(table), [f"x{n}" for n in range(values.shape[1])]
    )


def run_sql(data_dir, sql: str) -> pa.Table:
    """Run SQL in DuckDB with each Parquet table in ``data_dir`` registered as a view."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {path.stem} AS FROM '{files}'")
        return connection.sql(sql).to_arrow_table()


def _sort_rows(table: pa.Table) -> pa.Table:
    """Sort by non-float columns first, so that rounding error cannot change the row order."""
    scalar_fields = [
        field for field in table.schema if not pa.types.is_nested(field.type)
    ]
    sort_keys = {
        f.name: table[f.name] for f in scalar_fields if not pa.types.is_floating(f.type)
    }
    for field in (field for field in scalar_fields if field.name not in sort_keys):
        sort_keys[field.name] = pc.cast(table[field.name], pa.float32(), safe=False)
    return table.take(
        pc.sort_indices(
            pa.table(sort_keys), [(name, "ascending") for name in sort_keys]
        )
    )


def _assert_same_values(name: str, actual, expected) -> None:
    assert actual.is_null().equals(expected.is_null()), f"{name}: nulls differ"
    if pa.types.is_list(actual.type):
        assert pc.list_value_length(actual).equals(pc.list_value_length(expected)), name
        _assert_same_values(name, pc.list_flatten(actual), pc.list_flatten(expected))
        return
    assert actual.type == expected.type, f"{name}: {actual.type} is not {expected.type}"
    if pa.types.is_floating(actual.type):
        np.testing.assert_allclose(actual, expected, rtol=1e-9, atol=1e-9, err_msg=name)
    else:
        assert actual.equals(expected), f"{name}: values differ"


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns, types and rows match, ignoring row order. Null and NaN are distinct."""
    actual, expected = (
        t.toArrow() if isinstance(t, DataFrame) else t for t in (actual, expected)
    )
    assert actual.column_names == expected.column_names
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    actual, expected = _sort_rows(actual), _sort_rows(expected)
    for name in actual.column_names:
        _assert_same_values(name, actual[name], expected[name])


def approx_equal(expected):
    """Wrap an expected value or list for approximate comparison, matching NaN and null too."""
    if isinstance(expected, list):
        return [approx_equal(value) for value in expected]
    return (
        None
        if expected is None
        else pytest.approx(expected, rel=1e-7, abs=1e-7, nan_ok=True)
    )


def rmse(pdf, column: str) -> float:
    """Return the RMSE of a pandas DataFrame column against the ``label`` column."""
    return float(np.sqrt(((pdf[column] - pdf["label"]) ** 2).mean()))


def copy_with_overrides(source_dir, target_dir: Path, **queries: str) -> str:
    """Mirror ``source_dir`` with symlinks, replacing the named tables with SQL query results."""
    target_dir.mkdir()
    for path in Path(source_dir).glob("*.parquet"):
        if path.stem in queries:
            pq.write_table(
                run_sql(source_dir, queries[path.stem]), target_dir / path.name
            )
        else:
            (target_dir / path.name).symlink_to(path)
    return str(target_dir)
