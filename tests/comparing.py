"""Comparing a job's result with its SQL definition or with another result."""

from collections.abc import Callable, Iterable
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from segmentry.definitions import build_definition_sql


def run_jobs(spark, jobs: Iterable[Callable], data_dir: str) -> dict[str, Future]:
    """Each job's rows or error by name. On small inputs jobs mostly wait for Spark, so several run at a time."""

    def rows_of(job: Callable) -> pa.Table:
        return job(spark, data_dir).toArrow()

    with ThreadPoolExecutor(5) as pool:
        return {job.__name__: pool.submit(rows_of, job) for job in jobs}


def run_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.execute(
                f"CREATE VIEW {path.stem} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
            )
        return pa.table(connection.sql(sql))


def run_sql_definition(name: str, data_dir: str) -> pd.DataFrame:
    """The result of a SQL definition."""
    return run_sql(build_definition_sql(name), data_dir).to_pandas()


def index_by_customer(rows) -> pd.DataFrame:
    return (
        (rows if isinstance(rows, pd.DataFrame) else rows.toPandas())
        .set_index("customer_unique_id")
        .sort_index()
    )


def read_output_table(folder, name: str) -> pd.DataFrame:
    return pd.read_parquet(folder / name)


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """The same columns, types and rows in any order. Floats may differ by rounding errors."""
    actual, expected = (
        table.toArrow() if isinstance(table, DataFrame) else table
        for table in (actual, expected)
    )
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows
    floats = [field.name for field in actual.schema if pa.types.is_floating(field.type)]
    order = [
        (field.name, "ascending")
        for field in actual.schema
        if not pa.types.is_nested(field.type)
    ]
    order.sort(key=lambda key: key[0] in floats)
    actual, expected = actual.sort_by(order), expected.sort_by(order)
    for name in actual.column_names:
        if name in floats:
            assert actual[name].is_null().equals(expected[name].is_null()), name
            np.testing.assert_allclose(
                actual[name], expected[name], rtol=1e-9, atol=1e-12, err_msg=name
            )
        else:
            assert actual[name].to_pylist() == expected[name].to_pylist(), name


def assert_matches_definition(
    actual: DataFrame | pa.Table, name: str, data_dir: str
) -> None:
    assert_same_rows(actual, run_sql(build_definition_sql(name), data_dir))
