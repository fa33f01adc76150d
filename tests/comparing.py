"""Helpers for building small DataFrames and comparing Spark results with DuckDB results or with each other."""

from __future__ import annotations

import importlib
import importlib.util
import math
import re
from collections.abc import Callable, Iterable

import duckdb
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from scoreloom.tables import SCHEMAS

# Plan operators that compare all row pairs, collect a whole group in memory or run row-at-a-time Python UDFs.
FORBIDDEN_PLAN_PATTERN = re.compile(
    "CartesianProduct|NestedLoopJoin|BatchEvalPython|collect_list|collect_set"
)


def make_df(spark: SparkSession, rows: Iterable[tuple], schema: str) -> DataFrame:
    """Create a small DataFrame whose size is known to the optimizer."""
    struct_type = StructType.fromDDL(schema)
    table = pa.Table.from_pylist(
        [dict(zip(struct_type.names, row)) for row in rows],
        to_arrow_schema(struct_type),
    )
    return spark.createDataFrame(table, struct_type)


def evaluate_expression(
    spark: SparkSession,
    expression: Callable[[Column], Column],
    inputs: Iterable,
    data_type: str,
) -> list:
    """Evaluate an expression on the executors and return its results in input order."""
    df = make_df(spark, enumerate(inputs), f"position long, x {data_type}").repartition(
        2
    )
    return [
        value for _, value in sorted(df.select("position", expression(df.x)).collect())
    ]


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as printed by ``explain("formatted")``."""
    return df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )


def get_reference_sql(query: Callable[..., DataFrame]) -> str | None:
    """Return a built-in query's reference SQL from its companion ``_sql`` module, or None if it has none."""
    sql_module_name = f"{query.__module__}_sql"
    if importlib.util.find_spec(sql_module_name) is None:
        return None
    return getattr(
        importlib.import_module(sql_module_name), query.__name__.upper(), None
    )


def run_sql(statement: str, data_dir: str) -> pa.Table:
    """Run a SQL statement in DuckDB against the tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM '{data_dir}/{name}.parquet'"
            )
        return pa.table(connection.sql(statement))


def fetch_sql_rows(statement: str, data_dir: str) -> list[dict]:
    """Run a SQL statement and return its rows as dictionaries."""
    return run_sql(statement, data_dir).to_pylist()


def assert_same_table(
    actual: pa.Table | DataFrame, expected: pa.Table | DataFrame
) -> None:
    """Assert that column names, types and rows match, ignoring row order."""
    actual, expected = (
        table.toArrow() if isinstance(table, DataFrame) else table
        for table in (actual, expected)
    )
    assert _get_column_types(actual) == _get_column_types(expected)
    assert_same_rows(
        zip(*actual.to_pydict().values()), zip(*expected.to_pydict().values())
    )


def assert_same_rows(actual: Iterable[tuple], expected: Iterable[tuple]) -> None:
    """Assert that the rows match, ignoring order. Doubles are compared with a tolerance, and NaN equals NaN."""
    actual, expected = (
        sorted(map(tuple, rows), key=_sort_key) for rows in (actual, expected)
    )
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for row, expected_row in zip(actual, expected):
        assert len(row) == len(expected_row) and all(
            map(_is_same, row, expected_row)
        ), f"{row} instead of {expected_row}"


def _get_column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [
        (field.name, str(field.type).removeprefix("large_").removesuffix("_view"))
        for field in table.schema
    ]


def _sort_key(row: tuple) -> list[str]:
    return [
        f"{value + 0.0:.6e}" if isinstance(value, float) else repr(value)
        for value in row
    ]


def _is_same(found: object, wanted: object) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-12) or (
            math.isnan(found) and math.isnan(wanted)
        )
    return found == wanted
