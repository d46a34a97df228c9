"""Helpers for registering user-defined functions with Spark SQL.

SQL functions are inlined into the query, so predicate pushdown still applies. Use Python only for logic
that SQL can't express.
"""

from collections.abc import Callable, Iterable, Iterator

from pyspark.sql import SparkSession
from pyspark.sql.functions import udtf

from milepost.functions.geo import Box


def register_scalar_function(
    spark: SparkSession, name: str, parameters: str, return_type: str, body: str
) -> None:
    """Register the SQL expression `body` as a session-scoped temporary function."""
    spark.sql(
        f"CREATE OR REPLACE TEMPORARY FUNCTION {name}({parameters}) RETURNS {return_type} RETURN {body}"
    )


def register_table_function(
    spark: SparkSession, name: str, parameters: str, schema: str, query: str
) -> None:
    """Register a SQL query as a table-valued function. Call it with `LATERAL`."""
    register_scalar_function(spark, name, parameters, f"TABLE ({schema})", query)


def register_python_table_function(
    spark: SparkSession, name: str, schema: str, func: Callable[..., Iterable[tuple]]
) -> None:
    """Register a Python function that yields zero or more rows as a UDTF. Call it with `LATERAL`."""

    class TableFunction:
        def eval(self, *args: object) -> Iterator[tuple]:
            yield from func(*args)

    spark.udtf.register(name, udtf(TableFunction, returnType=schema))


def register_geofence(spark: SparkSession, name: str, box: Box) -> None:
    """Register `name(lon, lat)`, which returns true inside the box and false otherwise, never null."""
    predicate = f"double(lon) BETWEEN {box.west}D AND {box.east}D AND double(lat) BETWEEN {box.south}D AND {box.north}D"
    register_scalar_function(
        spark, name, "lon FLOAT, lat FLOAT", "BOOLEAN", f"({predicate}) IS TRUE"
    )
