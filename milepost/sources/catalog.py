"""Helpers for managing Spark catalog tables and views and running SQL against them."""

import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from typing import Any, Self
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.catalog import Table
from pyspark.sql.types import StructType

from milepost.storage import SharedPath, materialize, create_scratch_folder


@contextmanager
def scratch_database(spark: SparkSession) -> Iterator[str]:
    """Temporarily switch to a new, empty database and yield its catalog-qualified name.

    The database is dropped on exit. External tables keep their files, so DataFrames over them remain
    readable.
    """
    previous_db = spark.catalog.currentDatabase()
    scratch_db = f"milepost_{uuid.uuid4().hex}"
    spark.sql(
        f"CREATE DATABASE {scratch_db} LOCATION {{location}}",
        location=create_scratch_folder(spark).uri,
    )
    try:
        spark.catalog.setCurrentDatabase(scratch_db)
        yield f"{spark.catalog.currentCatalog()}.{scratch_db}"
    finally:
        spark.catalog.setCurrentDatabase(previous_db)
        spark.sql(f"DROP DATABASE {scratch_db} CASCADE")


def create_table(
    spark: SparkSession,
    table_name: str,
    schema: StructType | str,
    path: str,
    file_format: str = "parquet",
    options: Mapping[str, str] | None = None,
) -> None:
    """Create an external table over the files in `path`. The name may be qualified with a database and catalog."""
    table_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    spark.catalog.createTable(
        table_name, path, file_format, table_schema, **(options or {})
    )


def table_location(spark: SparkSession, table_name: str) -> str | None:
    """Return a table's fully qualified storage location, or None for a view."""
    details = spark.sql(
        "DESCRIBE TABLE EXTENDED IDENTIFIER(:name)", {"name": table_name}
    ).collect()
    location = {row.col_name: row.data_type for row in details}.get("Location")
    return location and SharedPath(spark, unquote(location)).qualified()


@contextmanager
def temporary_tables(**tables: DataFrame) -> Iterator[None]:
    """Register batch or streaming DataFrames as temporary views for the duration of the block.

    A temporary view shadows a permanent table with the same unqualified name; the qualified name still resolves
    to the permanent table. Raises if a temporary view with that name already exists.
    """
    registered_views = []
    try:
        for name, df in tables.items():
            df.createTempView(name)
            registered_views.append(name)
        yield
    finally:
        for name in registered_views:
            tables[name].sparkSession.catalog.dropTempView(name)


def run_statements(
    spark: SparkSession, *statements: str, **parameters: Any
) -> DataFrame:
    """Run SQL statements in order and return the last result. `:name` parameters are bound, never interpolated."""
    *leading_statements, last_statement = statements
    for statement in leading_statements:
        spark.sql(statement, args=parameters)
    return spark.sql(last_statement, args=parameters)


def resolve_permanent_table(spark: SparkSession, table_name: str) -> Table:
    """Resolve an unqualified table name in a new session on the same database, bypassing temporary views."""
    new_session = spark.newSession()
    new_session.catalog.setCurrentCatalog(spark.catalog.currentCatalog())
    new_session.catalog.setCurrentDatabase(spark.catalog.currentDatabase())
    return new_session.catalog.getTable(table_name)


class InsertSet:
    """A set of deferred INSERT statements that share a single read of their inputs.

    Nothing is read or written until `run`, which materializes the inputs once so that all inserts see the same
    snapshot even if the sources change. The writes are not atomic across tables.
    """

    def __init__(self, spark: SparkSession, **inputs: DataFrame):
        self._spark = spark
        self._inputs = inputs
        self._statements: list[tuple[str, dict[str, Any]]] = []

    def add(self, statement: str, **parameters: Any) -> Self:
        """Queue an INSERT statement that references the inputs by name."""
        self._statements.append((statement, parameters))
        return self

    def run(self) -> None:
        with temporary_tables(
            **{name: materialize(df) for name, df in self._inputs.items()}
        ):
            for statement, parameters in self._statements:
                self._spark.sql(statement, args=parameters)
