"""Read and write relational database tables over JDBC."""

import uuid
from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Self

from pyspark.sql import DataFrame, DataFrameReader, SparkSession

from milepost.session import is_local_mode
from milepost.storage import materialize

URL_SETTING = "spark.milepost.jdbc.url"

_ROWS_PER_REQUEST = 10_000
_WRITE_ATTEMPTS = 3


@dataclass(frozen=True)
class Database:
    """JDBC connection settings. `connections` limits how many tasks access the database concurrently."""

    url: str
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8

    @classmethod
    def of_session(cls, spark: SparkSession) -> Self:
        """Return the database configured in `spark.milepost.jdbc.url`.

        If the URL is unset, local mode falls back to a new in-memory Derby database. Executors in other
        processes can't access an in-memory database, so the setting is required on a cluster.
        """
        if url := spark.conf.get(URL_SETTING, None):
            return cls(url)
        if not is_local_mode(spark):
            raise RuntimeError(
                f"set {URL_SETTING} to a database that all executors can reach"
            )
        return cls(f"jdbc:derby:memory:milepost_{uuid.uuid4().hex};create=true")

    def create(self, table: str, df: DataFrame) -> None:
        """Write `df` to a new table using batched inserts and one transaction per task.

        If an executor is lost just after committing, Spark retries the task and inserts duplicates.
        The row count is therefore validated after the write, and the table is overwritten on a mismatch.
        """
        df = materialize(df)
        expected_count = df.count()
        writer = df.write.options(
            numPartitions=self.connections, batchsize=_ROWS_PER_REQUEST, truncate=True
        )
        for attempt in range(_WRITE_ATTEMPTS):
            writer.jdbc(
                self.url,
                table,
                "overwrite" if attempt else "errorifexists",
                dict(self.properties),
            )
            count_df = (
                self._reader(df.sparkSession)
                .option("query", f"SELECT COUNT(*) AS n FROM {table}")
                .load()
            )
            if count_df.first()[0] == expected_count:
                return
        raise RuntimeError(
            f"{table} doesn't hold the {expected_count} rows that were written to it"
        )

    def read(self, spark: SparkSession, table: str, split_by: str) -> DataFrame:
        """Read a table in parallel, range-partitioned on the integer column `split_by`."""
        quoted_col = spark._jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(
            self.url
        ).quoteIdentifier(split_by)
        bounds_query = f"SELECT MIN({quoted_col}) AS lowest, MAX({quoted_col}) AS highest FROM {table}"
        lower_bound, upper_bound = (
            self._reader(spark).option("query", bounds_query).load().first()
        )
        reader = self._reader(spark).option("dbtable", table)
        if lower_bound is None:
            return reader.load()
        return reader.options(
            partitionColumn=split_by,
            lowerBound=lower_bound,
            upperBound=upper_bound,
            numPartitions=self.connections,
        ).load()

    def _reader(self, spark: SparkSession) -> DataFrameReader:
        return spark.read.format("jdbc").options(
            **self.properties, url=self.url, fetchsize=_ROWS_PER_REQUEST
        )
