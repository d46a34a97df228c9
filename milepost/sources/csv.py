"""Read and write headerless CSV files with an explicit schema."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    regexp_extract,
    replace,
    substr,
    substring,
    when,
)
from pyspark.sql.types import StringType, StructType

from milepost.sources.catalog import create_table, table_location
from milepost.storage import SharedPath

# A field is either quoted, with embedded quotes doubled, or contains no quotes or commas.
_FIELD_PATTERN = r'("(?:[^"\r\n]++|"")*+"|[^",\r\n]*+)'

# The null marker starts with a Unicode noncharacter. Values that also start with it are escaped by doubling it.
_ESCAPE = "\uffff"
NULL_MARKER = f"{_ESCAPE}NULL"

LOSSLESS_OPTIONS = {
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "nullValue": NULL_MARKER,
    # Without quoting, a leading U+FEFF in a file's first value would be stripped as a byte-order mark.
    "quoteAll": "true",
    "multiLine": "true",
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "mode": "FAILFAST",
}


def scan_csv(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read CSV files with one record per line. See `parse_csv` for the parsing rules."""
    return parse_csv(spark.read.text(path).toDF("raw_line"), schema)


def parse_csv(raw_df: DataFrame, schema: str) -> DataFrame:
    """Parse each `raw_line` as one CSV record and validate it against `schema`.

    Returns one row per line with the schema columns, the input columns and a `status` of `ok`, `empty` or
    `malformed`. Spark's CSV reader treats stray and unclosed quotes as text. Here they mark a line as
    malformed, as does a wrong field count or a value that cannot be cast to its type. An empty field is
    null, and `""` is the empty string.
    """
    fields = StructType.fromDDL(schema).fields
    pattern = rf"\A{','.join([_FIELD_PATTERN] * len(fields))}\z"
    raw_cols = (
        regexp_extract("raw_line", pattern, n).alias(field.name)
        for n, field in enumerate(fields, start=1)
    )
    extracted_df = raw_df.select(*raw_cols, "*")
    is_valid = F.col("raw_line").rlike(pattern)
    typed_cols = {}
    for field in fields:
        raw_col = F.col(field.name)
        unquoted_col = replace(
            substring(raw_col, 2, length(raw_col) - 2), lit('""'), lit('"')
        )
        text_col = when(raw_col.startswith('"'), unquoted_col).when(
            raw_col != "", raw_col
        )
        typed_cols[field.name] = text_col.try_cast(field.dataType)
        if field.dataType != StringType():
            is_valid &= text_col.isNull() | typed_cols[field.name].isNotNull()
    status = (
        when(F.col("raw_line") == "", "empty")
        .when(is_valid, "ok")
        .otherwise("malformed")
    )
    output_cols = {
        name: when(F.col("status") == "ok", col) for name, col in typed_cols.items()
    }
    return extracted_df.withColumn("status", status).withColumns(output_cols)


def create_csv_table(
    spark: SparkSession, table_name: str, schema: str, path: str
) -> None:
    """Create an external CSV table at `path`, or verify that the existing table has that location."""
    folder = SharedPath(spark, path)
    if not spark.catalog.tableExists(table_name):
        folder.make_folder()
        create_table(
            spark, table_name, schema, folder.qualified(), "csv", LOSSLESS_OPTIONS
        )
    elif (location := table_location(spark, table_name)) != folder.qualified():
        raise ValueError(
            f"the table {table_name} is stored in {location}, not in {path}; choose another name"
        )


def insert_csv(df: DataFrame, table_name: str) -> None:
    """Append rows to a CSV table, matching columns by position."""
    df = df.toDF(*df.sparkSession.table(table_name).columns)
    _transform_escaped_strings(
        df, lambda col: concat(lit(_ESCAPE), col)
    ).write.insertInto(table_name)


def read_csv_table(spark: SparkSession, table_name: str) -> DataFrame:
    """Read a table written by `insert_csv`, preserving nulls, whitespace, quotes, backslashes and line breaks."""
    return _transform_escaped_strings(
        spark.table(table_name), lambda col: substr(col, lit(2))
    )


def _transform_escaped_strings(
    df: DataFrame, transform: Callable[[Column], Column]
) -> DataFrame:
    string_cols = {name: F.col(name) for name, dtype in df.dtypes if dtype == "string"}
    return df.withColumns(
        {
            name: when(col.startswith(_ESCAPE), transform(col)).otherwise(col)
            for name, col in string_cols.items()
        }
    )
