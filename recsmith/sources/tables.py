"""Scans of the shop's tables.

Parquet copies are read with the fixed all-string schema applied by name, so
column pruning and filter pushdown reach the scan.  Raw text files (the
production form) are read with ``read_delimited``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from recsmith.sources.schemas import (
    FIELD_SEP,
    LOG_SCHEMA,
    PRODUCT_SCHEMA,
    REVIEW_SCHEMA,
)


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """A Parquet table ``<root>/<name>.parquet``."""
    return spark.read.parquet(table_path(root, name))


def _conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    return df.select(
        *[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields]
    )


def read_log(spark: SparkSession, root: str, name: str = "behavior_log") -> DataFrame:
    """The behaviour log with its fixed all-string schema."""
    return _conform(read_table(spark, root, name), LOG_SCHEMA)


def read_products(spark: SparkSession, root: str, name: str = "products") -> DataFrame:
    """The product catalogue with its fixed all-string schema."""
    return _conform(read_table(spark, root, name), PRODUCT_SCHEMA)


def read_reviews(spark: SparkSession, root: str, name: str = "reviews") -> DataFrame:
    return _conform(read_table(spark, root, name), REVIEW_SCHEMA)


def read_delimited(
    spark: SparkSession, path: str, schema: T.StructType, sep: str = FIELD_SEP
) -> DataFrame:
    """Headerless delimited text with a fixed schema of strings; an empty field is
    null, and empty lines are left out.

    Fields of comma files (``sep=","``) may be quoted, with a backslash before an
    inner quote or backslash; ``""`` is the empty string.  With any other separator a
    double quote is an ordinary character.
    """
    if sep != ",":
        # not the CSV reader, which takes a line of separators for an empty one
        fields = F.split("value", f"\\Q{sep}\\E", -1)
        columns = (F.nullif(F.get(fields, F.lit(i)), F.lit("")).cast(f.dataType).alias(f.name) for i, f in enumerate(schema))
        return spark.read.text(path).where("value <> ''").select(*columns)
    return (
        spark.read.schema(schema)
        .option("sep", sep)
        .option("header", "false")
        .option("quote", '"')
        .option("escape", "\\")
        .option("nullValue", "\uffff")  # no character, so "" is not taken for null
        .option("mode", "PERMISSIVE")
        .csv(path)
    )


def write_delimited(df: DataFrame, path: str, sep: str = FIELD_SEP) -> None:
    """Write a table as headerless delimited text (the shop's log format)."""
    (
        df.write.mode("errorifexists")
        .option("sep", sep)
        .option("header", "false")
        .option("quote", "\u0000")
        .option("escape", "\u0000")
        .option("nullValue", "")
        .option("emptyValue", "")
        .csv(path)
    )
