"""The shop's raw text files: the action log and the comma-separated catalogue."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from recsmith.operators.catalogue import clean_catalogue
from recsmith.sources.schemas import LOG_SCHEMA, PRODUCT_SCHEMA
from recsmith.sources.tables import read_delimited


def load_shop_files(spark: SparkSession, log_path: str, catalogue_path: str) -> DataFrame:
    """Every line of the log (fields joined by U+0001, no quotes) with the title and
    category of its product, which are null if the catalogue lacks it.

    An empty field is null; in the catalogue ``""`` is the empty string, and a
    backslash stands before a quote or backslash within quotes."""
    log = read_delimited(spark, log_path, LOG_SCHEMA)
    products = clean_catalogue(read_delimited(spark, catalogue_path, PRODUCT_SCHEMA, ","))
    return log.join(products.select("item_id", "title", "category"), "item_id", "left").select(*log.columns, "title", "category")
