"""Catalogue jobs: cleaning and title vocabularies."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from recsmith.operators import catalogue
from recsmith.sources.tables import read_products
from recsmith.workdir import scratch_path


def clean_catalogue(spark: SparkSession, root: str, report_path: str | None = None) -> DataFrame:
    """One row per product id; with ``report_path`` the count of collapsed
    repeated listings (and rows without an id) is written there."""
    products = read_products(spark, root)
    if report_path:
        catalogue.catalogue_report(products).write.mode("overwrite").parquet(report_path)
    return catalogue.clean_catalogue(products)


def catalogue_report(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Clean the catalogue into ``<out>/products`` and say in ``<out>/report`` how many
    products remain, how many rows have no id and how many listings are repeated.
    ``out``: a fresh folder under the shared checkpoint folder if not given."""
    out = out or scratch_path(spark, "catalogue")
    clean_catalogue(spark, root, f"{out}/report").write.parquet(f"{out}/products")
    return spark.read.parquet(f"{out}/report")


CATALOGUE_REPORT_SQL = """
SELECT COUNT(*) AS n_rows, COUNT(*) - COUNT(item_id) AS n_no_id, COUNT(DISTINCT item_id) AS n_products,
       COUNT(item_id) - COUNT(DISTINCT item_id) AS n_repeated
FROM products
"""


CLEAN_CATALOGUE_SQL = """
SELECT DISTINCT item_id, title, category, brand_id, seller_id
FROM products WHERE item_id IS NOT NULL
"""


def title_words(spark: SparkSession, root: str) -> DataFrame:
    """The distinct lower-cased word set of each product's title."""
    return catalogue.product_words(read_products(spark, root))


_WORDS_SQL = """
SELECT item_id,
       list_sort(list_distinct(list_filter(string_split(lower(coalesce(title, '')), ' '), lambda x: x <> ''))) AS words
FROM (SELECT DISTINCT item_id, title FROM products WHERE item_id IS NOT NULL)
"""

TITLE_WORDS_SQL = (
    "SELECT item_id, words, CAST(len(words) AS INTEGER) AS n_words FROM (" + _WORDS_SQL + ")"
)


def title_word_frequency(spark: SparkSession, root: str) -> DataFrame:
    """How many products use each title word."""
    return catalogue.word_frequency(title_words(spark, root))


TITLE_WORD_FREQUENCY_SQL = (
    "SELECT word, COUNT(*) AS n_items FROM (SELECT item_id, unnest(words) AS word FROM ("
    + _WORDS_SQL
    + ")) GROUP BY word"
)
