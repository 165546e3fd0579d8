"""Category statistics over page-to-category links: distinct links, category sizes, the
most used categories and how many categories a page has.

Links are cleaned once (trimmed ids and names, null categories dropped, repeats removed);
every statistic is then one or two aggregates over the distinct links. A category
holding a large share of all links costs one partial row per task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.aggregate import group_size_stats
from tessera.operators.ranking import approx_quantiles, top_k
from tessera.session import table_path
from tessera.sources.links import clean_links, read_link_table


def links(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_links(read_link_table(spark, table_path(data_dir, "wiki_categories")))


def category_links_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct cleaned (doc_id, category) links."""
    return links(spark, data_dir)


def category_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pages per category over the whole long tail."""
    return links(spark, data_dir).groupBy("category").agg(F.count(F.lit(1)).alias("pages"))


def category_top_categories(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` categories with the most pages, ties by name."""
    sizes = category_sizes(spark, data_dir)
    return top_k(sizes, k, [F.col("pages").desc(), F.col("category").asc()]).select(
        "category", "pages", F.col("rank").cast("int")
    )


def _per_page(spark: SparkSession, data_dir: str) -> DataFrame:
    return links(spark, data_dir).groupBy("doc_id").agg(F.count(F.lit(1)).alias("categories"))


def category_page_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pages with links, and the mean, max, sample deviation and exact median of their category counts."""
    return group_size_stats(_per_page(spark, data_dir), "categories", "categories", "pages").select(
        "pages", "mean_categories", "max_categories", "stddev_categories", "median_categories"
    )


def category_page_median_approx(spark: SparkSession, data_dir: str, rel_error: float = 0.1) -> DataFrame:
    """Median categories per page within a rank error of ``rel_error`` * pages, in one pass."""
    approx = approx_quantiles(_per_page(spark, data_dir), "categories", [0.5], rel_error)
    return approx.select(F.col("values")[0].cast("long").alias("median_categories"))


_LINKS_SQL = """
WITH links AS (
  SELECT DISTINCT trim(doc_id, ' "') AS doc_id, trim(category, ' ') AS category
  FROM wiki_categories WHERE category IS NOT NULL),
per_page AS (SELECT doc_id, count(*) AS categories FROM links GROUP BY doc_id),
sizes AS (SELECT category, count(*) AS pages FROM links GROUP BY category)
"""

LINKS_CLEAN_SQL = _LINKS_SQL + "SELECT doc_id, category FROM links"
SIZES_SQL = _LINKS_SQL + "SELECT category, pages FROM sizes"
TOP_CATEGORIES_SQL = _LINKS_SQL + (
    "SELECT category, pages, CAST(row_number() OVER (ORDER BY pages DESC, category) AS INTEGER) AS rank "
    "FROM sizes ORDER BY pages DESC, category LIMIT 10"
)
PAGE_STATS_SQL = _LINKS_SQL + (
    "SELECT count(*) AS pages, avg(categories) AS mean_categories, max(categories) AS max_categories, "
    "stddev_samp(categories) AS stddev_categories, CAST(quantile_disc(categories, 0.5) AS BIGINT) AS median_categories "
    "FROM per_page"
)
