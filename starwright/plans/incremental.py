"""Refresh the published star with the sales deliveries that it doesn't hold yet."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starwright.operators.joins import join_small
from starwright.plans.publication import current_star, load_deliveries
from starwright.plans.star_jobs import default_publish_root
from starwright.sources.feeds import read_feeds


def refresh(spark: SparkSession, sales_feed: DataFrame, forecast_feed: DataFrame, feed_batches: DataFrame, root: str) -> DataFrame:
    """Load the sales deliveries of the log that the star under ``root`` doesn't hold yet.

    Starts the star if there is none.  Returns (batch_id, rows_loaded, quantity_loaded) of the
    deliveries loaded by this call; with nothing new it returns no rows and publishes nothing.
    """
    new, star = feed_batches.where(F.col("feed") == "sales").select("batch_id").distinct(), current_star(spark, root)
    if star is not None:
        new = new.join(star.deliveries.select("batch_id"), "batch_id", "left_anti")
    if new.isEmpty():
        return spark.createDataFrame([], "batch_id bigint, rows_loaded bigint, quantity_loaded bigint")
    star = load_deliveries(spark, root, join_small(sales_feed, new, ["batch_id"], "left_semi"), forecast_feed, new)
    return star.deliveries.where(F.col("run") == star.version).select("batch_id", "rows_loaded", "quantity_loaded")


def incremental_star_refresh(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Load the sales deliveries that the published star doesn't hold yet."""
    feeds = read_feeds(spark, tables_dir)
    return refresh(spark, feeds["sales_feed"], feeds["forecast_feed"], feeds["feed_batches"],
                   root or default_publish_root(spark, tables_dir))
