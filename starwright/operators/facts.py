"""Fact builders: the order-line fact (repeats kept, or optionally removed) and the plan fact."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starwright.functions.money import line_amount, money
from starwright.functions.text import strip_ws, text_digest
from starwright.operators.joins import GuardedLookupError, duplicate_keys, join_small
from starwright.operators.keys import FEED_ORDER_COLS, feed_order_buckets, number_rows
from starwright.schema import FEED_ORDER, STAR_COLUMNS

PLACE = ["City", "State", "CountryRegion"]

#: Columns of a clean order line that define a repeat (batch_id, line_no and loaded_at ignored).
LINE_NUMBERS = ["ProductKey", "CustomerKey", "OrderDate", "Quantity", "NetPrice"]
LINE_TEXTS = ["ProductName", "Brand", "Category", "Subcategory", "CustomerCode", "Name", "Education",
              "Occupation", "City", "State", "CountryRegion", "Continent"]


def attach_geography(clean: DataFrame, geography: DataFrame, rows_without_place: int) -> DataFrame:
    """Add GeographyKey to every clean line, guarded against multiplied and unmatched rows.

    ``geography`` is built from the same lines, so a line can only miss when a place column is
    null (``rows_without_place``, counted by the feed guard), and can only multiply when one
    (City, State, CountryRegion) carries two continents, checked here on the small dimension.
    This proves both guards without another pass over the fact.
    """
    if rows_without_place:
        raise GuardedLookupError(f"{rows_without_place} rows found no geography: a place column is null")
    if duplicate_keys(geography, PLACE).limit(1).count():
        raise GuardedLookupError("a city, state and country carries two continents; the lookup would multiply rows")
    return join_small(clean, geography.select(*PLACE, "GeographyKey"), PLACE, "left")


def fact_sales(lines: DataFrame, start: int = 0) -> DataFrame:
    """Number located lines 1..N in feed order and keep the fact's columns."""
    numbered = number_rows(lines, "SalesKey", FEED_ORDER_COLS, feed_order_buckets(), start)
    return numbered.select(*STAR_COLUMNS["fact_sales"])


def dedup_lines(located: DataFrame) -> DataFrame:
    """Located lines with repeats collapsed to the first copy in feed order, without their texts.

    Lines are repeats if they agree in 17 columns (nulls equal to nulls).  The texts among these are
    compared by their digest, so the shuffle carries a few numbers a line.  ``min`` over the
    feed-order struct combines map-side, so even a group of copies holding a third of the feed is
    reduced in every partition before the shuffle.
    """
    first = F.min(F.struct(*[F.col(c) for c in FEED_ORDER])).alias("__first")
    survivors = (located.withColumn("__texts", text_digest(LINE_TEXTS))
                 .groupBy(*LINE_NUMBERS, "GeographyKey", "__texts").agg(first))
    return survivors.select(*[F.col(f"__first.{c}").alias(c) for c in FEED_ORDER], *LINE_NUMBERS, "GeographyKey",
                            line_amount(F.col("Quantity"), F.col("NetPrice")).alias("SalesAmount"))


def trimmed_forecast(forecast_feed: DataFrame) -> DataFrame:
    """The forecast feed with country and brand trimmed and the amount at 4 places (half-even)."""
    return forecast_feed.select(
        F.col("year").alias("Year"),
        strip_ws(F.col("country_region")).alias("CountryRegion"),
        strip_ws(F.col("brand")).alias("Brand"),
        money(F.col("forecast")).alias("Forecast"))


def fact_forecast(forecast_feed: DataFrame) -> DataFrame:
    """Forecast summed to (Year, CountryRegion, Brand) and numbered in that order.

    Null keys form their own group and stay (so the not-null check rejects them); null amounts add
    nothing and an all-null group sums to null.
    """
    cells = (trimmed_forecast(forecast_feed).groupBy("Year", "CountryRegion", "Brand")
             .agg(F.sum("Forecast").cast("decimal(18,4)").alias("ForecastAmount")))
    keyed = number_rows(cells, "ForecastKey", ["Year", "CountryRegion", "Brand"],
                        buckets=[F.col("Year")])
    return keyed.select(*STAR_COLUMNS["fact_forecast"])
