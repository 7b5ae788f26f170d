"""Dimension builders.  Each takes the cleaned feed (or another dimension) and returns a DataFrame.

"First row" means first in feed order (loaded_at, batch_id, line_no), taken with ``min_by`` so the
aggregate combines map-side: a customer holding a third of all rows costs no more than any other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starwright.functions.customers import contextual_fill, customer_label
from starwright.functions.dates import calendar_columns
from starwright.operators.joins import join_small
from starwright.operators.keys import number_rows
from starwright.schema import FEED_ORDER


def feed_position():
    """The feed-order sort key as one struct column."""
    return F.struct(*[F.col(c) for c in FEED_ORDER])


def first_row_per_key(df: DataFrame, key: str, attrs: list[str]) -> DataFrame:
    """One row per ``key`` carrying ``attrs`` from the key's first row in feed order, nulls included."""
    first = F.min_by(F.struct(*[F.col(a) for a in attrs]), feed_position()).alias("__first")
    return df.groupBy(key).agg(first).select(key, *[F.col(f"__first.{a}").alias(a) for a in attrs])


def first_non_null_per_key(df: DataFrame, key: str, attrs: list[str]) -> DataFrame:
    """One row per ``key`` with, for each attribute separately, its first non-null value in feed order."""
    picks = [F.min_by(F.col(a), F.when(F.col(a).isNotNull(), feed_position())).alias(a)
             for a in attrs]
    return df.groupBy(key).agg(*picks)


def dim_product(clean: DataFrame) -> DataFrame:
    """One row per product with the attributes of its first order line."""
    return first_row_per_key(clean, "ProductKey",
                             ["ProductName", "Brand", "Category", "Subcategory"])


def dim_geography(clean: DataFrame) -> DataFrame:
    """Distinct places numbered 1..N in CountryRegion, State, City, Continent order."""
    places = clean.select("City", "State", "CountryRegion", "Continent").distinct()
    keyed = number_rows(places, "GeographyKey", ["CountryRegion", "State", "City", "Continent"],
                        buckets=[F.col("CountryRegion")])
    return keyed.select("GeographyKey", "City", "State", "CountryRegion", "Continent")


def customer_first_rows(clean: DataFrame) -> DataFrame:
    """Code, name, education, occupation and type of each customer's first order line."""
    return first_row_per_key(clean, "CustomerKey",
                             ["CustomerCode", "Name", "Education", "Occupation", "CustomerType"])


def name_holders(customers: DataFrame, name_col: str = "Name") -> DataFrame:
    """How many customers hold each non-null name."""
    return (customers.where(F.col(name_col).isNotNull())
            .groupBy(name_col).agg(F.count(F.lit(1)).alias("holders")))


def with_labels(customers: DataFrame) -> DataFrame:
    """Add CustomerLabel; names are counted over these customers before nulls are filled.

    The name counts are an aggregate joined back on the named customers only, so the unnamed
    customers (often most business accounts) never gather on one task.
    """
    holders = name_holders(customers)
    named = join_small(customers.where(F.col("Name").isNotNull()), holders, ["Name"], "left")
    unnamed = customers.where(F.col("Name").isNull()).withColumn("holders", F.lit(None).cast("long"))
    both = named.unionByName(unnamed)
    return both.withColumn("CustomerLabel", customer_label(
        F.col("CustomerCode"), F.col("Name"), F.col("CustomerType"), F.col("holders"))).drop("holders")


def dim_customer(clean: DataFrame) -> DataFrame:
    """One row per customer: first-row attributes, fallbacks by type, label, name ('' when null)."""
    labelled = with_labels(customer_first_rows(clean))
    filled = labelled.withColumns({
        "Education": contextual_fill(F.col("Education"), F.col("CustomerType")),
        "Occupation": contextual_fill(F.col("Occupation"), F.col("CustomerType")),
        "CustomerName": F.coalesce(F.col("Name"), F.lit("")),
    })
    return filled.select("CustomerKey", "CustomerCode", "CustomerName", "CustomerLabel",
                         "CustomerType", "Education", "Occupation")


def dim_brand(clean: DataFrame) -> DataFrame:
    """Distinct brands that have sales."""
    return clean.select("Brand").distinct()


def dim_country(geography: DataFrame) -> DataFrame:
    """Distinct (CountryRegion, Continent) pairs of the geography dimension."""
    return geography.select("CountryRegion", "Continent").distinct()


def date_span(clean: DataFrame) -> DataFrame:
    """One row with the first and last OrderDate."""
    return clean.agg(F.min("OrderDate").alias("first"), F.max("OrderDate").alias("last"))


def dim_date_from_span(span: DataFrame) -> DataFrame:
    """Every day from 1 January of the first year to 31 December of the last, with 14 attributes."""
    days = span.select(F.explode(F.sequence(
        F.make_date(F.year("first"), F.lit(1), F.lit(1)),
        F.make_date(F.year("last"), F.lit(12), F.lit(31)),
        F.expr("INTERVAL 1 DAY"))).alias("d"))
    return days.select(*calendar_columns(F.col("d")))


def dim_date(clean: DataFrame) -> DataFrame:
    """The gap-free daily calendar covering every whole year that has sales."""
    return dim_date_from_span(date_span(clean))


def dim_year(calendar_dim: DataFrame) -> DataFrame:
    """Distinct years of the calendar, including years without sales."""
    return calendar_dim.select("Year").distinct()


def ordered(df: DataFrame, *cols: str) -> DataFrame:
    """Sort a (small) dimension for presentation."""
    return df.orderBy(*[F.col(c).asc_nulls_last() for c in cols])


def customer_name_counts(dim: DataFrame) -> DataFrame:
    """Names held by two or more customers (before nulls become '')."""
    return name_holders(dim).where(F.col("holders") > 1)


__all__ = ["dim_product", "dim_geography", "dim_customer", "dim_brand", "dim_country", "dim_date",
           "dim_year", "first_row_per_key", "first_non_null_per_key", "customer_first_rows",
           "with_labels", "name_holders"]
