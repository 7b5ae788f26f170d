"""What changed between a year and the one before: customers, prices and volumes.

Lines are first summed to one row per key and year.  Each of those rows then counts once for its own
year and once as the prior year of the next, so both years meet in one grouping and no join is needed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starwright.functions.money import ratio
from starwright.operators.joins import join_small


def beside_last_year(lines: DataFrame, dim_year: DataFrame, key: str, measures: list[str]) -> DataFrame:
    """Per ``key`` and Year, each measure's sum in that year and, as ``<measure>_py``, in the year before.

    A sum is null without a line in its year.  Only years whose previous year is in the calendar appear.
    """
    yearly = lines.groupBy(key, F.year("OrderDate").alias("Year")).agg(*[F.sum(m).alias(m) for m in measures])
    own = F.struct(F.col("Year"), *[F.col(m) for m in measures],
                   *[F.lit(None).cast(yearly.schema[m].dataType).alias(f"{m}_py") for m in measures])
    later = F.struct((F.col("Year") + 1).alias("Year"),
                     *[F.lit(None).cast(yearly.schema[m].dataType).alias(m) for m in measures],
                     *[F.col(m).alias(f"{m}_py") for m in measures])
    both = yearly.select(key, F.inline(F.array(own, later)))
    paired = both.groupBy(key, "Year").agg(*[F.max(c).alias(c) for c in both.columns if c not in (key, "Year")])
    compared = dim_year.intersect(dim_year.select((F.col("Year") + 1).alias("Year")))
    return join_small(paired, compared, ["Year"], "left_semi")


def _amount(total: Column) -> Column:
    return F.coalesce(total, F.lit(0)).cast("decimal(28,4)")


def sales_change_bridge(lines: DataFrame, dim_customer: DataFrame, dim_year: DataFrame) -> DataFrame:
    """Each year's change in sales by customer type and movement: won, lost, grown, shrunk or same."""
    pairs = beside_last_year(lines, dim_year, "CustomerKey", ["SalesAmount"])
    now, before = F.col("SalesAmount"), F.col("SalesAmount_py")
    movement = (F.when(before.isNull(), "won").when(now.isNull(), "lost")
                .when(now > before, "grown").when(now < before, "shrunk").otherwise("same"))
    typed = join_small(pairs.withColumn("movement", movement), dim_customer.select("CustomerKey", "CustomerType"),
                       ["CustomerKey"])
    return (typed.groupBy("Year", "CustomerType", "movement")
            .agg(F.count(F.lit(1)).alias("customers"), _amount(F.sum(before)).alias("sales_py"),
                 _amount(F.sum(now)).alias("sales"))
            .withColumn("sales_change", (F.col("sales") - F.col("sales_py")).cast("decimal(29,4)")))


def price_volume_effects(lines: DataFrame, dim_product: DataFrame, dim_year: DataFrame) -> DataFrame:
    """Each brand's yearly change in sales, split into price, volume, and products added and dropped.

    Last year's average price values the change in units; what remains of a product's change is price.
    """
    pairs = beside_last_year(lines, dim_year, "ProductKey", ["Quantity", "SalesAmount"])
    now, before = F.col("SalesAmount"), F.col("SalesAmount_py")
    kept = now.isNotNull() & before.isNotNull()
    price = F.coalesce(ratio(before, F.col("Quantity_py")), F.lit(0.0))
    branded = join_small(pairs, dim_product.select("ProductKey", "Brand"), ["ProductKey"])
    return branded.groupBy("Year", "Brand").agg(
        _amount(F.sum(before)).alias("sales_py"), _amount(F.sum(now)).alias("sales"),
        F.coalesce(F.sum(F.when(kept, (F.col("Quantity") - F.col("Quantity_py")) * price)), F.lit(0.0)).alias("volume_effect"),
        F.coalesce(F.sum(F.when(kept, now.cast("double") - F.col("Quantity") * price)), F.lit(0.0)).alias("price_effect"),
        _amount(F.sum(F.when(before.isNull(), now))).alias("added_sales"),
        _amount(F.sum(F.when(now.isNull(), before))).alias("dropped_sales"))
