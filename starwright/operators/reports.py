"""The tables behind the report page and the findings drawn from it.

Every report aggregates order lines first and attaches labels (product names, customer labels,
types) afterwards, so large dimensions meet small aggregates.  Top-N cuts use ``orderBy().limit()``
(each task keeps its own top N before the merge), and shares are taken before the cut.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starwright.functions.money import ratio
from starwright.operators.joins import join_small
from starwright.operators.measures import Slicers, evaluate, scoped_lines
from starwright.operators.quality import side_by_side, union_all
from starwright.schema import BUSINESS

#: The selection reports open with.
LATEST_YEAR = Slicers(years=(2023,))


def slice_facts(star, slicers: Slicers = Slicers()) -> DataFrame:
    """(fact, rows, amount, forecast_valid): what the slicers leave of each fact.

    A state slicer cannot reach the forecast, which is then flagged invalid.
    """
    lines = scoped_lines(star, [], slicers)
    sales = lines.agg(F.lit("sales").alias("fact"), F.count(F.lit(1)).alias("rows"),
                      F.sum("SalesAmount").alias("amount"))
    fc = star.fact_forecast
    for col, values in (("Year", slicers.years), ("CountryRegion", slicers.countries),
                        ("Brand", slicers.brands)):
        if values is not None:
            fc = fc.where(F.col(col).isin(*values))
    forecast = fc.agg(F.lit("forecast").alias("fact"), F.count(F.lit(1)).alias("rows"),
                      F.sum("ForecastAmount").alias("amount"))
    out = union_all([sales, forecast])
    return out.select("fact", "rows", F.col("amount").cast("decimal(28,4)").alias("amount"),
                      F.lit(slicers.states is None).alias("forecast_valid"))


def drill_across(star, by: list[str] = ("Year", "CountryRegion", "Brand"),
                 slicers: Slicers = Slicers()) -> DataFrame:
    """Actual sales (0 when none) and forecast (null when none) aligned at a grain both facts share."""
    out = evaluate(star, ["total_sales", "total_forecast"], list(by), slicers)
    return out.select(*by, F.coalesce(F.col("total_sales"), F.lit(0)).cast("decimal(28,4)").alias("actual"),
                      F.col("total_forecast").cast("decimal(28,4)").alias("forecast"))


def kpi_summary(star, slicers: Slicers = LATEST_YEAR) -> DataFrame:
    """The headline cards under the slicers, as one row."""
    out = evaluate(star, ["total_sales", "total_quantity", "total_order_lines", "distinct_customers",
                          "sales_prior_year", "sales_yoy_pct", "total_forecast",
                          "forecast_variance", "forecast_variance_pct"], [], slicers)
    return out.select(
        F.col("total_sales").cast("decimal(28,4)").alias("total_sales"), "total_quantity",
        F.col("total_order_lines").alias("order_lines"), "distinct_customers",
        F.col("sales_prior_year").cast("decimal(28,4)").alias("sales_py"), "sales_yoy_pct",
        F.col("total_forecast").cast("decimal(28,4)").alias("total_forecast"),
        "forecast_variance", "forecast_variance_pct")


#: Calendar labels and the numeric column that puts them in time order.
CHRONOLOGICAL_PARTNERS = {"MonthName": "MonthNumber", "MonthShort": "MonthNumber",
                          "month_short": "MonthNumber", "MonthYear": "MonthYearSort",
                          "DayName": "DayOfWeek", "QuarterName": "Quarter"}


def chronological_order(df: DataFrame, *labels: str) -> DataFrame:
    """Sort calendar labels in time order (by their numeric partner), not alphabetically."""
    keys = [CHRONOLOGICAL_PARTNERS.get(label, label) for label in labels]
    return df.orderBy(*keys)


def monthly_trend(star, slicers: Slicers = Slicers()) -> DataFrame:
    """(MonthNumber, Year, month_short, sales): one series per year; the year slicer is ignored."""
    out = evaluate(star, ["total_sales"], ["MonthNumber", "Year", "MonthShort"],
                   slicers.without_years())
    out = out.select("MonthNumber", "Year", F.col("MonthShort").alias("month_short"),
                     F.col("total_sales").alias("sales"))
    return chronological_order(out, "month_short", "Year")


def _vs_forecast(star, dim_col: str, slicers: Slicers) -> DataFrame:
    out = evaluate(star, ["total_sales", "total_forecast", "forecast_variance",
                          "forecast_variance_pct"], [dim_col], slicers, frame="dimension")
    return out.select(dim_col,
                      F.coalesce(F.col("total_sales"), F.lit(0)).cast("decimal(28,4)").alias("actual"),
                      F.col("total_forecast").cast("decimal(28,4)").alias("forecast"),
                      F.col("forecast_variance").alias("variance"),
                      F.col("forecast_variance_pct").alias("variance_pct"))


def brand_vs_forecast(star, slicers: Slicers = LATEST_YEAR) -> DataFrame:
    """Actual against forecast for every brand in scope, sold or not."""
    return _vs_forecast(star, "Brand", slicers)


def country_vs_forecast(star, slicers: Slicers = LATEST_YEAR) -> DataFrame:
    """Actual against forecast for every country in scope, sold to or not."""
    return _vs_forecast(star, "CountryRegion", slicers)


def product_sales(star, slicers: Slicers) -> DataFrame:
    return (scoped_lines(star, [], slicers).groupBy("ProductKey")
            .agg(F.sum("SalesAmount").alias("sales")))


def top_products(star, slicers: Slicers = LATEST_YEAR, n: int = 10) -> DataFrame:
    """(rank, ProductKey, ProductName, sales, share): the n best sellers in scope.

    Shares are of all sales in scope, taken before the cut; ties rank by ProductKey.
    """
    per_product = product_sales(star, slicers)
    total = per_product.agg(F.sum("sales").alias("__total"))
    top = per_product.orderBy(F.desc("sales"), F.asc("ProductKey")).limit(n)
    ranked = top.withColumn("rank", F.row_number().over(
        Window.orderBy(F.desc("sales"), F.asc("ProductKey"))).cast("int"))
    with_total = side_by_side(total).withColumn("__one", F.lit(1))
    ranked = ranked.withColumn("__one", F.lit(1)).join(F.broadcast(with_total), "__one")
    named = join_small(ranked, star.dim_product.select("ProductKey", "ProductName"), ["ProductKey"],
                       "left")
    return named.select("rank", "ProductKey", "ProductName", "sales",
                        ratio(F.col("sales"), F.col("__total")).alias("share"))


def customer_sales(star, slicers: Slicers) -> DataFrame:
    """Summed SalesAmount per customer in scope (combined map-side, so hot customers are cheap)."""
    return (scoped_lines(star, [], slicers).groupBy("CustomerKey")
            .agg(F.sum("SalesAmount").alias("sales")))


def top_customers(star, slicers: Slicers, n: int) -> DataFrame:
    """The n customers with the largest sales in scope, ties by CustomerKey."""
    return (customer_sales(star, slicers)
            .orderBy(F.desc("sales"), F.asc("CustomerKey")).limit(n))


def customer_quarter_matrix(star, slicers: Slicers = LATEST_YEAR, n: int = 10) -> DataFrame:
    """The top customers' sales at three levels: total, per quarter, per quarter and category."""
    top = top_customers(star, slicers, n).select("CustomerKey")
    lines = scoped_lines(star, ["Quarter", "Category"], slicers)
    mine = lines.join(F.broadcast(top), "CustomerKey", "left_semi")
    rolled = (mine.rollup("CustomerKey", "Quarter", "Category")
              .agg(F.sum("SalesAmount").alias("sales"), F.grouping_id().alias("__gid"))
              .where(F.col("CustomerKey").isNotNull() & (F.col("__gid") < 4)))
    level = F.when(F.col("__gid") == 0, 2).when(F.col("__gid") == 1, 1).otherwise(0)
    labels = star.dim_customer.select("CustomerKey", "CustomerLabel")
    out = join_small(rolled.withColumn("level", level.cast("int")), labels, ["CustomerKey"], "left")
    return out.select("CustomerKey", "CustomerLabel", "level", "Quarter", "Category", "sales")


def revenue_concentration(star, slicers: Slicers = LATEST_YEAR, n: int = 10) -> DataFrame:
    """(total_sales, business_share, top_n_share) of the revenue in scope."""
    per_customer = customer_sales(star, slicers)
    typed = join_small(per_customer, star.dim_customer.select("CustomerKey", "CustomerType"),
                       ["CustomerKey"], "left")
    totals = typed.agg(F.sum("sales").alias("total_sales"),
                       F.sum(F.when(F.col("CustomerType") == BUSINESS, F.col("sales"))).alias("__biz"))
    top = (per_customer.orderBy(F.desc("sales"), F.asc("CustomerKey")).limit(n)
           .agg(F.sum("sales").alias("__top")))
    row = side_by_side(totals, top)
    return row.select(F.col("total_sales").cast("decimal(28,4)").alias("total_sales"),
                      ratio(F.coalesce(F.col("__biz"), F.lit(0)), F.col("total_sales")).alias("business_share"),
                      ratio(F.coalesce(F.col("__top"), F.lit(0)), F.col("total_sales")).alias("top_n_share"))


def purchase_seasonality(star, k: int = 2) -> DataFrame:
    """Share of each customer's yearly spend that falls in its k biggest quarters.

    Quarter totals (missing quarters count 0) are gathered per customer and year, at most four
    values, sorted, and the k largest summed; ties do not change the sum.
    """
    lines = scoped_lines(star, ["Year", "Quarter"], Slicers())
    quarters = lines.groupBy("CustomerKey", "Year", "Quarter").agg(F.sum("SalesAmount").alias("q"))
    yearly = quarters.groupBy("CustomerKey", "Year").agg(
        F.sum("q").alias("sales"), F.sort_array(F.collect_list("q"), asc=False).alias("__qs"))
    top_k = F.aggregate(F.slice(F.col("__qs"), 1, k), F.lit(0).cast("decimal(28,4)"),
                        lambda acc, x: (acc + x).cast("decimal(28,4)"))
    shares = (yearly.where(F.col("sales") > 0)
              .withColumn("top2_share", ratio(top_k, F.col("sales"))).drop("__qs"))
    typed = join_small(shares, star.dim_customer.select("CustomerKey", "CustomerType"),
                       ["CustomerKey"], "left")
    return typed.select("CustomerKey", "Year", "CustomerType",
                        F.col("sales").cast("decimal(28,4)").alias("sales"), "top2_share")


def distinct_customers_rollup(star) -> DataFrame:
    """Distinct customers per (Year, Quarter), per Year, and overall; each level recomputed."""
    lines = scoped_lines(star, ["Year", "Quarter"], Slicers())
    return lines.rollup("Year", "Quarter").agg(F.count_distinct("CustomerKey").alias("customers"))


def approx_distinct_customers(star, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct customers per order month (relative error about ``rsd``)."""
    lines = scoped_lines(star, ["Year", "MonthNumber"], Slicers())
    return lines.groupBy("Year", "MonthNumber").agg(
        F.approx_count_distinct("CustomerKey", rsd).cast("double").alias("customers_estimate"))


def color_family_sales(star) -> DataFrame:
    """Sales per product line, with the colour (last word of the product name) taken off."""
    name = F.col("ProductName")
    has_space = name.contains(" ")
    products = star.dim_product.select(
        "ProductKey",
        F.when(has_space, F.regexp_extract(name, r"(?s)^(.*) [^ ]*$", 1)).otherwise(name).alias("product_line"),
        F.when(has_space, F.substring_index(name, " ", -1)).alias("colour"))
    sales = product_sales(star, Slicers())
    joined = products.join(sales, "ProductKey", "left")
    return joined.groupBy("product_line").agg(
        F.count(F.lit(1)).alias("products"), F.count_distinct("colour").alias("colours"),
        F.coalesce(F.sum("sales"), F.lit(0)).cast("decimal(28,4)").alias("sales"))


#: The report page's visuals: how each table is computed, and which of its columns label a figure.
DASHBOARD = {
    "kpi_cards": (kpi_summary, []),
    "monthly_trend": (monthly_trend, ["Year", "MonthNumber"]),
    "brand_vs_forecast": (brand_vs_forecast, ["Brand"]),
    "country_vs_forecast": (country_vs_forecast, ["CountryRegion"]),
    "top_products": (top_products, ["rank", "ProductKey", "ProductName"]),
    "customer_quarter_matrix": (customer_quarter_matrix, ["CustomerKey", "CustomerLabel", "level", "Quarter", "Category"]),
}


def dashboard_tables(star, slicers: Slicers = LATEST_YEAR) -> dict[str, DataFrame]:
    """Every table behind the report page for one slicer selection."""
    return {visual: table(star, slicers) for visual, (table, _) in DASHBOARD.items()}


def dashboard_figures(star, slicers: Slicers = LATEST_YEAR) -> DataFrame:
    """(visual, labels, measure, value): every figure on the report page, one per row.

    ``labels`` holds the text of the figure's label columns in the order of ``DASHBOARD``; a
    subtotal has null for the labels it sums over.
    """
    parts = []
    for visual, table in dashboard_tables(star, slicers).items():
        labels = DASHBOARD[visual][1]
        figures = [c for c in table.columns if c not in labels and c != "month_short"]
        wide = table.select(F.array(*[F.col(c).cast("string") for c in labels]).cast("array<string>").alias("labels"),
                            *[F.col(c).cast("double").alias(c) for c in figures])
        parts.append(wide.unpivot("labels", figures, "measure", "value")
                     .select(F.lit(visual).alias("visual"), "labels", "measure", "value"))
    return union_all(parts)
