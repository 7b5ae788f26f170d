"""Jobs over the star: measures, slicing, drill-across and the report tables.

Each takes ``(spark, tables_dir)`` and works on the star derived from the feeds in that folder.
A published star can be used instead by passing a :class:`~starwright.plans.star.StoredStar` to
the operator functions directly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starwright.functions.money import ratio
from starwright.operators import growth, reports
from starwright.operators.measures import MEASURES, Slicers, attach_total, evaluate
from starwright.operators.reports import LATEST_YEAR
from starwright.plans.star import DerivedStar, Star, with_more_ctes


def _star(spark: SparkSession, tables_dir: str) -> DerivedStar:
    return DerivedStar.from_tables(spark, tables_dir)


class _LinesView(Star):
    """A star whose order lines are replaced (for instance by the deduplicated fact)."""

    def __init__(self, base: Star, lines: DataFrame):
        self._base, self._lines = base, lines

    def __getattr__(self, name):
        return getattr(self._base, name)

    @property
    def lines(self) -> DataFrame:
        return self._lines


def slice_facts(spark: SparkSession, tables_dir: str, slicers: Slicers = Slicers()) -> DataFrame:
    """Rows and amount of each fact under the slicers, and whether the forecast is valid."""
    return reports.slice_facts(_star(spark, tables_dir), slicers)


def drill_across(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Actual and forecast per Year, CountryRegion and Brand."""
    return reports.drill_across(_star(spark, tables_dir))


def sales_measures_by_year_brand(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total sales, quantity, order lines and distinct customers per year and brand."""
    out = evaluate(_star(spark, tables_dir), ["total_sales", "total_quantity", "total_order_lines",
                                              "distinct_customers"], ["Year", "Brand"])
    return out.withColumnRenamed("total_order_lines", "order_lines")


def _yoy(out: DataFrame, by: list[str]) -> DataFrame:
    return out.select(*by, F.col("total_sales").cast("decimal(28,4)").alias("total_sales"),
                      F.col("sales_prior_year").cast("decimal(28,4)").alias("sales_py"),
                      F.col("sales_yoy"), F.col("sales_yoy_pct"))


def sales_prior_year_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every calendar month's sales against the same month a year earlier."""
    by = ["Year", "MonthNumber"]
    out = evaluate(_star(spark, tables_dir), ["total_sales", "sales_prior_year", "sales_yoy",
                                              "sales_yoy_pct"], by, frame="dimension")
    return _yoy(out, by)


def sales_yoy_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every year and country: sales against the previous year."""
    by = ["Year", "CountryRegion"]
    out = evaluate(_star(spark, tables_dir), ["total_sales", "sales_prior_year", "sales_yoy",
                                              "sales_yoy_pct"], by, frame="dimension")
    return _yoy(out, by)


def sales_pct_of_total(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each product's share of its year's sales."""
    out = evaluate(_star(spark, tables_dir), ["total_sales", "sales_pct_of_total"],
                   ["Year", "ProductKey"])
    return out.select("Year", "ProductKey", F.col("total_sales").alias("sales"),
                      F.col("sales_pct_of_total").alias("share"))


def forecast_variance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sales against forecast per year, country and brand."""
    by = ["Year", "CountryRegion", "Brand"]
    out = evaluate(_star(spark, tables_dir), ["total_sales", "total_forecast", "forecast_variance",
                                              "forecast_variance_pct"], by)
    return out.select(*by, F.coalesce(F.col("total_sales"), F.lit(0)).cast("decimal(28,4)").alias("total_sales"),
                      F.col("total_forecast").cast("decimal(28,4)").alias("total_forecast"),
                      "forecast_variance", "forecast_variance_pct")


def distinct_customers_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct customers per quarter, year and overall."""
    return reports.distinct_customers_rollup(_star(spark, tables_dir))


def approx_distinct_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct customers per order month."""
    return reports.approx_distinct_customers(_star(spark, tables_dir))


def kpi_summary(spark: SparkSession, tables_dir: str,
                slicers: Slicers = LATEST_YEAR) -> DataFrame:
    """The report's headline figures under the slicers."""
    return reports.kpi_summary(_star(spark, tables_dir), slicers)


def monthly_trend(spark: SparkSession, tables_dir: str, slicers: Slicers = Slicers()) -> DataFrame:
    """Sales by month, one series per year."""
    return reports.monthly_trend(_star(spark, tables_dir), slicers)


def brand_vs_forecast(spark: SparkSession, tables_dir: str, slicers: Slicers = LATEST_YEAR) -> DataFrame:
    """Actual against forecast per brand."""
    return reports.brand_vs_forecast(_star(spark, tables_dir), slicers)


def country_vs_forecast(spark: SparkSession, tables_dir: str, slicers: Slicers = LATEST_YEAR) -> DataFrame:
    """Actual against forecast per country."""
    return reports.country_vs_forecast(_star(spark, tables_dir), slicers)


def top_products(spark: SparkSession, tables_dir: str, slicers: Slicers = LATEST_YEAR, n: int = 10) -> DataFrame:
    """The n best-selling products and their shares."""
    return reports.top_products(_star(spark, tables_dir), slicers, n)


def customer_quarter_matrix(spark: SparkSession, tables_dir: str, slicers: Slicers = LATEST_YEAR,
                            n: int = 10) -> DataFrame:
    """Top customers by quarter and category."""
    return reports.customer_quarter_matrix(_star(spark, tables_dir), slicers, n)


def revenue_concentration(spark: SparkSession, tables_dir: str, slicers: Slicers = LATEST_YEAR,
                          n: int = 10) -> DataFrame:
    """Share of revenue from business accounts and from the n largest accounts."""
    return reports.revenue_concentration(_star(spark, tables_dir), slicers, n)


def purchase_seasonality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of each customer's yearly spend in its two biggest quarters."""
    return reports.purchase_seasonality(_star(spark, tables_dir))


def color_family_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sales per product line with the colour taken off the product name."""
    return reports.color_family_sales(_star(spark, tables_dir))


def forecast_cell_error(spark: SparkSession, tables_dir: str, year: int = 2023) -> DataFrame:
    """Mean absolute percentage error over a year's forecast cells, repeats kept and removed."""
    star = _star(spark, tables_dir)
    cells = star.fact_forecast.where((F.col("Year") == year) & (F.col("ForecastAmount") > 0))
    by = ["Year", "CountryRegion", "Brand"]
    parts = []
    distinct = star.dedup_lines.where(F.year("OrderDate") == year)  # copies agree in their date, so only this year's are compared
    for scenario, view in (("keep", star), ("dedup", _LinesView(star, distinct))):
        actual = evaluate(view, ["total_sales"], by, Slicers(years=(year,)))
        joined = cells.join(actual, by, "left").withColumn(
            "__err", ratio(F.abs(F.coalesce(F.col("total_sales"), F.lit(0)) - F.col("ForecastAmount")),
                           F.col("ForecastAmount")))
        parts.append(joined.agg(F.lit(scenario).alias("scenario"),
                                F.count(F.lit(1)).alias("cells"),
                                (F.lit(100.0) * F.avg("__err")).alias("mape_percent")))
    return parts[0].unionByName(parts[1])


def brand_trend_by_quarter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each brand's sales in every quarter of the calendar, its share of them, and the change on last year."""
    found = evaluate(_star(spark, tables_dir), ["total_sales", "sales_prior_year", "sales_yoy", "sales_yoy_pct"],
                     ["Year", "Quarter", "Brand"], frame="dimension")
    shared = attach_total(found, "total_sales", ["Year", "Quarter"], "__all")
    return shared.select("Year", "Quarter", "Brand", "total_sales",
                         ratio(F.col("total_sales"), F.col("__all")).alias("quarter_share"),
                         F.col("sales_prior_year").alias("sales_py"), "sales_yoy", "sales_yoy_pct")


def sales_change_bridge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each year's change in sales by customers won, lost, growing and shrinking, per customer type."""
    star = _star(spark, tables_dir)
    return growth.sales_change_bridge(star.unplaced_lines, star.dim_customer, star.dim_year)


def price_volume_effects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each brand's yearly change in sales, split into price, volume and product range."""
    star = _star(spark, tables_dir)
    return growth.price_volume_effects(star.unplaced_lines, star.dim_product, star.dim_year)


def measure_evaluator(spark: SparkSession, tables_dir: str, measures=MEASURES,
                      by=("Year", "CountryRegion"), slicers: Slicers = Slicers()) -> DataFrame:
    """Any of the eleven named measures at any grain under any slicers (default: all, by year and country)."""
    return evaluate(_star(spark, tables_dir), list(measures), list(by), slicers)


def dashboard_refresh(spark: SparkSession, tables_dir: str, slicers: Slicers = LATEST_YEAR) -> DataFrame:
    """Every figure of the report page, recomputed for one slicer selection."""
    return reports.dashboard_figures(_star(spark, tables_dir), slicers)



# --- Reference SQL (DuckDB, over views named after the feeds) ----------------------------------

_LINES = """
lines AS (
  SELECT f.*, d.Year, d.Quarter, d.MonthNumber, d.MonthShort, g.CountryRegion, g.State, p.Brand, p.Category
  FROM fact_sales f JOIN dim_date d ON f.OrderDate = d.Date
  JOIN dim_geography g ON f.GeographyKey = g.GeographyKey JOIN dim_product p ON f.ProductKey = p.ProductKey),
py_lines AS (
  SELECT f.SalesAmount, d.Year, d.MonthNumber, g.CountryRegion
  FROM fact_sales f JOIN dim_date d ON (f.OrderDate + INTERVAL 1 YEAR)::DATE = d.Date
  JOIN dim_geography g ON f.GeographyKey = g.GeographyKey)"""

SLICE_FACTS_SQL = with_more_ctes(_LINES + """
SELECT 'sales' AS fact, count(*) AS rows, sum(SalesAmount) AS amount, true AS forecast_valid FROM lines
UNION ALL SELECT 'forecast', count(*), sum(ForecastAmount), true FROM fact_forecast""")

DRILL_ACROSS_SQL = with_more_ctes(_LINES + """,
s AS (SELECT Year, CountryRegion, Brand, sum(SalesAmount) AS actual FROM lines GROUP BY ALL),
f AS (SELECT Year, CountryRegion, Brand, sum(ForecastAmount) AS forecast FROM fact_forecast GROUP BY ALL)
SELECT coalesce(s.Year, f.Year) AS Year, coalesce(s.CountryRegion, f.CountryRegion) AS CountryRegion,
       coalesce(s.Brand, f.Brand) AS Brand, coalesce(s.actual, 0) AS actual, f.forecast
FROM s FULL OUTER JOIN f ON s.Year = f.Year AND s.CountryRegion = f.CountryRegion AND s.Brand = f.Brand""")

SALES_MEASURES_BY_YEAR_BRAND_SQL = with_more_ctes(_LINES + """
SELECT Year, Brand, sum(SalesAmount) AS total_sales, sum(Quantity)::BIGINT AS total_quantity,
       count(*) AS order_lines, count(DISTINCT CustomerKey) AS distinct_customers
FROM lines GROUP BY ALL""")

SALES_PRIOR_YEAR_BY_MONTH_SQL = with_more_ctes(_LINES + """,
cur AS (SELECT Year, MonthNumber, sum(SalesAmount) AS total_sales FROM lines GROUP BY ALL),
py AS (SELECT Year, MonthNumber, sum(SalesAmount) AS sales_py FROM py_lines GROUP BY ALL),
frame AS (SELECT DISTINCT Year, MonthNumber FROM dim_date)
SELECT m.Year, m.MonthNumber, c.total_sales, p.sales_py, coalesce(c.total_sales, 0) - p.sales_py AS sales_yoy,
       CASE WHEN p.sales_py <> 0 THEN (coalesce(c.total_sales, 0) - p.sales_py)::DOUBLE / p.sales_py::DOUBLE END AS sales_yoy_pct
FROM frame m LEFT JOIN cur c USING (Year, MonthNumber) LEFT JOIN py p USING (Year, MonthNumber)""")

SALES_YOY_BY_COUNTRY_SQL = with_more_ctes(_LINES + """,
cur AS (SELECT Year, CountryRegion, sum(SalesAmount) AS total_sales FROM lines GROUP BY ALL),
py AS (SELECT Year, CountryRegion, sum(SalesAmount) AS sales_py FROM py_lines GROUP BY ALL),
frame AS (SELECT y.Year, c.CountryRegion FROM dim_year y, (SELECT DISTINCT CountryRegion FROM dim_country) c)
SELECT m.Year, m.CountryRegion, c.total_sales, p.sales_py, coalesce(c.total_sales, 0) - p.sales_py AS sales_yoy,
       CASE WHEN p.sales_py <> 0 THEN (coalesce(c.total_sales, 0) - p.sales_py)::DOUBLE / p.sales_py::DOUBLE END AS sales_yoy_pct
FROM frame m LEFT JOIN cur c USING (Year, CountryRegion) LEFT JOIN py p USING (Year, CountryRegion)""")

SALES_PCT_OF_TOTAL_SQL = with_more_ctes(_LINES + """
SELECT Year, ProductKey, sales, sales::DOUBLE / (sum(sales) OVER (PARTITION BY Year))::DOUBLE AS share
FROM (SELECT Year, ProductKey, sum(SalesAmount) AS sales FROM lines GROUP BY Year, ProductKey)""")

FORECAST_VARIANCE_SQL = with_more_ctes(_LINES + """,
s AS (SELECT Year, CountryRegion, Brand, sum(SalesAmount) AS actual FROM lines GROUP BY ALL),
f AS (SELECT Year, CountryRegion, Brand, sum(ForecastAmount) AS forecast FROM fact_forecast GROUP BY ALL)
SELECT coalesce(s.Year, f.Year) AS Year, coalesce(s.CountryRegion, f.CountryRegion) AS CountryRegion,
       coalesce(s.Brand, f.Brand) AS Brand, coalesce(s.actual, 0) AS total_sales, f.forecast AS total_forecast,
       coalesce(s.actual, 0) - f.forecast AS forecast_variance,
       CASE WHEN f.forecast <> 0 THEN (coalesce(s.actual, 0) - f.forecast)::DOUBLE / f.forecast::DOUBLE END AS forecast_variance_pct
FROM s FULL OUTER JOIN f ON s.Year = f.Year AND s.CountryRegion = f.CountryRegion AND s.Brand = f.Brand""")

DISTINCT_CUSTOMERS_ROLLUP_SQL = with_more_ctes(_LINES + """
SELECT Year, Quarter, count(DISTINCT CustomerKey) AS customers FROM lines GROUP BY ROLLUP (Year, Quarter)""")

KPI_SUMMARY_SQL = with_more_ctes(_LINES + """,
cur AS (SELECT sum(SalesAmount) AS total_sales, sum(Quantity)::BIGINT AS total_quantity, count(*) AS order_lines,
               count(DISTINCT CustomerKey) AS distinct_customers FROM lines WHERE Year = 2023),
py AS (SELECT sum(SalesAmount) AS sales_py FROM py_lines WHERE Year = 2023),
fc AS (SELECT sum(ForecastAmount) AS total_forecast FROM fact_forecast WHERE Year = 2023)
SELECT total_sales, total_quantity, order_lines, distinct_customers, sales_py,
       CASE WHEN sales_py <> 0 THEN (coalesce(total_sales, 0) - sales_py)::DOUBLE / sales_py::DOUBLE END AS sales_yoy_pct,
       total_forecast, coalesce(total_sales, 0) - total_forecast AS forecast_variance,
       CASE WHEN total_forecast <> 0 THEN (coalesce(total_sales, 0) - total_forecast)::DOUBLE / total_forecast::DOUBLE END AS forecast_variance_pct
FROM cur, py, fc""")

MONTHLY_TREND_SQL = with_more_ctes(_LINES + """
SELECT MonthNumber, Year, MonthShort AS month_short, sum(SalesAmount) AS sales FROM lines GROUP BY ALL""")

BRAND_VS_FORECAST_SQL = with_more_ctes(_LINES + """,
s AS (SELECT Brand, sum(SalesAmount) AS actual FROM lines WHERE Year = 2023 GROUP BY ALL),
f AS (SELECT Brand, sum(ForecastAmount) AS forecast FROM fact_forecast WHERE Year = 2023 GROUP BY ALL)
SELECT b.Brand, coalesce(s.actual, 0) AS actual, f.forecast, coalesce(s.actual, 0) - f.forecast AS variance,
       CASE WHEN f.forecast <> 0 THEN (coalesce(s.actual, 0) - f.forecast)::DOUBLE / f.forecast::DOUBLE END AS variance_pct
FROM dim_brand b LEFT JOIN s USING (Brand) LEFT JOIN f USING (Brand)""")

COUNTRY_VS_FORECAST_SQL = with_more_ctes(_LINES + """,
s AS (SELECT CountryRegion, sum(SalesAmount) AS actual FROM lines WHERE Year = 2023 GROUP BY ALL),
f AS (SELECT CountryRegion, sum(ForecastAmount) AS forecast FROM fact_forecast WHERE Year = 2023 GROUP BY ALL)
SELECT c.CountryRegion, coalesce(s.actual, 0) AS actual, f.forecast, coalesce(s.actual, 0) - f.forecast AS variance,
       CASE WHEN f.forecast <> 0 THEN (coalesce(s.actual, 0) - f.forecast)::DOUBLE / f.forecast::DOUBLE END AS variance_pct
FROM (SELECT DISTINCT CountryRegion FROM dim_country) c LEFT JOIN s USING (CountryRegion) LEFT JOIN f USING (CountryRegion)""")

TOP_PRODUCTS_SQL = with_more_ctes(_LINES + """,
ps AS (SELECT ProductKey, sum(SalesAmount) AS sales FROM lines WHERE Year = 2023 GROUP BY ALL)
SELECT row_number() OVER (ORDER BY sales DESC, ProductKey)::INTEGER AS rank, ps.ProductKey, p.ProductName, sales,
       sales::DOUBLE / (SELECT sum(sales) FROM ps)::DOUBLE AS share
FROM ps JOIN dim_product p USING (ProductKey) ORDER BY rank LIMIT 10""")

CUSTOMER_QUARTER_MATRIX_SQL = with_more_ctes(_LINES + """,
top AS (SELECT CustomerKey FROM lines WHERE Year = 2023 GROUP BY CustomerKey
        ORDER BY sum(SalesAmount) DESC, CustomerKey LIMIT 10),
r AS (SELECT CustomerKey, Quarter, Category, sum(SalesAmount) AS sales, GROUPING(CustomerKey, Quarter, Category) AS gid
      FROM lines WHERE Year = 2023 AND CustomerKey IN (SELECT CustomerKey FROM top)
      GROUP BY ROLLUP (CustomerKey, Quarter, Category))
SELECT r.CustomerKey, c.CustomerLabel, CASE gid WHEN 0 THEN 2 WHEN 1 THEN 1 ELSE 0 END AS level,
       r.Quarter, r.Category, r.sales
FROM r JOIN dim_customer c USING (CustomerKey) WHERE gid < 4""")

REVENUE_CONCENTRATION_SQL = with_more_ctes(_LINES + """,
pc AS (SELECT CustomerKey, sum(SalesAmount) AS sales FROM lines WHERE Year = 2023 GROUP BY ALL),
t AS (SELECT sum(sales) AS total FROM pc),
b AS (SELECT sum(sales) AS biz FROM pc JOIN dim_customer USING (CustomerKey) WHERE CustomerType = 'Business Account'),
top AS (SELECT sum(sales) AS top FROM (SELECT sales FROM pc ORDER BY sales DESC, CustomerKey LIMIT 10))
SELECT total AS total_sales, coalesce(biz, 0)::DOUBLE / total::DOUBLE AS business_share,
       coalesce(top, 0)::DOUBLE / total::DOUBLE AS top_n_share FROM t, b, top""")

PURCHASE_SEASONALITY_SQL = with_more_ctes(_LINES + """,
q AS (SELECT CustomerKey, Year, Quarter, sum(SalesAmount) AS s FROM lines GROUP BY ALL),
ranked AS (SELECT *, row_number() OVER (PARTITION BY CustomerKey, Year ORDER BY s DESC) AS rn FROM q)
SELECT r.CustomerKey, r.Year, c.CustomerType, sum(s) AS sales,
       (sum(s) FILTER (WHERE rn <= 2))::DOUBLE / sum(s)::DOUBLE AS top2_share
FROM ranked r JOIN dim_customer c USING (CustomerKey) GROUP BY ALL HAVING sum(s) > 0""")

COLOR_FAMILY_SALES_SQL = with_more_ctes(_LINES + """,
prod AS (SELECT ProductKey,
                CASE WHEN contains(ProductName, ' ') THEN regexp_extract(ProductName, '(?s)^(.*) [^ ]*$', 1) ELSE ProductName END AS product_line,
                CASE WHEN contains(ProductName, ' ') THEN split_part(ProductName, ' ', -1) END AS colour
         FROM dim_product),
ps AS (SELECT ProductKey, sum(SalesAmount) AS sales FROM fact_sales GROUP BY ALL)
SELECT product_line, count(*) AS products, count(DISTINCT colour) AS colours, coalesce(sum(sales), 0) AS sales
FROM prod LEFT JOIN ps USING (ProductKey) GROUP BY product_line""")

FORECAST_CELL_ERROR_SQL = with_more_ctes(_LINES + """,
cells AS (SELECT * FROM fact_forecast WHERE Year = 2023 AND ForecastAmount > 0),
dedup AS (SELECT * FROM (SELECT *, row_number() OVER (
      PARTITION BY ProductKey, ProductName, Brand, Category, Subcategory, CustomerKey, CustomerCode, Name,
                   Education, Occupation, City, State, CountryRegion, Continent, OrderDate, Quantity, NetPrice
      ORDER BY loaded_at, batch_id, line_no) AS rn FROM clean) WHERE rn = 1),
dedup_lines AS (SELECT d.SalesAmount, year(d.OrderDate) AS Year, g.CountryRegion, p.Brand FROM dedup d
  JOIN dim_geography g ON d.City = g.City AND d.State = g.State AND d.CountryRegion = g.CountryRegion
  JOIN dim_product p ON d.ProductKey = p.ProductKey),
keep AS (SELECT Year, CountryRegion, Brand, sum(SalesAmount) AS actual FROM lines GROUP BY ALL),
dd AS (SELECT Year, CountryRegion, Brand, sum(SalesAmount) AS actual FROM dedup_lines GROUP BY ALL)
SELECT 'keep' AS scenario, count(*) AS cells,
       100.0 * avg(abs(coalesce(k.actual, 0) - c.ForecastAmount)::DOUBLE / c.ForecastAmount::DOUBLE) AS mape_percent
FROM cells c LEFT JOIN keep k USING (Year, CountryRegion, Brand)
UNION ALL
SELECT 'dedup', count(*), 100.0 * avg(abs(coalesce(k.actual, 0) - c.ForecastAmount)::DOUBLE / c.ForecastAmount::DOUBLE)
FROM cells c LEFT JOIN dd k USING (Year, CountryRegion, Brand)""")

#: All eleven measures by Year and CountryRegion, no slicers (the evaluator's default call).
MEASURE_EVALUATOR_SQL = with_more_ctes(_LINES + """,
cur AS (SELECT Year, CountryRegion, sum(SalesAmount) AS total_sales, sum(Quantity)::BIGINT AS total_quantity,
               count(*) AS total_order_lines, count(DISTINCT CustomerKey) AS distinct_customers
        FROM lines GROUP BY ALL),
py AS (SELECT Year, CountryRegion, sum(SalesAmount) AS sales_prior_year FROM py_lines GROUP BY ALL),
fc AS (SELECT Year, CountryRegion, sum(ForecastAmount) AS total_forecast FROM fact_forecast GROUP BY ALL),
keys AS (SELECT Year, CountryRegion FROM cur UNION SELECT Year, CountryRegion FROM py
         UNION SELECT Year, CountryRegion FROM fc)
SELECT k.Year, k.CountryRegion, c.total_sales, c.total_quantity, c.total_order_lines, c.distinct_customers,
       p.sales_prior_year, coalesce(c.total_sales, 0) - p.sales_prior_year AS sales_yoy,
       CASE WHEN p.sales_prior_year <> 0 THEN (coalesce(c.total_sales, 0) - p.sales_prior_year)::DOUBLE
                                              / p.sales_prior_year::DOUBLE END AS sales_yoy_pct,
       CASE WHEN c.total_sales <> 0 THEN 1.0 END AS sales_pct_of_total,
       f.total_forecast, coalesce(c.total_sales, 0) - f.total_forecast AS forecast_variance,
       CASE WHEN f.total_forecast <> 0 THEN (coalesce(c.total_sales, 0) - f.total_forecast)::DOUBLE
                                            / f.total_forecast::DOUBLE END AS forecast_variance_pct
FROM keys k LEFT JOIN cur c USING (Year, CountryRegion) LEFT JOIN py p USING (Year, CountryRegion)
LEFT JOIN fc f USING (Year, CountryRegion)""")

#: Customers' yearly sales beside the year before, classed by movement.
SALES_CHANGE_BRIDGE_SQL = with_more_ctes("""
per AS (SELECT CustomerKey, year(OrderDate) AS Year, sum(SalesAmount) AS s FROM fact_sales GROUP BY ALL),
pairs AS (
  SELECT coalesce(a.CustomerKey, b.CustomerKey) AS CustomerKey, coalesce(a.Year, b.Year + 1) AS Year, a.s AS s1, b.s AS s0
  FROM per a FULL OUTER JOIN per b ON a.CustomerKey = b.CustomerKey AND a.Year = b.Year + 1),
moved AS (
  SELECT *, CASE WHEN s0 IS NULL THEN 'won' WHEN s1 IS NULL THEN 'lost' WHEN s1 > s0 THEN 'grown'
                 WHEN s1 < s0 THEN 'shrunk' ELSE 'same' END AS movement
  FROM pairs WHERE Year IN (SELECT Year FROM dim_year) AND Year - 1 IN (SELECT Year FROM dim_year))
SELECT Year, CustomerType, movement, count(*) AS customers, coalesce(sum(s0), 0) AS sales_py, coalesce(sum(s1), 0) AS sales,
       coalesce(sum(s1), 0) - coalesce(sum(s0), 0) AS sales_change
FROM moved JOIN dim_customer USING (CustomerKey) GROUP BY ALL""")

#: Products' yearly sales and units beside the year before, split into effects per brand.
PRICE_VOLUME_EFFECTS_SQL = with_more_ctes("""
per AS (SELECT ProductKey, year(OrderDate) AS Year, sum(Quantity) AS q, sum(SalesAmount) AS s FROM fact_sales GROUP BY ALL),
pairs AS (
  SELECT coalesce(a.ProductKey, b.ProductKey) AS ProductKey, coalesce(a.Year, b.Year + 1) AS Year,
         a.s AS s1, b.s AS s0, a.q AS q1, b.q AS q0
  FROM per a FULL OUTER JOIN per b ON a.ProductKey = b.ProductKey AND a.Year = b.Year + 1)
SELECT Year, Brand, coalesce(sum(s0), 0) AS sales_py, coalesce(sum(s1), 0) AS sales,
       coalesce(sum((q1 - q0)::DOUBLE * s0::DOUBLE / q0::DOUBLE), 0) AS volume_effect,
       coalesce(sum(s1::DOUBLE - q1::DOUBLE * s0::DOUBLE / q0::DOUBLE), 0) AS price_effect,
       coalesce(sum(s1) FILTER (WHERE s0 IS NULL), 0) AS added_sales,
       coalesce(sum(s0) FILTER (WHERE s1 IS NULL), 0) AS dropped_sales
FROM pairs JOIN dim_product USING (ProductKey)
WHERE Year IN (SELECT Year FROM dim_year) AND Year - 1 IN (SELECT Year FROM dim_year) GROUP BY ALL""")
