"""The report's eleven named measures, evaluated at any grain under year, country, state and
brand slicers.

Scope rules:

* Slicers filter dimensions, and dimensions filter facts (one way only).  Sales reach Year through
  the calendar on OrderDate, CountryRegion/State through geography and Brand through product.
  Forecast rows filter on their own Year, CountryRegion and Brand; a state slicer cannot reach them.
* Each fact is aggregated to the requested grain before the two are aligned, so the forecast never
  meets single order lines (drill-across).
* The forecast measures are NULL when any grouping or slicer column lies outside the forecast's
  grain (Year, Brand, CountryRegion, Continent).
* The percentages are NULL unless exactly one calendar year is in scope, or when the divisor is
  NULL or 0.
* Prior-year sales shift each line's date one year forward (29 February to 28 February) and then
  apply the year scope, so a missing year gives NULL instead of an older one.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starwright.functions.dates import one_year_later
from starwright.functions.money import ratio
from starwright.operators.joins import join_small
from starwright.operators.quality import side_by_side
from starwright.schema import STAR_COLUMNS

DATE_ATTRS = list(STAR_COLUMNS["dim_date"])
GEO_ATTRS = ["City", "State", "CountryRegion", "Continent"]
PRODUCT_ATTRS = ["ProductName", "Brand", "Category", "Subcategory"]
CUSTOMER_ATTRS = ["CustomerCode", "CustomerName", "CustomerLabel", "CustomerType", "Education",
                  "Occupation"]
FORECAST_GRAIN = {"Year", "Brand", "CountryRegion", "Continent"}
#: Grouping columns that pin a single calendar year.
YEAR_PINNING = {"Date", "Year", "YearQuarter", "MonthYear", "MonthYearSort", "DateKey"}

MEASURES = ("total_sales", "total_quantity", "total_order_lines", "distinct_customers",
            "sales_prior_year", "sales_yoy", "sales_yoy_pct", "sales_pct_of_total",
            "total_forecast", "forecast_variance", "forecast_variance_pct")

PRODUCT_KEYS = {"ProductKey", *PRODUCT_ATTRS}


@dataclass(frozen=True)
class Slicers:
    """Report slicers; ``None`` means no selection (everything in scope)."""

    years: tuple[int, ...] | None = None
    countries: tuple[str, ...] | None = None
    states: tuple[str, ...] | None = None
    brands: tuple[str, ...] | None = None

    def columns(self) -> set[str]:
        names = {"years": "Year", "countries": "CountryRegion", "states": "State", "brands": "Brand"}
        return {col for field, col in names.items() if getattr(self, field) is not None}

    def without_years(self) -> "Slicers":
        return Slicers(None, self.countries, self.states, self.brands)


def _isin(col: str, values) -> Column:
    return F.col(col).isin(*values) if values is not None else F.lit(True)


def scoped_calendar(star, slicers: Slicers) -> DataFrame:
    return star.dim_date.where(_isin("Year", slicers.years))


def scoped_geography(star, slicers: Slicers) -> DataFrame:
    return star.dim_geography.where(_isin("CountryRegion", slicers.countries)
                                    & _isin("State", slicers.states))


def scoped_products(star, slicers: Slicers) -> DataFrame:
    return star.dim_product.where(_isin("Brand", slicers.brands))


def scoped_lines(star, by: list[str], slicers: Slicers, shift_years: int = 0) -> DataFrame:
    """Order lines in scope carrying the ``by`` attributes of calendar, geography and product.

    Each dimension is filtered by its slicers and then inner-joined, which both filters the lines and attaches the attributes.  With ``shift_years`` the calendar is
    joined on the date moved forward by that many years, so calendar attributes and the year
    slicer describe the shifted date (prior-year measures).
    """
    need_geo = slicers.countries is not None or slicers.states is not None or any(
        c in GEO_ATTRS for c in by)
    lines = star.lines if need_geo else star.unplaced_lines
    if slicers.years is not None and "OrderYear" in lines.columns:
        # The stored fact is partitioned by order year: prune folders before any join.
        lines = lines.where(F.col("OrderYear").isin(*[y - shift_years for y in slicers.years]))
    date = F.col("OrderDate")
    if shift_years:
        date = F.add_months(date, 12 * shift_years) if shift_years != 1 else one_year_later(date)
    lines = lines.withColumn("__date", date)
    # A shifted date may lie after the calendar, which then leaves the line out.
    need_date = bool(shift_years) or slicers.years is not None or any(c in DATE_ATTRS for c in by)
    need_product = slicers.brands is not None or any(c in PRODUCT_ATTRS for c in by)
    if need_date:
        cal = scoped_calendar(star, slicers)
        cal = cal.select(F.col("Date").alias("__date"), *[c for c in DATE_ATTRS if c in by])
        lines = join_small(lines, cal, ["__date"])
    if need_geo:
        geo = scoped_geography(star, slicers).select(
            "GeographyKey", *[c for c in GEO_ATTRS if c in by])
        lines = join_small(lines, geo, ["GeographyKey"])
    if need_product:
        prod = scoped_products(star, slicers).select(
            "ProductKey", *[c for c in PRODUCT_ATTRS if c in by])
        lines = join_small(lines, prod, ["ProductKey"])
    return lines.drop("__date")


def _sales_aggregates(lines: DataFrame, by: list[str], with_customers: bool) -> DataFrame:
    """Sum, quantity, lines and (optionally) distinct customers of lines at the ``by`` grain."""
    aggs = [F.sum("SalesAmount").alias("total_sales"),
            F.sum("Quantity").cast("long").alias("total_quantity"),
            F.count(F.lit(1)).alias("total_order_lines")]
    if with_customers:
        aggs.append(F.count_distinct("CustomerKey").alias("distinct_customers"))
    return lines.groupBy(*by).agg(*aggs) if by else lines.agg(*aggs)


def _sales_by_customer_attrs(star, lines: DataFrame, by: list[str]) -> DataFrame:
    """Base measures when ``by`` holds customer attributes.

    Lines are first reduced to one row per customer and remaining grain, so the customer
    dimension (which grows with the data) meets aggregates, not order lines; a customer holding a
    third of all lines is then a single row.
    """
    inner_by = [c for c in by if c not in CUSTOMER_ATTRS and c != "CustomerKey"]
    per_customer = lines.groupBy("CustomerKey", *inner_by).agg(
        F.sum("SalesAmount").alias("__s"), F.sum("Quantity").alias("__q"),
        F.count(F.lit(1)).alias("__n"))
    cust = star.dim_customer.select("CustomerKey", *[c for c in by if c in CUSTOMER_ATTRS])
    joined = join_small(per_customer, cust, ["CustomerKey"])
    aggs = [F.sum("__s").alias("total_sales"), F.sum("__q").cast("long").alias("total_quantity"),
            F.sum("__n").alias("total_order_lines"),
            F.count_distinct("CustomerKey").alias("distinct_customers")]
    return joined.groupBy(*by).agg(*aggs) if by else joined.agg(*aggs)


def sales_at_grain(star, by: list[str], slicers: Slicers, with_customers: bool = True,
                   shift_years: int = 0) -> DataFrame:
    """Base sales measures at the ``by`` grain under the slicers."""
    lines = scoped_lines(star, [c for c in by if c not in CUSTOMER_ATTRS], slicers, shift_years)
    if any(c in CUSTOMER_ATTRS for c in by):
        return _sales_by_customer_attrs(star, lines, by)
    return _sales_aggregates(lines, by, with_customers)


def forecast_valid(by: list[str], slicers: Slicers) -> bool:
    """The forecast has meaning only at or above its grain."""
    return set(by) | slicers.columns() <= FORECAST_GRAIN


def forecast_at_grain(star, by: list[str], slicers: Slicers) -> DataFrame:
    """Summed ForecastAmount at the ``by`` grain (callers check :func:`forecast_valid` first)."""
    rows = star.fact_forecast.where(_isin("Year", slicers.years)
                                    & _isin("CountryRegion", slicers.countries)
                                    & _isin("Brand", slicers.brands))
    if "Continent" in by:
        rows = join_small(rows, star.dim_country.select("CountryRegion", "Continent"),
                          ["CountryRegion"])
    agg = F.sum("ForecastAmount").alias("total_forecast")
    return rows.groupBy(*by).agg(agg) if by else rows.agg(agg)


def years_in_scope(star, slicers: Slicers) -> int:
    """How many calendar years the year slicer leaves in scope."""
    return star.dim_year.where(_isin("Year", slicers.years)).count()


def _align(frames: list[DataFrame], by: list[str]) -> DataFrame:
    """Line up per-fact aggregates on the grain; with no grain each is a single row."""
    if not by:
        return side_by_side(*frames)
    return reduce(lambda a, b: a.join(b, by, "full_outer"), frames)


def attach_total(df: DataFrame, value: str, keys: list[str], out: str) -> DataFrame:
    """Add ``out``: the sum of ``value`` over the rows sharing ``keys`` (all rows when empty).

    The totals are a separate aggregate joined back, not an unpartitioned window, so the work
    stays spread over tasks whatever the grain.
    """
    if keys:
        totals = df.groupBy(*keys).agg(F.sum(value).alias(out))
        return df.join(totals, keys, "left")
    total = df.agg(F.sum(value).alias(out)).withColumn("__one", F.lit(1))
    return df.withColumn("__one", F.lit(1)).join(F.broadcast(total), "__one").drop("__one")


def _member_tables(star, slicers: Slicers, by: list[str]) -> list[DataFrame]:
    """Distinct member lists of the dimensions the ``by`` columns come from.

    A lone Year, CountryRegion (with or without Continent) or Brand comes from its shared
    dimension (dim_year, dim_country, dim_brand); finer columns come from their own dimension.
    """
    date_cols = [c for c in by if c in DATE_ATTRS]
    geo_cols = [c for c in by if c in GEO_ATTRS]
    prod_cols = [c for c in by if c in PRODUCT_KEYS]
    cust_cols = [c for c in by if c in CUSTOMER_ATTRS or c == "CustomerKey"]
    tables = []
    if date_cols == ["Year"]:
        tables.append(star.dim_year.where(_isin("Year", slicers.years)))
    elif date_cols:
        tables.append(scoped_calendar(star, slicers).select(*date_cols).distinct())
    if geo_cols and set(geo_cols) <= {"CountryRegion", "Continent"} and slicers.states is None:
        tables.append(star.dim_country.where(_isin("CountryRegion", slicers.countries))
                      .select(*geo_cols).distinct())
    elif geo_cols:
        tables.append(scoped_geography(star, slicers).select(*geo_cols).distinct())
    if prod_cols == ["Brand"]:
        tables.append(star.dim_brand.where(_isin("Brand", slicers.brands)))
    elif prod_cols:
        tables.append(scoped_products(star, slicers).select(*prod_cols).distinct())
    if cust_cols:
        tables.append(star.dim_customer.select(*cust_cols).distinct())
    return tables


def dimension_frame(star, by: list[str], slicers: Slicers) -> DataFrame:
    """Every combination of dimension members for the ``by`` columns (within the slicers).

    Columns of different dimensions are combined as a product of their member lists, which are
    bounded by the dimensions (years, countries, brands), never by the facts.
    """
    tables = _member_tables(star, slicers, by)
    frame = tables[0]
    for other in tables[1:]:
        frame = frame.crossJoin(other)
    return frame.select(*by)


def evaluate(star, measures: list[str], by: list[str] | tuple[str, ...] = (),
             slicers: Slicers = Slicers(), frame: str = "data") -> DataFrame:
    """Evaluate named measures at the ``by`` grain under ``slicers``.

    ``frame='data'`` returns the groups present in any fact in scope; ``frame='dimension'``
    returns every combination of dimension members (months or countries without sales included).
    Output: the ``by`` columns then the measures, in the order asked.
    """
    by = list(by)
    unknown = [m for m in measures if m not in MEASURES]
    if unknown:
        raise ValueError(f"unknown measures {unknown}")
    wanted = set(measures)
    need_py = wanted & {"sales_prior_year", "sales_yoy", "sales_yoy_pct"}
    need_fc = wanted & {"total_forecast", "forecast_variance", "forecast_variance_pct"}
    need_pct_total = "sales_pct_of_total" in wanted

    frames = [sales_at_grain(star, by, slicers, "distinct_customers" in wanted)]
    if need_py:
        prior = sales_at_grain(star, by, slicers, False, shift_years=1)
        frames.append(prior.select(*by, F.col("total_sales").alias("sales_prior_year")))
    fc_ok = forecast_valid(by, slicers)
    if need_fc and fc_ok:
        frames.append(forecast_at_grain(star, by, slicers))
    if frame == "dimension" and by:
        frames.insert(0, dimension_frame(star, by, slicers))
        out = reduce(lambda a, b: a.join(b, by, "left"), frames)
    else:
        out = _align(frames, by)
    if need_pct_total:
        keys = [c for c in by if c not in PRODUCT_KEYS]
        out = attach_total(out, "total_sales", keys, "__all")
        out = out.withColumn("sales_pct_of_total",
                             ratio(F.col("total_sales"), F.col("__all"))).drop("__all")
    # The one-year test is a (tiny) job, so it runs only when a percentage is asked for.
    one_year = bool(wanted & {"sales_yoy_pct", "forecast_variance_pct"}) and (
        bool(set(by) & YEAR_PINNING) or years_in_scope(star, slicers) == 1)
    actual0 = F.coalesce(F.col("total_sales"), F.lit(0))
    if need_py:
        out = out.withColumn("sales_yoy", (actual0 - F.col("sales_prior_year")).cast("decimal(29,4)"))
        out = out.withColumn("sales_yoy_pct", ratio(F.col("sales_yoy"), F.col("sales_prior_year"))
                             if one_year else F.lit(None).cast("double"))
    if need_fc:
        if not fc_ok:
            out = out.withColumn("total_forecast", F.lit(None).cast("decimal(28,4)"))
        out = out.withColumn("forecast_variance",
                             (actual0 - F.col("total_forecast")).cast("decimal(29,4)"))
        out = out.withColumn("forecast_variance_pct",
                             ratio(F.col("forecast_variance"), F.col("total_forecast"))
                             if one_year else F.lit(None).cast("double"))
    return out.select(*by, *measures)
