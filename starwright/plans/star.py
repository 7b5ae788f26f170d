"""The nine-table star: derived lazily from the feeds, or read from a published location."""

from __future__ import annotations

import uuid
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starwright.operators import dimensions as dims
from starwright.operators import facts
from starwright.operators.cleaning import clean_rows, clean_sales_to, feed_checks, trim_text_columns
from starwright.functions.text import whitespace_class
from starwright.schema import STAR_COLUMNS, STAR_TABLES
from starwright.session import materialize, run_concurrently, scratch_path
from starwright.sources.feeds import read_table
from starwright.sources.sinks import remove_own_folder


class Star:
    """Access to the star tables by name.

    ``lines`` is the order-line fact without the need for its surrogate key; reports that only
    aggregate lines use it, so a derived star never numbers lines it does not need to.
    """

    def table(self, name: str) -> DataFrame:
        if name not in STAR_TABLES:
            raise KeyError(name)
        return getattr(self, name)

    def tables(self) -> dict[str, DataFrame]:
        return {name: self.table(name) for name in STAR_TABLES}

    @property
    def lines(self) -> DataFrame:
        return self.fact_sales

    @property
    def unplaced_lines(self) -> DataFrame:
        """``lines`` for reports that need no place; GeographyKey may be absent."""
        return self.lines

    def register_views(self) -> None:
        """Make every table visible to SQL under its own name."""
        for name in STAR_TABLES:
            self.table(name).createOrReplaceTempView(name)


class DerivedStar(Star):
    """The star computed from the raw feeds, table by table on first use.

    The date guard reads the date column alone; everything else is a lazy plan over the feed, so a
    report reads only the columns it uses.  Jobs that build the whole star pass ``written=True``:
    the feed is then cleaned once into the shared checkpoint folder, with the guards observed on the
    way, and ``discard`` removes that copy at the end.
    """

    def __init__(self, sales_feed: DataFrame, forecast_feed: DataFrame,
                 written: bool = False):
        self.forecast_feed = forecast_feed
        self._copies: list[str] = []
        self._null_places: int | None = None
        if written:
            self._copies.append(scratch_path(sales_feed.sparkSession, f"clean-feed-{uuid.uuid4().hex}"))
            self.clean, checks = clean_sales_to(sales_feed, self._copies[0])
            self._null_places = checks.null_places or 0
        else:
            trimmed = trim_text_columns(sales_feed)
            feed_checks(trimmed).raise_for_dates()
            self.clean = clean_rows(trimmed.drop("color"))

    @property
    def null_places(self) -> int:
        """Lines without a full place, which the geography lookup refuses."""
        if self._null_places is None:
            missing = F.col("City").isNull() | F.col("State").isNull() | F.col("CountryRegion").isNull()
            self._null_places = self.clean.where(missing).count()
        return self._null_places

    def discard(self) -> None:
        """Remove the copies of whole feed-sized tables that this star wrote, once nothing reads them."""
        while self._copies:
            remove_own_folder(self.clean.sparkSession, self._copies.pop())

    def prepare(self) -> "DerivedStar":
        """Build every dimension and the plan fact now, independent ones concurrently."""
        run_concurrently({"date": lambda: self.dim_year, "geography": lambda: self.dim_country,
                          "product": lambda: self.dim_product, "brand": lambda: self.dim_brand,
                          "customer": lambda: self.dim_customer,
                          "forecast": lambda: self.fact_forecast})
        return self

    @classmethod
    def from_tables(cls, spark: SparkSession, tables_dir: str, written: bool = False) -> "DerivedStar":
        return cls(read_table(spark, tables_dir, "sales_feed"), read_table(spark, tables_dir, "forecast_feed"), written)

    @cached_property
    def dim_date(self) -> DataFrame:
        return materialize(dims.dim_date(self.clean))

    @cached_property
    def dim_year(self) -> DataFrame:
        return materialize(dims.dim_year(self.dim_date))

    @cached_property
    def dim_geography(self) -> DataFrame:
        return materialize(dims.dim_geography(self.clean))

    @cached_property
    def dim_country(self) -> DataFrame:
        return materialize(dims.dim_country(self.dim_geography))

    @cached_property
    def dim_product(self) -> DataFrame:
        return materialize(dims.dim_product(self.clean))

    @cached_property
    def dim_brand(self) -> DataFrame:
        return materialize(dims.dim_brand(self.clean))

    @cached_property
    def dim_customer(self) -> DataFrame:
        return materialize(dims.dim_customer(self.clean))

    @cached_property
    def located(self) -> DataFrame:
        """Clean lines with their GeographyKey (feed-order columns kept)."""
        return facts.attach_geography(self.clean, self.dim_geography, self.null_places)

    @property
    def lines(self) -> DataFrame:
        return self.located.select(*[c for c in STAR_COLUMNS["fact_sales"] if c != "SalesKey"])

    @property
    def unplaced_lines(self) -> DataFrame:
        return self.clean.select(*[c for c in STAR_COLUMNS["fact_sales"] if c not in ("SalesKey", "GeographyKey")])

    @cached_property
    def numbered_lines(self) -> DataFrame:
        """The order-line fact as a lazy plan (numbering runs wherever it is used)."""
        return facts.fact_sales(self.located)

    @cached_property
    def fact_sales(self) -> DataFrame:
        """The order-line fact, written once to the shared checkpoint folder and read back.

        Checks and reports read the fact many times; reading pruned columns of a written table
        is far cheaper than repeating the numbering shuffle for each use.
        """
        path = scratch_path(self.clean.sparkSession, f"fact-sales-{uuid.uuid4().hex}")
        self._copies.append(path)
        self.numbered_lines.write.mode("overwrite").parquet(path)
        return self.clean.sparkSession.read.parquet(path)

    def tables_to_write(self) -> dict[str, DataFrame]:
        """The nine tables with the fact still lazy, for jobs that write the fact themselves."""
        return {**self.tables_without_fact(), "fact_sales": self.numbered_lines}

    def tables_without_fact(self) -> dict[str, DataFrame]:
        return {name: self.table(name) for name in STAR_TABLES if name != "fact_sales"}

    @cached_property
    def fact_forecast(self) -> DataFrame:
        return materialize(facts.fact_forecast(self.forecast_feed))

    @cached_property
    def dedup_located(self) -> DataFrame:
        """Clean lines with repeats collapsed to their first copy, with their GeographyKey."""
        return facts.dedup_lines(self.located)

    @property
    def dedup_lines(self) -> DataFrame:
        """The deduplicated order lines without surrogate keys (for aggregating reports)."""
        return self.dedup_located.select(*[c for c in STAR_COLUMNS["fact_sales"] if c != "SalesKey"])

    @cached_property
    def dedup_fact_sales(self) -> DataFrame:
        """The optional fact with repeated lines collapsed to their first copy, numbered in feed order.

        Numbering reads the lines twice, so the repeats are removed once into the checkpoint folder.
        """
        return facts.fact_sales(materialize(self.dedup_located))


class StoredStar(Star):
    """The star read back from Parquet folders, one per table.

    ``lines`` keeps the fact's ``OrderYear`` partition column, so a year slicer can skip whole
    year folders of the stored fact.
    """

    def __init__(self, spark: SparkSession, location: str):
        self.location = location
        for name in STAR_TABLES:
            df = spark.read.parquet(f"{location}/{name}")
            if name == "fact_sales" and "OrderYear" in df.columns:
                self._partitioned_lines = df
                df = df.select(*STAR_COLUMNS[name])
            setattr(self, name, df)

    @property
    def lines(self) -> DataFrame:
        return getattr(self, "_partitioned_lines", self.fact_sales)


# --- Reference SQL ------------------------------------------------------------------------------
# DuckDB statements over the feeds (views sales_feed, forecast_feed, feed_batches) that state what
# the star holds; the tests compare the Spark jobs with them.

def trim_sql(col: str) -> str:
    """DuckDB expression stripping outer whitespace of every kind from ``col``."""
    ws = whitespace_class()
    return f"regexp_replace({col}, '^{ws}+|{ws}+$', '', 'g')"


def money_sql(col: str) -> str:
    return f"round_even({col}::DECIMAL(38,18), 4)::DECIMAL(18,4)"


#: The cleaned feed: trimmed text, month-first dates, 4-place money, customer type.
CLEAN_FEED_SQL = f"""
SELECT batch_id, line_no, loaded_at,
       product_key AS ProductKey, {trim_sql('product_name')} AS ProductName,
       {trim_sql('brand')} AS Brand, {trim_sql('category')} AS Category,
       {trim_sql('subcategory')} AS Subcategory, customer_key AS CustomerKey,
       {trim_sql('customer_code')} AS CustomerCode, {trim_sql('name')} AS Name,
       {trim_sql('education')} AS Education, {trim_sql('occupation')} AS Occupation,
       {trim_sql('city')} AS City, {trim_sql('state')} AS State,
       {trim_sql('country_region')} AS CountryRegion, {trim_sql('continent')} AS Continent,
       strptime({trim_sql('order_date')}, '%m/%d/%Y')::DATE AS OrderDate,
       quantity::INTEGER AS Quantity, {money_sql('net_price')} AS NetPrice,
       (quantity::INTEGER * {money_sql('net_price')})::DECIMAL(18,4) AS SalesAmount,
       CASE WHEN regexp_full_match({trim_sql('customer_code')}, '[Cc][Ss]\\p{{Nd}}+') THEN 'Business Account'
            WHEN customer_code IS NOT NULL THEN 'Individual' END AS CustomerType
FROM sales_feed
"""

#: Common table expressions building every star table from the feeds.
STAR_CTES_SQL = f"""
clean AS ({CLEAN_FEED_SQL}),
dim_product AS (
  SELECT ProductKey, ProductName, Brand, Category, Subcategory FROM (
    SELECT *, row_number() OVER (PARTITION BY ProductKey ORDER BY loaded_at, batch_id, line_no) AS rn
    FROM clean) WHERE rn = 1),
dim_geography AS (
  SELECT row_number() OVER (ORDER BY CountryRegion, State, City, Continent)::BIGINT AS GeographyKey,
         City, State, CountryRegion, Continent
  FROM (SELECT DISTINCT City, State, CountryRegion, Continent FROM clean)),
first_customer AS (
  SELECT CustomerKey, CustomerCode, Name, Education, Occupation, CustomerType FROM (
    SELECT *, row_number() OVER (PARTITION BY CustomerKey ORDER BY loaded_at, batch_id, line_no) AS rn
    FROM clean) WHERE rn = 1),
name_holders AS (SELECT Name, count(*) AS holders FROM first_customer WHERE Name IS NOT NULL GROUP BY Name),
dim_customer AS (
  SELECT c.CustomerKey, c.CustomerCode, coalesce(c.Name, '') AS CustomerName,
         CASE WHEN c.CustomerType = 'Business Account' THEN 'Business ' || c.CustomerCode
              WHEN c.Name IS NULL THEN 'Unknown ' || c.CustomerCode
              WHEN h.holders > 1 THEN c.Name || ' (' || c.CustomerCode || ')'
              ELSE c.Name END AS CustomerLabel,
         c.CustomerType,
         coalesce(c.Education, CASE WHEN c.CustomerType = 'Business Account' THEN 'Not Applicable'
                                    WHEN c.CustomerType IS NOT NULL THEN 'Unknown' END) AS Education,
         coalesce(c.Occupation, CASE WHEN c.CustomerType = 'Business Account' THEN 'Not Applicable'
                                     WHEN c.CustomerType IS NOT NULL THEN 'Unknown' END) AS Occupation
  FROM first_customer c LEFT JOIN name_holders h ON c.Name = h.Name),
dim_brand AS (SELECT DISTINCT Brand FROM clean),
dim_country AS (SELECT DISTINCT CountryRegion, Continent FROM dim_geography),
dim_date AS (
  SELECT strftime(d, '%Y%m%d')::INTEGER AS DateKey, d AS Date, year(d)::INTEGER AS Year,
         quarter(d)::INTEGER AS Quarter, 'Q' || quarter(d) AS QuarterName,
         year(d) || '-Q' || quarter(d) AS YearQuarter, month(d)::INTEGER AS MonthNumber,
         strftime(d, '%B') AS MonthName, strftime(d, '%b') AS MonthShort,
         strftime(d, '%b %Y') AS MonthYear, (year(d) * 100 + month(d))::INTEGER AS MonthYearSort,
         strftime(d, '%A') AS DayName, isodow(d)::INTEGER AS DayOfWeek, isodow(d) >= 6 AS IsWeekend
  FROM (SELECT unnest(generate_series(make_date(year(min(OrderDate)), 1, 1),
                                      make_date(year(max(OrderDate)), 12, 31),
                                      INTERVAL 1 DAY))::DATE AS d FROM clean)),
dim_year AS (SELECT DISTINCT Year FROM dim_date),
fact_sales AS (
  SELECT row_number() OVER (ORDER BY c.loaded_at, c.batch_id, c.line_no)::BIGINT AS SalesKey,
         c.OrderDate, c.ProductKey, c.CustomerKey, g.GeographyKey, c.Quantity, c.NetPrice, c.SalesAmount
  FROM clean c JOIN dim_geography g ON c.City = g.City AND c.State = g.State AND c.CountryRegion = g.CountryRegion),
forecast_cells AS (
  SELECT year AS Year, {trim_sql('country_region')} AS CountryRegion, {trim_sql('brand')} AS Brand,
         sum({money_sql('forecast')})::DECIMAL(18,4) AS ForecastAmount
  FROM forecast_feed GROUP BY ALL),
fact_forecast AS (
  SELECT row_number() OVER (ORDER BY Year NULLS FIRST, CountryRegion NULLS FIRST, Brand NULLS FIRST)::BIGINT AS ForecastKey,
         Year, CountryRegion, Brand, ForecastAmount FROM forecast_cells)
"""


def with_star(select: str) -> str:
    """A DuckDB statement running ``select`` over the star tables built from the feeds."""
    return f"WITH {STAR_CTES_SQL} {select}"


def with_more_ctes(ctes_then_select: str) -> str:
    """Like :func:`with_star`, for a statement that starts with more common table expressions."""
    return f"WITH {STAR_CTES_SQL}, {ctes_then_select}"
