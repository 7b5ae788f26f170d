"""Jobs that build, check, publish and export the star.  Each takes ``(spark, tables_dir)``.

Jobs that publish or export take an optional location; by default they write under the session's
shared checkpoint folder (``spark.checkpoint.dir``).
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starwright.operators import facts, quality
from starwright.functions.dates import utc_date
from starwright.functions.money import ratio
from starwright.operators.cleaning import clean_sales, sort_rows
from starwright.operators.facts import PLACE
from starwright.operators.joins import guarded_lookup
from starwright.plans.publication import PublicationRefused, current_star, load_deliveries
from starwright.plans.star import CLEAN_FEED_SQL, DerivedStar, Star, with_more_ctes, with_star
from starwright.schema import (FOREIGN_KEYS, OPTIONAL_COLUMNS, STAR_COLUMNS, STAR_TABLES,
                               UNIQUE_KEYS)
from starwright.session import lasting_path, materialize, scratch_path
from starwright.sources import sinks
from starwright.sources.feeds import read_feeds, read_table


def _star(spark: SparkSession, tables_dir: str, written: bool = False) -> DerivedStar:
    return DerivedStar.from_tables(spark, tables_dir, written)


def _ordered(df: DataFrame, *cols: str) -> DataFrame:
    return sort_rows(df, *cols)


def build_dim_product(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per product with the attributes of its first order line, by ProductKey."""
    return _ordered(_star(spark, tables_dir).dim_product, "ProductKey")


def build_dim_geography(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct places keyed 1..N in country, state, city order."""
    return _ordered(_star(spark, tables_dir).dim_geography, "GeographyKey")


def build_dim_customer(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per customer with type, fallbacks and label, by CustomerKey."""
    return _ordered(_star(spark, tables_dir).dim_customer, "CustomerKey")


def build_dim_brand(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The brands that have sales."""
    return _ordered(_star(spark, tables_dir).dim_brand, "Brand")


def build_dim_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Countries with their continent."""
    return _ordered(_star(spark, tables_dir).dim_country, "CountryRegion", "Continent")


def build_dim_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The gap-free daily calendar of every whole year with sales."""
    return _ordered(_star(spark, tables_dir).dim_date, "DateKey")


def build_dim_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Calendar years of the date dimension."""
    return _ordered(_star(spark, tables_dir).dim_year, "Year")


def build_fact_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every clean order line, repeats kept, numbered in feed order."""
    return _star(spark, tables_dir).numbered_lines


def build_fact_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Forecast summed to year, country and brand, numbered in that order."""
    return facts.fact_forecast(read_table(spark, tables_dir, "forecast_feed"))


def dedup_fact_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The order-line fact with repeated lines collapsed to their first copy."""
    return _star(spark, tables_dir).dedup_fact_sales


def guarded_geography_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(batch_id, line_no, GeographyKey); fails if the lookup multiplies or misses any line."""
    star = _star(spark, tables_dir)
    joined = guarded_lookup(star.clean.select("batch_id", "line_no", *PLACE), star.dim_geography,
                            PLACE, "GeographyKey")
    return joined.select("batch_id", "line_no", "GeographyKey")


def check_not_null(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Nulls in every required column of the nine tables."""
    return quality.check_not_null(_star(spark, tables_dir).tables())


def check_unique(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The nine primary keys and four unique keys."""
    return quality.check_unique(_star(spark, tables_dir).tables())


def check_positive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order lines whose quantity, price or amount is not above zero."""
    return quality.check_positive(_star(spark, tables_dir).unplaced_lines)


def check_foreign_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unresolved values of the ten references."""
    star = _star(spark, tables_dir, written=True).prepare()
    found = materialize(quality.check_foreign_keys(star.tables()))
    star.discard()
    return found


def check_accepted_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers whose type is one of the two accepted values."""
    return quality.check_accepted_values(_star(spark, tables_dir).dim_customer)


def orphan_sales_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order lines whose date is not in the calendar."""
    star = _star(spark, tables_dir)
    return quality.orphan_sales_dates(star.numbered_lines, star.dim_date)


def classification_crosscheck(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Agreement of code prefix, key range and name pattern on who is a business."""
    star = _star(spark, tables_dir)
    return quality.classification_crosscheck(read_table(spark, tables_dir, "sales_feed"),
                                             star.dim_customer)


def revenue_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue per calendar year with a grand total."""
    star = _star(spark, tables_dir)
    return quality.revenue_by_year(star.unplaced_lines, star.dim_date)


def forecast_reconciliation(spark: SparkSession, tables_dir: str, year: int = 2023) -> DataFrame:
    """One year's forecast, actual sales, difference and relative difference."""
    return forecast_reconciliation_of(_star(spark, tables_dir), year)


def forecast_reconciliation_of(star: Star, year: int) -> DataFrame:
    """(year, forecast, actual, variance, variance_pct) of one year for any star."""
    fc = star.fact_forecast.where(F.col("Year") == year).agg(
        F.sum("ForecastAmount").cast("decimal(28,4)").alias("forecast"))
    start, end = F.make_date(F.lit(year), F.lit(1), F.lit(1)), F.make_date(F.lit(year + 1), F.lit(1), F.lit(1))
    lines = star.unplaced_lines
    if "OrderYear" in lines.columns:
        lines = lines.where(F.col("OrderYear") == year)
    actual = lines.where((F.col("OrderDate") >= start) & (F.col("OrderDate") < end)).agg(
        F.coalesce(F.sum("SalesAmount"), F.lit(0)).cast("decimal(28,4)").alias("actual"))
    row = quality.side_by_side(fc, actual)
    return row.select(F.lit(year).alias("year"), "forecast", "actual",
                      (F.col("actual") - F.col("forecast")).cast("decimal(29,4)").alias("variance"),
                      (F.try_divide(F.col("actual").cast("double"), F.col("forecast").cast("double"))
                       - F.lit(1.0)).alias("variance_pct"))


def reconcile_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, revenue and quantity of the clean feed against the stored order-line fact."""
    star = _star(spark, tables_dir)
    return quality.reconcile_totals(star.clean, star.fact_sales)


def validation_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The nine end-of-run checks and their results."""
    star = _star(spark, tables_dir, written=True).prepare()
    report = quality.validation_report(star.clean, star.tables())
    star.discard()
    return report


def table_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows and columns of the two raw feeds and of the nine star tables."""
    feeds = read_feeds(spark, tables_dir)
    star = DerivedStar(feeds["sales_feed"], feeds["forecast_feed"])
    named = [("sales_feed", feeds["sales_feed"]), ("forecast_feed", feeds["forecast_feed"])]
    named += [(n, star.unplaced_lines if n == "fact_sales" else star.table(n)) for n in STAR_TABLES]
    parts = [df.agg(F.lit(n).alias("table_name"), F.count(F.lit(1)).alias("rows"),
                    F.lit(len(STAR_COLUMNS[n]) if n in STAR_COLUMNS else len(df.columns))
                    .cast("int").alias("columns"))
             for n, df in named]
    return quality.union_all(parts)


#: The example query the star is built to answer.
EXAMPLE_QUERY_SQL = """
SELECT d.Year, ROUND(SUM(f.SalesAmount), 2) AS sales
FROM fact_sales f JOIN dim_date d ON f.OrderDate = d.Date
GROUP BY d.Year
"""


def sql_over_star(spark: SparkSession, tables_dir: str, sql: str = EXAMPLE_QUERY_SQL) -> DataFrame:
    """Answer SQL text over the published star, whose tables are visible under their own names.

    Reads the star last published for this folder of feeds, and publishes one first if there is none.
    """
    root = default_publish_root(spark, tables_dir)
    if current_star(spark, root) is None:
        build_star(spark, tables_dir, root)
    current_star(spark, root).register_views()
    return spark.sql(sql)


# --- publication ---------------------------------------------------------------------------------

def stage_and_check(spark: SparkSession, built: dict[str, DataFrame], root: str,
                    source: DataFrame | None) -> tuple[str, str, dict[str, DataFrame], list]:
    """Write a new version under ``root`` (unpublished) and run every check on the staged copy.

    The staged tables are read back for the checks, so the fact is computed once (by its
    write).  All checks run as one job and come back as a few dozen rows.
    """
    version = sinks.new_version_id()
    staging = sinks.version_path(root, version)
    sinks.write_tables(built, staging)
    staged = sinks.read_tables(spark, staging)
    reference = source if source is not None else staged["fact_sales"]
    rows = quality.check_rows(reference, staged).collect()
    return version, staging, staged, rows


def publish(spark: SparkSession, built: dict[str, DataFrame], root: str,
            source: DataFrame | None = None) -> tuple[bool, dict[str, int], str]:
    """Stage, check, reconcile and (only if everything holds) publish a built star.

    Returns (published, rows written per table, version).  On refusal the staged folder (made by
    this call) is removed and the pointer is not touched, so the published star is unchanged.
    """
    version, staging, _, rows = stage_and_check(spark, built, root, source)
    violations, report, counts = quality.summarize_checks(rows)
    reconciled = all(r["passed"] for r in report if r["check"] in
                     {label for _, label in quality.RECONCILE_CHECKS})
    if violations or not reconciled:
        sinks.remove_own_folder(spark, staging)
        return False, {n: 0 for n in STAR_TABLES}, version
    sinks.point_to(spark, root, version)
    return True, counts, version


def default_publish_root(spark: SparkSession, tables_dir: str) -> str:
    """Where the star of a folder of feeds is published when no location is given.

    A folder of its own for each input, under the folder that ``spark.checkpoint.dir`` names, so that
    later sessions find it.
    """
    return lasting_path(spark, f"published-star-{hashlib.sha256(tables_dir.encode()).hexdigest()[:16]}")


def _rows_per_table(spark: SparkSession, star: Star) -> dict[str, int]:
    counts = [star.table(n).agg(F.lit(n).alias("table_name"), F.count(F.lit(1)).alias("rows")) for n in STAR_TABLES]
    return {r["table_name"]: r["rows"] for r in quality.union_all(counts).collect()}


def publish_star(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """(table_name, rows_written, published): replace the published star only if every constraint holds."""
    feeds = read_feeds(spark, tables_dir)
    try:
        star = load_deliveries(spark, root or default_publish_root(spark, tables_dir), feeds["sales_feed"], feeds["forecast_feed"], afresh=True)
        counts = _rows_per_table(spark, star)
    except PublicationRefused:
        counts = {}
    return spark.createDataFrame([(n, counts.get(n, 0), bool(counts)) for n in STAR_TABLES],
                                 "table_name string, rows_written bigint, published boolean")


def export_star_csv(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """(table_name, rows): write each star table as CSV with a header, after the checks pass."""
    star = _star(spark, tables_dir, written=True).prepare()
    rows = quality.check_rows(star.clean, star.tables()).collect()
    _, report, counts = quality.summarize_checks(rows)
    passed = all(check["passed"] for check in report)
    if passed:
        sinks.export_csv(star.tables(), folder or scratch_path(spark, "star-csv"))
    star.discard()
    if not passed:
        raise PublicationRefused("validation failed; nothing exported")
    return spark.createDataFrame([(n, counts[n]) for n in STAR_TABLES], "table_name string, rows bigint")


def build_star(spark: SparkSession, tables_dir: str, root: str | None = None,
               csv_folder: str | None = None) -> DataFrame:
    """Build the nine-table star from the two feeds, validate it, publish it and export CSV.

    Fails (and publishes nothing) if a feed guard or the geography lookup guard fires, or if any
    constraint or any of the nine end-of-run checks fails on the staged copy.  Returns
    (table_name, rows).
    """
    feeds = read_feeds(spark, tables_dir)
    star = load_deliveries(spark, root or default_publish_root(spark, tables_dir), feeds["sales_feed"], feeds["forecast_feed"], afresh=True)
    sinks.export_csv(star.tables(), csv_folder or scratch_path(spark, "star-csv"))
    counts = _rows_per_table(spark, star)
    return spark.createDataFrame([(n, counts[n]) for n in STAR_TABLES], "table_name string, rows bigint")


# --- deliveries ----------------------------------------------------------------------------------

def batch_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each announced or received sales delivery: declared against received rows and quantity."""
    log = read_table(spark, tables_dir, "feed_batches").where(F.col("feed") == "sales")
    declared = log.groupBy("batch_id").agg(F.max("declared_rows").alias("declared_rows"),
                                           F.max("declared_quantity").alias("declared_quantity"),
                                           F.lit(True).alias("__logged"))
    received = read_table(spark, tables_dir, "sales_feed").groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("received_rows"),
        F.sum("quantity").cast("long").alias("received_quantity"))
    both = declared.join(received, "batch_id", "full_outer").withColumns({
        "received_rows": F.coalesce(F.col("received_rows"), F.lit(0)).cast("long"),
        "received_quantity": F.coalesce(F.col("received_quantity"), F.lit(0)).cast("long")})
    status = (F.when(F.col("received_rows") == 0, "missing")
              .when(F.col("__logged").isNull(), "unannounced")
              .when(F.col("received_rows") < F.col("declared_rows"), "short")
              .when(F.col("received_rows") > F.col("declared_rows"), "over")
              .when(F.col("received_quantity") == F.col("declared_quantity"), "ok")
              .otherwise("quantity_mismatch"))
    return both.select("batch_id", "declared_rows", "received_rows", "declared_quantity",
                       "received_quantity", status.alias("status"))


def late_arrival_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per delivery: lines, arrival date, order-date range, largest lag and lines over a week late."""
    clean, _ = clean_sales(read_table(spark, tables_dir, "sales_feed"))
    per = clean.withColumn("__loaded", utc_date(F.col("loaded_at"))).groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("rows"), F.max("__loaded").alias("loaded_date"),
        F.min("OrderDate").alias("min_order_date"), F.max("OrderDate").alias("max_order_date"),
        F.count_if(F.datediff(F.col("__loaded"), F.col("OrderDate")) > 7).alias("late_rows"))
    return per.select("batch_id", "rows", "loaded_date", "min_order_date", "max_order_date",
                      F.datediff("loaded_date", "min_order_date").alias("max_lag_days"), "late_rows")


def late_line_share_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per order month, the lines and revenue that arrived more than a week after the order date."""
    clean, _ = clean_sales(read_table(spark, tables_dir, "sales_feed"))
    late = F.datediff(utc_date(F.col("loaded_at")), F.col("OrderDate")) > 7
    money = lambda total: F.coalesce(F.sum(total), F.lit(0)).cast("decimal(28,4)")
    months = clean.groupBy(F.year("OrderDate").alias("Year"), F.month("OrderDate").alias("MonthNumber")).agg(
        F.count(F.lit(1)).alias("lines"), F.count_if(late).alias("late_lines"),
        money(F.col("SalesAmount")).alias("sales"), money(F.when(late, F.col("SalesAmount"))).alias("late_sales"))
    return months.select("Year", "MonthNumber", "lines", "late_lines", ratio(F.col("late_lines"), F.col("lines")).alias("late_line_share"),
                         "sales", "late_sales", ratio(F.col("late_sales"), F.col("sales")).alias("late_sales_share"))


# --- Reference SQL (DuckDB, over views named after the feeds) ----------------------------------

BUILD_DIM_PRODUCT_SQL = with_star("SELECT * FROM dim_product")
BUILD_DIM_GEOGRAPHY_SQL = with_star("SELECT * FROM dim_geography")
BUILD_DIM_CUSTOMER_SQL = with_star("SELECT * FROM dim_customer")
BUILD_DIM_BRAND_SQL = with_star("SELECT * FROM dim_brand")
BUILD_DIM_COUNTRY_SQL = with_star("SELECT * FROM dim_country")
BUILD_DIM_DATE_SQL = with_star("SELECT * FROM dim_date")
BUILD_DIM_YEAR_SQL = with_star("SELECT * FROM dim_year")
BUILD_FACT_SALES_SQL = with_star("SELECT * FROM fact_sales")
BUILD_FACT_FORECAST_SQL = with_star("SELECT * FROM fact_forecast")

LATE_LINE_SHARE_BY_MONTH_SQL = f"""
SELECT *, late_lines / lines AS late_line_share, late_sales::DOUBLE / nullif(sales, 0)::DOUBLE AS late_sales_share FROM (
  SELECT year(OrderDate)::INTEGER AS Year, month(OrderDate)::INTEGER AS MonthNumber, count(*) AS lines,
         count(*) FILTER (late) AS late_lines, sum(SalesAmount)::DECIMAL(28,4) AS sales,
         coalesce(sum(SalesAmount) FILTER (late), 0)::DECIMAL(28,4) AS late_sales
  FROM (SELECT *, loaded_at::DATE - OrderDate > 7 AS late FROM ({CLEAN_FEED_SQL})) GROUP BY ALL)"""

GUARDED_GEOGRAPHY_LOOKUP_SQL = with_star("""
SELECT c.batch_id, c.line_no, g.GeographyKey FROM clean c
JOIN dim_geography g ON c.City = g.City AND c.State = g.State AND c.CountryRegion = g.CountryRegion""")

DEDUP_FACT_SALES_SQL = with_more_ctes("""
survivors AS (
  SELECT * FROM (SELECT *, row_number() OVER (
      PARTITION BY ProductKey, ProductName, Brand, Category, Subcategory, CustomerKey, CustomerCode, Name,
                   Education, Occupation, City, State, CountryRegion, Continent, OrderDate, Quantity, NetPrice
      ORDER BY loaded_at, batch_id, line_no) AS rn FROM clean) WHERE rn = 1)
SELECT row_number() OVER (ORDER BY s.loaded_at, s.batch_id, s.line_no)::BIGINT AS SalesKey, s.OrderDate,
       s.ProductKey, s.CustomerKey, g.GeographyKey, s.Quantity, s.NetPrice, s.SalesAmount
FROM survivors s JOIN dim_geography g
  ON s.City = g.City AND s.State = g.State AND s.CountryRegion = g.CountryRegion""")

CHECK_POSITIVE_SQL = with_star("""
SELECT 'Quantity' AS column_name, count(*) FILTER (WHERE Quantity <= 0) AS violations FROM fact_sales
UNION ALL SELECT 'NetPrice', count(*) FILTER (WHERE NetPrice <= 0) FROM fact_sales
UNION ALL SELECT 'SalesAmount', count(*) FILTER (WHERE SalesAmount <= 0) FROM fact_sales""")

CHECK_ACCEPTED_VALUES_SQL = with_star("""
SELECT count(*) AS expected, count(*) FILTER (WHERE CustomerType IN ('Individual', 'Business Account')) AS actual,
       count(*) = count(*) FILTER (WHERE CustomerType IN ('Individual', 'Business Account')) AS passed
FROM dim_customer""")

ORPHAN_SALES_DATES_SQL = with_star("""
SELECT f.SalesKey, f.OrderDate FROM fact_sales f LEFT JOIN dim_date d ON f.OrderDate = d.Date
WHERE d.Date IS NULL""")

#: Revenue per year of the order-line fact plus a grand total (Year NULL).
REVENUE_BY_YEAR_SQL = with_star("""
SELECT d.Year, sum(f.SalesAmount) AS sales FROM fact_sales f JOIN dim_date d ON f.OrderDate = d.Date
GROUP BY ROLLUP (d.Year)""")

#: The example query, run by DuckDB over its own build of the star.
SQL_OVER_STAR_SQL = with_star(EXAMPLE_QUERY_SQL)

FORECAST_RECONCILIATION_SQL = with_more_ctes("""
fc AS (SELECT sum(ForecastAmount) AS forecast FROM fact_forecast WHERE Year = 2023),
  act AS (SELECT coalesce(sum(SalesAmount), 0) AS actual FROM fact_sales WHERE year(OrderDate) = 2023)
SELECT 2023 AS year, forecast, actual, actual - forecast AS variance,
       CASE WHEN forecast <> 0 THEN actual::DOUBLE / forecast::DOUBLE - 1 END AS variance_pct
FROM fc, act""")

CHECK_UNIQUE_SQL = with_star(" UNION ALL ".join(
    f"SELECT '{t}' AS table_name, '{','.join(k)}' AS key_columns, (SELECT count(*) FROM {t}) AS rows, "
    f"count(*) AS distinct_keys, count(*) FILTER (WHERE n > 1) AS violations "
    f"FROM (SELECT {', '.join(k)}, count(*) AS n FROM {t} WHERE {' AND '.join(c + ' IS NOT NULL' for c in k)} "
    f"GROUP BY ALL)" for t, k in UNIQUE_KEYS))

CHECK_NOT_NULL_SQL = with_star(" UNION ALL ".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) AS violations FROM {t}"
    for t, cols in STAR_COLUMNS.items() for c in cols if (t, c) not in OPTIONAL_COLUMNS))

CHECK_FOREIGN_KEYS_SQL = with_star(" UNION ALL ".join(
    f"SELECT '{ct}' AS child_table, '{cc}' AS child_column, '{pt}' AS parent_table, count(*) AS violations "
    f"FROM {ct} c WHERE c.{cc} IS NOT NULL AND NOT EXISTS (SELECT 1 FROM {pt} p WHERE p.{pc} = c.{cc})"
    for ct, cc, pt, pc in FOREIGN_KEYS))

TABLE_MANIFEST_SQL = with_star(" UNION ALL ".join(
    [f"SELECT 'sales_feed' AS table_name, count(*) AS rows, 21 AS columns FROM sales_feed",
     "SELECT 'forecast_feed', count(*), 5 FROM forecast_feed"]
    + [f"SELECT '{t}', count(*), {len(cols)} FROM {t}" for t, cols in STAR_COLUMNS.items()]))

BATCH_RECONCILIATION_SQL = """
WITH declared AS (SELECT batch_id, max(declared_rows) AS declared_rows, max(declared_quantity) AS declared_quantity
                  FROM feed_batches WHERE feed = 'sales' GROUP BY batch_id),
     received AS (SELECT batch_id, count(*) AS received_rows, sum(quantity)::BIGINT AS received_quantity
                  FROM sales_feed GROUP BY batch_id)
SELECT coalesce(d.batch_id, r.batch_id) AS batch_id, d.declared_rows,
       coalesce(r.received_rows, 0) AS received_rows, d.declared_quantity,
       coalesce(r.received_quantity, 0) AS received_quantity,
       CASE WHEN coalesce(r.received_rows, 0) = 0 THEN 'missing'
            WHEN d.batch_id IS NULL THEN 'unannounced'
            WHEN r.received_rows < d.declared_rows THEN 'short'
            WHEN r.received_rows > d.declared_rows THEN 'over'
            WHEN r.received_quantity = d.declared_quantity THEN 'ok'
            ELSE 'quantity_mismatch' END AS status
FROM declared d FULL OUTER JOIN received r ON d.batch_id = r.batch_id"""

LATE_ARRIVAL_PROFILE_SQL = f"""
SELECT batch_id, count(*) AS rows, max((loaded_at AT TIME ZONE 'UTC')::DATE) AS loaded_date,
       min(OrderDate) AS min_order_date, max(OrderDate) AS max_order_date,
       (max((loaded_at AT TIME ZONE 'UTC')::DATE) - min(OrderDate))::INTEGER AS max_lag_days,
       count(*) FILTER (WHERE (loaded_at AT TIME ZONE 'UTC')::DATE - OrderDate > 7) AS late_rows
FROM ({CLEAN_FEED_SQL}) GROUP BY batch_id"""

CLASSIFICATION_CROSSCHECK_SQL = with_more_ctes("""
pattern AS (SELECT customer_key, count(name) AS with_name, count(*) - count(name) AS without_name
              FROM sales_feed GROUP BY customer_key),
  people AS (SELECT c.CustomerKey, c.CustomerType, coalesce(p.without_name = 0, false) AS always,
                    coalesce(p.with_name = 0, false) AS never
             FROM dim_customer c LEFT JOIN pattern p ON c.CustomerKey = p.customer_key),
  per AS (SELECT CustomerType, count(*) AS customers, min(CustomerKey) AS min_key, max(CustomerKey) AS max_key,
                 count(*) FILTER (WHERE always) AS always_named, count(*) FILTER (WHERE never) AS never_named,
                 count(*) FILTER (WHERE NOT always AND NOT never) AS mixed,
                 count(*) FILTER (WHERE NOT CASE WHEN CustomerType = 'Individual' THEN always
                                                 WHEN CustomerType = 'Business Account' THEN never
                                                 ELSE true END) AS disagreements
          FROM people GROUP BY CustomerType)
SELECT a.*, EXISTS (SELECT 1 FROM per b WHERE b.CustomerType IS DISTINCT FROM a.CustomerType
                    AND b.min_key <= a.max_key AND b.max_key >= a.min_key) AS range_overlap
FROM per a""")
