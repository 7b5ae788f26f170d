"""Jobs over the raw feeds: cleaning steps and profiles.  Each takes ``(spark, tables_dir)``.

``tables_dir`` holds ``sales_feed.parquet``, ``forecast_feed.parquet`` and ``feed_batches.parquet``.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starwright.operators import cleaning, profiling
from starwright.operators.dimensions import customer_first_rows, first_row_per_key
from starwright.operators.measures import attach_total
from starwright.plans.report_jobs import FORECAST_CELL_ERROR_SQL, forecast_cell_error
from starwright.plans.star import CLEAN_FEED_SQL, DerivedStar, money_sql, trim_sql, with_star
from starwright.schema import BUSINESS, INDIVIDUAL, SALES_FEED_COLUMNS, SALES_FIELDS
from starwright.session import materialize
from starwright.sources.feeds import read_table


_log = logging.getLogger(__name__)


def _sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "sales_feed")


def _forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "forecast_feed")


def clean_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean, typed order lines with amount and customer type; fails on bad or day-first dates.

    Logs on how many rows the dropped colour field was no copy of the subcategory.
    """
    clean, checks = cleaning.clean_sales(_sales(spark, tables_dir))
    _log.log(logging.WARNING if checks.color_differs else logging.INFO,
             "color differs from subcategory on %d of %d rows", checks.color_differs, checks.rows)
    return clean


def trim_text_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw feed with outer whitespace of every kind stripped from every text column."""
    return cleaning.trim_text_columns(_sales(spark, tables_dir))


def date_order_guard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(max_first_part, rows_checked); fails if the dates are day-first, null or not integers."""
    checks = cleaning.date_order_guard(_sales(spark, tables_dir))
    return spark.createDataFrame([(checks.max_first_part, checks.rows)],
                                 "max_first_part int, rows_checked bigint")


def parse_order_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(batch_id, line_no, OrderDate); fails on null, misshapen or impossible dates."""
    parsed = cleaning.parse_order_date(_sales(spark, tables_dir))
    return parsed.select("batch_id", "line_no", "OrderDate")


def drop_redundant_column(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(identical, differing_rows, rows): was color a copy of subcategory on every trimmed row?"""
    _, report = cleaning.drop_redundant_column(cleaning.trim_text_columns(_sales(spark, tables_dir)))
    return report


def derive_sales_amount(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(batch_id, line_no, Quantity, NetPrice, SalesAmount) of every raw row."""
    return cleaning.derive_sales_amount(_sales(spark, tables_dir)).select(
        "batch_id", "line_no", "Quantity", "NetPrice", "SalesAmount")


def classify_customer_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per customer, the type read from its first row's code, with the count of each type."""
    trimmed = cleaning.trim_text_columns(_sales(spark, tables_dir), ["customer_code"])
    typed = cleaning.classify_customer_type(trimmed, "customer_code", "CustomerType")
    per = first_row_per_key(typed, "customer_key", ["CustomerType"]).withColumnRenamed(
        "customer_key", "CustomerKey")
    per = per.withColumns({"__b": (F.col("CustomerType") == BUSINESS).cast("int"),
                           "__i": (F.col("CustomerType") == INDIVIDUAL).cast("int")})
    per = attach_total(attach_total(per, "__b", [], "business_customers"), "__i", [],
                       "individual_customers")
    return per.select("CustomerKey", "CustomerType",
                      F.coalesce(F.col("business_customers"), F.lit(0)).cast("long").alias("business_customers"),
                      F.coalesce(F.col("individual_customers"), F.lit(0)).cast("long").alias("individual_customers"))


def contextual_null_fill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(CustomerKey, Education, Occupation, CustomerName) with fallbacks chosen by customer type."""
    star = DerivedStar.from_tables(spark, tables_dir)
    return star.dim_customer.select("CustomerKey", "Education", "Occupation", "CustomerName")


def customer_label(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(CustomerKey, CustomerLabel): labels that keep namesakes and nameless customers apart."""
    star = DerivedStar.from_tables(spark, tables_dir)
    return star.dim_customer.select("CustomerKey", "CustomerLabel")


def presence_flag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(batch_id, line_no, has_name) of every raw row."""
    return cleaning.presence_flag(_sales(spark, tables_dir)).select("batch_id", "line_no", "has_name")


def year_from_date_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(batch_id, line_no, year) taken from the text after the last '/'."""
    return cleaning.year_from_date_text(_sales(spark, tables_dir)).select("batch_id", "line_no", "year")


def iso_date_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(SalesKey, OrderDate as yyyy-MM-dd text) of the order-line fact."""
    star = DerivedStar.from_tables(spark, tables_dir)
    return cleaning.iso_date_columns(star.fact_sales.select("SalesKey", "OrderDate"))


def feed_profile_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Type, nulls and distinct values of every raw column, in one scan."""
    return profiling.feed_profile_report(_sales(spark, tables_dir))


def null_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Nulls and their share per raw column."""
    return profiling.null_profile(_sales(spark, tables_dir))


def distinct_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact distinct values and stored type per raw column."""
    return profiling.distinct_profile(_sales(spark, tables_dir))


def column_match_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often the raw colour field equals subcategory."""
    return profiling.column_match_rate(_sales(spark, tables_dir), "color", "subcategory")


def value_domain(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The sorted distinct raw values of the colour field."""
    return profiling.value_domain(_sales(spark, tables_dir), "color")


def entity_null_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per customer: rows, rows with a name, rows without."""
    return profiling.entity_null_counts(_sales(spark, tables_dir))


def null_pattern(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many customers are always, never or sometimes named."""
    return profiling.null_pattern(profiling.entity_null_counts(_sales(spark, tables_dir)))


def segment_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers, rows and revenue of named and unnamed rows, with shares."""
    return profiling.segment_summary(_sales(spark, tables_dir))


def revenue_per_customer(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Average revenue per customer of named and unnamed rows."""
    return profiling.revenue_per_customer(profiling.segment_summary(_sales(spark, tables_dir)))


def collapse_entity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per customer with its first non-null code and name."""
    return profiling.collapse_entity(_sales(spark, tables_dir)).select(
        "customer_key", "customer_code", "name", "has_name")


def segment_key_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count and key range of named and unnamed customers."""
    return profiling.segment_key_range(profiling.collapse_entity(_sales(spark, tables_dir)))


def segment_samples(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first eight customer codes of named and unnamed customers, in key order."""
    return profiling.segment_samples(profiling.collapse_entity(_sales(spark, tables_dir)))


def duplicate_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many raw rows repeat another row."""
    return profiling.duplicate_summary(_sales(spark, tables_dir))


def multiplicity_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct raw rows by their number of copies, ten lowest multiplicities."""
    return profiling.multiplicity_histogram(_sales(spark, tables_dir))


def top_repeated_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five most repeated raw rows."""
    return profiling.top_repeated_rows(_sales(spark, tables_dir))


def dedup_impact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue per text year with repeats kept and removed."""
    return profiling.dedup_impact(_sales(spark, tables_dir))


def dedup_vs_forecast(spark: SparkSession, tables_dir: str, year: int = 2023) -> DataFrame:
    """Each repeat scenario's revenue as a multiple of the year's raw forecast."""
    return profiling.dedup_vs_forecast(profiling.dedup_impact(_sales(spark, tables_dir)),
                                       _forecast(spark, tables_dir), year)


def forecast_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, years, countries, brands and total of the raw forecast feed."""
    return profiling.forecast_coverage(_forecast(spark, tables_dir))


def preview_rows(spark: SparkSession, tables_dir: str, n: int = 5) -> DataFrame:
    """The first n raw rows in feed order."""
    return profiling.preview_rows(_sales(spark, tables_dir), n)


def date_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First and last sale, days with sales, calendar days."""
    star = DerivedStar.from_tables(spark, tables_dir)
    return profiling.date_coverage(star.clean, star.dim_date)


def ambiguous_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customer names held by two or more customers."""
    clean, _ = cleaning.clean_sales(_sales(spark, tables_dir))
    return profiling.ambiguous_names(customer_first_rows(clean))


def ambiguous_cities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """City names found in two or more (state, country) pairs."""
    star = DerivedStar.from_tables(spark, tables_dir)
    return profiling.ambiguous_cities(star.dim_geography)


def population_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The hidden-population analysis in one table, one row per name segment.

    Columns: has_name; customers, records, revenue and their shares; revenue_per_customer;
    entities, min_key and max_key (from one row per customer with its first non-null code and
    name); sample_codes, the first eight codes in key order; and the feed-wide null pattern
    (pattern_customers, always_named, never_named, mixed), repeated on both rows.
    """
    sales = _sales(spark, tables_dir)
    summary = profiling.segment_summary(sales)
    per_customer = profiling.revenue_per_customer(summary)
    entities = profiling.collapse_entity(sales)
    ranges = profiling.segment_key_range(entities).withColumnRenamed("customers", "entities")
    samples = (profiling.segment_samples(entities).groupBy("has_name")
               .agg(F.sort_array(F.collect_list(F.struct("position", "customer_code"))).alias("__s"))
               .select("has_name", F.col("__s.customer_code").alias("sample_codes")))
    pattern = (profiling.null_pattern(profiling.entity_null_counts(sales))
               .withColumnRenamed("customers", "pattern_customers").withColumn("__one", F.lit(1)))
    out = (summary.join(per_customer, "has_name", "left").join(ranges, "has_name", "left")
           .join(samples, "has_name", "left").withColumn("__one", F.lit(1))
           .join(F.broadcast(pattern), "__one").drop("__one"))
    return out.select("has_name", "customers", "records", "revenue", "customers_pct", "records_pct",
                      "revenue_pct", "revenue_per_customer", "entities", "min_key", "max_key",
                      "sample_codes", "pattern_customers", "always_named", "never_named", "mixed")


def duplicate_verdict(spark: SparkSession, tables_dir: str, year: int = 2023) -> DataFrame:
    """Keep or remove repeats? Rows, revenue, forecast ratio and cell error for both scenarios."""
    sales, forecast = _sales(spark, tables_dir), _forecast(spark, tables_dir)
    yearly = materialize(profiling.yearly_copies(sales))
    vs = profiling.dedup_vs_forecast(yearly, forecast, year)
    rows = yearly.agg(F.sum("total_rows").alias("total_rows"), F.coalesce(F.sum("distinct_rows"), F.lit(0)).alias("distinct_rows"))
    counts = rows.select(F.lit("keep").alias("scenario"), F.col("total_rows").alias("rows")).unionByName(
        rows.select(F.lit("dedup").alias("scenario"), F.col("distinct_rows").alias("rows")))
    err = forecast_cell_error(spark, tables_dir, year).select("scenario", "mape_percent")
    return (counts.join(vs, "scenario").join(err, "scenario", "left")
            .select("scenario", "rows", "revenue", "ratio", "mape_percent"))


# --- Reference SQL (DuckDB, over views named after the feeds) ----------------------------------

_RAW = ", ".join(SALES_FEED_COLUMNS)
_FIELDS = ", ".join(SALES_FIELDS)
_DTYPES = {"batch_id": "bigint", "line_no": "bigint", "loaded_at": "timestamp",
           "product_key": "bigint", "customer_key": "bigint", "quantity": "bigint",
           "net_price": "double"}


def _dtype(col: str) -> str:
    return _DTYPES.get(col, "string")


#: Every column with outer whitespace stripped from the text columns.
TRIM_TEXT_COLUMNS_SQL = "SELECT " + ", ".join(
    trim_sql(c) + f" AS {c}" if _dtype(c) == "string" else c for c in SALES_FEED_COLUMNS
) + " FROM sales_feed"

#: The largest first part of the trimmed dates, and the rows looked at.
DATE_ORDER_GUARD_SQL = (f"SELECT max(split_part({trim_sql('order_date')}, '/', 1)::INTEGER) AS max_first_part, "
                        "count(*) AS rows_checked FROM sales_feed")

PARSE_ORDER_DATE_SQL = f"SELECT batch_id, line_no, OrderDate FROM ({CLEAN_FEED_SQL})"

DROP_REDUNDANT_COLUMN_SQL = f"""
SELECT count(*) FILTER (WHERE NOT coalesce({trim_sql('color')} = {trim_sql('subcategory')}, false)) = 0 AS identical,
       count(*) FILTER (WHERE NOT coalesce({trim_sql('color')} = {trim_sql('subcategory')}, false)) AS differing_rows,
       count(*) AS rows
FROM sales_feed"""

DERIVE_SALES_AMOUNT_SQL = f"SELECT batch_id, line_no, Quantity, NetPrice, SalesAmount FROM ({CLEAN_FEED_SQL})"

CLASSIFY_CUSTOMER_TYPE_SQL = f"""
WITH firsts AS (
  SELECT CustomerKey, CustomerType FROM (
    SELECT *, row_number() OVER (PARTITION BY CustomerKey ORDER BY loaded_at, batch_id, line_no) AS rn
    FROM ({CLEAN_FEED_SQL})) WHERE rn = 1)
SELECT CustomerKey, CustomerType,
       (SELECT count(*) FROM firsts WHERE CustomerType = 'Business Account') AS business_customers,
       (SELECT count(*) FROM firsts WHERE CustomerType = 'Individual') AS individual_customers
FROM firsts"""

CONTEXTUAL_NULL_FILL_SQL = with_star("SELECT CustomerKey, Education, Occupation, CustomerName FROM dim_customer")

CUSTOMER_LABEL_SQL = with_star("SELECT CustomerKey, CustomerLabel FROM dim_customer")

PRESENCE_FLAG_SQL = "SELECT batch_id, line_no, name IS NOT NULL AS has_name FROM sales_feed"

YEAR_FROM_DATE_TEXT_SQL = (f"SELECT batch_id, line_no, split_part({trim_sql('order_date')}, '/', -1)::INTEGER AS year "
                           "FROM sales_feed")

ISO_DATE_COLUMNS_SQL = with_star("SELECT SalesKey, strftime(OrderDate, '%Y-%m-%d') AS OrderDate FROM fact_sales")

NULL_PROFILE_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) AS nulls, "
    f"round_even(100.0 * count(*) FILTER (WHERE {c} IS NULL) / count(*), 1) AS percent FROM sales_feed"
    for c in SALES_FEED_COLUMNS)

DISTINCT_PROFILE_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count(DISTINCT {c}) AS distinct_values, '{_dtype(c)}' AS dtype FROM sales_feed"
    for c in SALES_FEED_COLUMNS)

FEED_PROFILE_REPORT_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, '{_dtype(c)}' AS dtype, count(*) FILTER (WHERE {c} IS NULL) AS nulls, "
    f"round_even(100.0 * count(*) FILTER (WHERE {c} IS NULL) / count(*), 1) AS null_percent, "
    f"count(DISTINCT {c}) AS distinct_values FROM sales_feed" for c in SALES_FEED_COLUMNS)

COLUMN_MATCH_RATE_SQL = """
SELECT count(*) FILTER (WHERE color = subcategory) AS same, count(*) AS total,
       round_even(100.0 * count(*) FILTER (WHERE color = subcategory) / count(*), 2) AS percent
FROM sales_feed"""

VALUE_DOMAIN_SQL = """
SELECT row_number() OVER (ORDER BY value NULLS LAST)::INTEGER AS position, value
FROM (SELECT DISTINCT color AS value FROM sales_feed)"""

ENTITY_NULL_COUNTS_SQL = """
SELECT customer_key, count(*) AS rows, count(name) AS rows_with_name, count(*) - count(name) AS rows_without_name
FROM sales_feed GROUP BY customer_key"""

NULL_PATTERN_SQL = f"""
SELECT count(*) AS customers, count(*) FILTER (WHERE rows_without_name = 0) AS always_named,
       count(*) FILTER (WHERE rows_with_name = 0) AS never_named,
       count(*) FILTER (WHERE rows_with_name > 0 AND rows_without_name > 0) AS mixed
FROM ({ENTITY_NULL_COUNTS_SQL})"""

SEGMENT_SUMMARY_SQL = f"""
WITH seg AS (
  SELECT name IS NOT NULL AS has_name, count(DISTINCT customer_key) AS customers, count(*) AS records,
         sum((quantity * {money_sql('net_price')})::DECIMAL(18,4)) AS revenue
  FROM sales_feed GROUP BY 1)
SELECT has_name, customers, records, revenue,
       round_even(100.0 * customers / sum(customers) OVER (), 1) AS customers_pct,
       round_even(100.0 * records / sum(records) OVER (), 1) AS records_pct,
       round_even(100.0 * revenue::DOUBLE / sum(revenue) OVER ()::DOUBLE, 1) AS revenue_pct
FROM seg"""

REVENUE_PER_CUSTOMER_SQL = f"""
SELECT has_name, round_even(revenue / customers, 0)::BIGINT AS revenue_per_customer
FROM ({SEGMENT_SUMMARY_SQL})"""

COLLAPSE_ENTITY_SQL = """
SELECT customer_key,
       arg_min(customer_code, (loaded_at, batch_id, line_no)) FILTER (WHERE customer_code IS NOT NULL) AS customer_code,
       arg_min(name, (loaded_at, batch_id, line_no)) FILTER (WHERE name IS NOT NULL) AS name,
       count(name) > 0 AS has_name
FROM sales_feed GROUP BY customer_key"""

SEGMENT_KEY_RANGE_SQL = f"""
SELECT has_name, count(*) AS customers, min(customer_key) AS min_key, max(customer_key) AS max_key
FROM ({COLLAPSE_ENTITY_SQL}) GROUP BY has_name"""

SEGMENT_SAMPLES_SQL = f"""
SELECT has_name, position, customer_key, customer_code FROM (
  SELECT has_name, row_number() OVER (PARTITION BY has_name ORDER BY customer_key)::INTEGER AS position,
         customer_key, customer_code FROM ({COLLAPSE_ENTITY_SQL}))
WHERE position <= 8"""

_COPIES = f"SELECT {_FIELDS}, count(*) AS copies FROM sales_feed GROUP BY ALL"

DUPLICATE_SUMMARY_SQL = f"""
SELECT sum(copies)::BIGINT AS total_rows, count(*) AS distinct_rows,
       (sum(copies) - count(*))::BIGINT AS duplicate_rows,
       round_even(100.0 * (sum(copies) - count(*)) / sum(copies), 1) AS duplicate_pct
FROM ({_COPIES})"""

MULTIPLICITY_HISTOGRAM_SQL = f"""
SELECT copies, count(*) AS rows FROM ({_COPIES}) GROUP BY copies ORDER BY copies LIMIT 10"""

TOP_REPEATED_ROWS_SQL = f"""
SELECT row_number() OVER (ORDER BY copies DESC, {", ".join(f"{c} ASC NULLS FIRST" for c in SALES_FIELDS)})::INTEGER AS rank,
       copies, {_FIELDS}
FROM ({_COPIES})
ORDER BY rank LIMIT 5"""

DEDUP_IMPACT_SQL = f"""
SELECT split_part({trim_sql('order_date')}, '/', -1)::INTEGER AS year,
       sum((quantity * {money_sql('net_price')})::DECIMAL(18,4) * copies) AS revenue_kept,
       sum((quantity * {money_sql('net_price')})::DECIMAL(18,4)) AS revenue_dedup
FROM ({_COPIES}) GROUP BY 1"""

DEDUP_VS_FORECAST_SQL = f"""
WITH fc AS (SELECT sum(forecast) AS forecast FROM forecast_feed WHERE year = 2023),
     rev AS (SELECT coalesce(sum(revenue_kept), 0) AS keep, coalesce(sum(revenue_dedup), 0) AS dedup
             FROM ({DEDUP_IMPACT_SQL}) WHERE year = 2023)
SELECT 'keep' AS scenario, keep AS revenue, forecast,
       CASE WHEN forecast <> 0 THEN round_even(keep::DOUBLE / forecast, 2) END AS ratio FROM rev, fc
UNION ALL
SELECT 'dedup', dedup, forecast, CASE WHEN forecast <> 0 THEN round_even(dedup::DOUBLE / forecast, 2) END FROM rev, fc"""

FORECAST_COVERAGE_SQL = """
SELECT count(*) AS rows, list_sort(list_distinct(list(year))) AS years,
       count(DISTINCT country_region) AS countries, count(DISTINCT brand) AS brands, sum(forecast) AS total
FROM forecast_feed"""

PREVIEW_ROWS_SQL = f"SELECT {_RAW} FROM sales_feed ORDER BY loaded_at, batch_id, line_no LIMIT 5"

DATE_COVERAGE_SQL = with_star("""
SELECT (SELECT min(OrderDate) FROM clean) AS first_sale, (SELECT max(OrderDate) FROM clean) AS last_sale,
       (SELECT count(DISTINCT OrderDate) FROM clean) AS days_with_sales,
       (SELECT count(*) FROM dim_date) AS calendar_days""")

AMBIGUOUS_NAMES_SQL = with_star("""
SELECT Name AS name, count(*) AS customers FROM first_customer WHERE Name IS NOT NULL
GROUP BY Name HAVING count(*) > 1""")

AMBIGUOUS_CITIES_SQL = with_star("""
SELECT City AS city, count(*) AS places FROM (SELECT DISTINCT City, State, CountryRegion FROM dim_geography)
GROUP BY City HAVING count(*) > 1""")


def renamed_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Products whose (trimmed) name changed over the feed, with first and latest name.

    The product dimension keeps the first name; this lists what it hides.
    """
    clean, _ = cleaning.clean_sales(_sales(spark, tables_dir))
    return profiling.renamed_products(clean)


def customer_moves(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers whose order lines name more than one place, with first and latest place.

    The customer's geography on each line is kept in the fact; this shows who moved.
    """
    clean, _ = cleaning.clean_sales(_sales(spark, tables_dir))
    return profiling.customer_moves(clean)


def attribute_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines and revenue that the star describes differently than delivered, per dimension attribute."""
    clean, _ = cleaning.clean_sales(_sales(spark, tables_dir))
    return profiling.attribute_conflicts(clean)


#: Each line's own attributes against those on the first line of its product or customer.
ATTRIBUTE_CONFLICTS_SQL = f"WITH clean AS ({CLEAN_FEED_SQL}) " + " UNION ALL ".join(
    f"SELECT '{table}' AS table_name, '{a}' AS attribute, count(DISTINCT {key}) FILTER (differs) AS conflicting_keys, "
    f"count(*) FILTER (differs) AS differing_lines, coalesce(sum(SalesAmount) FILTER (differs), 0) AS differing_sales "
    f"FROM (SELECT *, {a} IS DISTINCT FROM first_value({a}) OVER "
    f"(PARTITION BY {key} ORDER BY loaded_at, batch_id, line_no) AS differs FROM clean)"
    for table, key, attributes in profiling.KEPT_ATTRIBUTES for a in attributes)

RENAMED_PRODUCTS_SQL = f"""
SELECT ProductKey, arg_min(ProductName, (loaded_at, batch_id, line_no)) AS first_name,
       arg_max(ProductName, (loaded_at, batch_id, line_no)) AS latest_name, count(DISTINCT ProductName) AS names
FROM ({CLEAN_FEED_SQL}) GROUP BY ProductKey HAVING count(DISTINCT ProductName) > 1"""

CUSTOMER_MOVES_SQL = f"""
SELECT CustomerKey,
       arg_min(City, (loaded_at, batch_id, line_no)) AS first_city,
       arg_min(State, (loaded_at, batch_id, line_no)) AS first_state,
       arg_min(CountryRegion, (loaded_at, batch_id, line_no)) AS first_country,
       arg_max(City, (loaded_at, batch_id, line_no)) AS latest_city,
       arg_max(State, (loaded_at, batch_id, line_no)) AS latest_state,
       arg_max(CountryRegion, (loaded_at, batch_id, line_no)) AS latest_country,
       count(DISTINCT (City, State, CountryRegion)) AS places
FROM ({CLEAN_FEED_SQL}) GROUP BY CustomerKey HAVING count(DISTINCT (City, State, CountryRegion)) > 1"""

POPULATION_REPORT_SQL = f"""
WITH s AS ({SEGMENT_SUMMARY_SQL}), r AS ({REVENUE_PER_CUSTOMER_SQL}),
     k AS (SELECT has_name, customers AS entities, min_key, max_key FROM ({SEGMENT_KEY_RANGE_SQL})),
     c AS (SELECT has_name, list(customer_code ORDER BY position) AS sample_codes FROM ({SEGMENT_SAMPLES_SQL}) GROUP BY has_name),
     p AS ({NULL_PATTERN_SQL})
SELECT s.*, r.revenue_per_customer, k.entities, k.min_key, k.max_key, c.sample_codes,
       p.customers AS pattern_customers, p.always_named, p.never_named, p.mixed
FROM s JOIN r USING (has_name) JOIN k USING (has_name) JOIN c USING (has_name), p"""

DUPLICATE_VERDICT_SQL = f"""
WITH v AS ({DEDUP_VS_FORECAST_SQL}), d AS ({DUPLICATE_SUMMARY_SQL}), e AS ({FORECAST_CELL_ERROR_SQL})
SELECT v.scenario, CASE v.scenario WHEN 'keep' THEN d.total_rows ELSE d.distinct_rows END AS rows,
       v.revenue, v.ratio, e.mape_percent
FROM v JOIN e USING (scenario), d"""
