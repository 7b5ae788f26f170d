"""Names, types and order of the raw feeds and of the star tables."""

from __future__ import annotations

from pyspark.sql import types as T

#: The feed's delivery order: arrival time, then delivery file, then position in the file.
FEED_ORDER = ("loaded_at", "batch_id", "line_no")

#: The 18 fields a sales delivery carries, as stored (snake_case) in sales_feed.
SALES_FIELDS = (
    "product_key", "product_name", "brand", "category", "subcategory", "color",
    "customer_key", "customer_code", "name", "education", "occupation",
    "city", "state", "country_region", "continent", "order_date", "quantity", "net_price",
)

#: All 21 columns of sales_feed in stored order.
SALES_FEED_COLUMNS = ("batch_id", "line_no", "loaded_at") + SALES_FIELDS

SALES_FEED_SCHEMA = T.StructType(
    [T.StructField("batch_id", T.LongType()), T.StructField("line_no", T.LongType()),
     T.StructField("loaded_at", T.TimestampType())]
    + [T.StructField(c, T.LongType() if c in ("product_key", "customer_key", "quantity")
                     else T.DoubleType() if c == "net_price" else T.StringType())
       for c in SALES_FIELDS]
)

FORECAST_FEED_SCHEMA = T.StructType([
    T.StructField("batch_id", T.LongType()), T.StructField("year", T.IntegerType()),
    T.StructField("country_region", T.StringType()), T.StructField("brand", T.StringType()),
    T.StructField("forecast", T.DoubleType()),
])

FEED_BATCHES_SCHEMA = T.StructType([
    T.StructField("batch_id", T.LongType()), T.StructField("feed", T.StringType()),
    T.StructField("file_name", T.StringType()), T.StructField("loaded_at", T.TimestampType()),
    T.StructField("declared_rows", T.LongType()), T.StructField("declared_quantity", T.LongType()),
])

#: Raw sales column -> cleaned (star) column name.  ``color`` has no clean name: it is dropped.
CLEAN_NAMES = {
    "product_key": "ProductKey", "product_name": "ProductName", "brand": "Brand",
    "category": "Category", "subcategory": "Subcategory", "customer_key": "CustomerKey",
    "customer_code": "CustomerCode", "name": "Name", "education": "Education",
    "occupation": "Occupation", "city": "City", "state": "State",
    "country_region": "CountryRegion", "continent": "Continent", "order_date": "OrderDate",
    "quantity": "Quantity", "net_price": "NetPrice",
}

#: Money type of prices and amounts; sums widen to decimal(28,4).
MONEY = T.DecimalType(18, 4)

#: Columns of every star table, in order.
STAR_COLUMNS = {
    "dim_year": ["Year"],
    "dim_brand": ["Brand"],
    "dim_country": ["CountryRegion", "Continent"],
    "dim_date": ["DateKey", "Date", "Year", "Quarter", "QuarterName", "YearQuarter", "MonthNumber",
                 "MonthName", "MonthShort", "MonthYear", "MonthYearSort", "DayName", "DayOfWeek",
                 "IsWeekend"],
    "dim_geography": ["GeographyKey", "City", "State", "CountryRegion", "Continent"],
    "dim_product": ["ProductKey", "ProductName", "Brand", "Category", "Subcategory"],
    "dim_customer": ["CustomerKey", "CustomerCode", "CustomerName", "CustomerLabel", "CustomerType",
                     "Education", "Occupation"],
    "fact_sales": ["SalesKey", "OrderDate", "ProductKey", "CustomerKey", "GeographyKey", "Quantity",
                   "NetPrice", "SalesAmount"],
    "fact_forecast": ["ForecastKey", "Year", "CountryRegion", "Brand", "ForecastAmount"],
}

#: Parents before children: the order in which tables are published.
STAR_TABLES = tuple(STAR_COLUMNS)

#: Columns allowed to be null in the star.
OPTIONAL_COLUMNS = {("dim_customer", "CustomerName")}

#: Primary keys (first column of each table) and the unique keys the star promises.
UNIQUE_KEYS = [(t, [cols[0]]) for t, cols in STAR_COLUMNS.items()] + [
    ("dim_date", ["Date"]),
    ("dim_geography", ["City", "State", "CountryRegion"]),
    ("dim_customer", ["CustomerCode"]),
    ("fact_forecast", ["Year", "CountryRegion", "Brand"]),
]

#: The star's references: (child table, child column, parent table, parent column).
FOREIGN_KEYS = [
    ("dim_date", "Year", "dim_year", "Year"),
    ("dim_geography", "CountryRegion", "dim_country", "CountryRegion"),
    ("dim_product", "Brand", "dim_brand", "Brand"),
    ("fact_sales", "OrderDate", "dim_date", "Date"),
    ("fact_sales", "ProductKey", "dim_product", "ProductKey"),
    ("fact_sales", "CustomerKey", "dim_customer", "CustomerKey"),
    ("fact_sales", "GeographyKey", "dim_geography", "GeographyKey"),
    ("fact_forecast", "Year", "dim_year", "Year"),
    ("fact_forecast", "CountryRegion", "dim_country", "CountryRegion"),
    ("fact_forecast", "Brand", "dim_brand", "Brand"),
]

BUSINESS = "Business Account"
INDIVIDUAL = "Individual"
