"""Read the raw feeds: stored Parquet tables, or delivered JSON-array files."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starwright.schema import FEED_BATCHES_SCHEMA, FORECAST_FEED_SCHEMA, SALES_FEED_SCHEMA

_SCHEMAS = {"sales_feed": SALES_FEED_SCHEMA, "forecast_feed": FORECAST_FEED_SCHEMA,
            "feed_batches": FEED_BATCHES_SCHEMA}


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read ``<tables_dir>/<name>.parquet``; the three feeds are read under their fixed schema."""
    reader = spark.read
    if name in _SCHEMAS:
        reader = reader.schema(_SCHEMAS[name])
    return reader.parquet(os.path.join(tables_dir, f"{name}.parquet"))


def read_feeds(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    """The sales feed, forecast feed and delivery log under their fixed schemas."""
    return {name: read_table(spark, tables_dir, name) for name in _SCHEMAS}


#: Keys of a delivered sales object and the stored column each one fills.
SALES_JSON_KEYS = {
    "ProductKey": "product_key", "Product Name": "product_name", "Brand": "brand",
    "Category": "category", "Subcategory": "subcategory", "Color": "color",
    "CustomerKey": "customer_key", "Customer Code": "customer_code", "Name": "name",
    "Education": "education", "Occupation": "occupation", "City": "city", "State": "state",
    "CountryRegion": "country_region", "Continent": "continent", "OrderDate": "order_date",
    "Quantity": "quantity", "Net Price": "net_price",
}

#: Keys of a delivered forecast object and the stored column each one fills.
FORECAST_JSON_KEYS = {"Year": "year", "CountryRegion": "country_region", "Brand": "brand",
                      "Forecast": "forecast"}


def _json_type(column: str) -> T.DataType:
    if column in ("product_key", "customer_key", "quantity"):
        return T.LongType()
    if column == "net_price":
        return T.DecimalType(18, 4)
    return T.StringType()


SALES_JSON_SCHEMA = T.ArrayType(T.StructType(
    [T.StructField(key, _json_type(col)) for key, col in SALES_JSON_KEYS.items()]))

FORECAST_JSON_SCHEMA = T.ArrayType(T.StructType([
    T.StructField("Year", T.IntegerType()), T.StructField("CountryRegion", T.StringType()),
    T.StructField("Brand", T.StringType()), T.StructField("Forecast", T.DecimalType(18, 4)),
]))


class MalformedDeliveryError(ValueError):
    """A delivered file is not a JSON array of objects."""


def read_json_arrays(spark: SparkSession, path: str, element_schema: T.ArrayType,
                     batch_id_pattern: str = r"(\d+)[^/]*$") -> DataFrame:
    """Read delivery files that each hold one top-level JSON array of flat objects.

    Every file is read whole as text by one task and parsed JVM-side with a declared schema (no
    inference), in fail-fast mode, so a malformed file or a value that does not fit its type fails
    the whole read.  So does anything but blank space after the array: each body is parsed as the
    first of two arrays, the second one empty, which a second value or trailing text would break.
    ``posexplode`` yields each element with its 1-based position (``line_no``).
    The delivery id (``batch_id``) comes from a ``batch_id=<n>`` folder when the files are laid
    out that way, else from the digits of the file name.  Many files per read are accepted and
    parsed in parallel, one task per file; a single array cannot be split, so very large
    deliveries are better sent as several files.
    """
    text = spark.read.text(path, wholetext=True)
    if "batch_id" in text.columns:
        batch_id = F.col("batch_id").cast("long")
    else:
        batch_id = F.regexp_extract(F.col("_metadata.file_path"), batch_id_pattern, 1).cast("long")
    body = F.regexp_replace("value", r"^\uFEFF", "")
    pair = F.from_json(F.concat(F.lit("["), body, F.lit(",[]]")), T.ArrayType(element_schema), {"mode": "FAILFAST"})
    opens = F.regexp_extract(body, r"^\s*(\S)", 1) == "["
    parsed = text.select(batch_id.alias("batch_id"), F.when(opens, pair).alias("pair"))
    whole = F.col("pair").isNotNull() & (F.size("pair") == 2) & (F.size(F.col("pair")[1]) == 0)
    checked = parsed.select("batch_id", F.when(whole, F.col("pair")[0]).otherwise(
        F.raise_error(F.lit("delivered file is not a JSON array alone"))).alias("items"))
    # Spark guards a plain posexplode with a filter on the array's size, which would parse every file again.
    exploded = checked.select("batch_id", F.posexplode_outer("items").alias("pos", "item")).where("pos is not null")
    return exploded.select("batch_id", (F.col("pos") + 1).cast("long").alias("line_no"), "item.*")


def read_sales_json(spark: SparkSession, path: str) -> DataFrame:
    """Delivered sales files as typed rows with the stored sales_feed names (net_price decimal)."""
    rows = read_json_arrays(spark, path, SALES_JSON_SCHEMA)
    return rows.select("batch_id", "line_no",
                       *[F.col(f"`{key}`").alias(col) for key, col in SALES_JSON_KEYS.items()])


def read_forecast_json(spark: SparkSession, path: str) -> DataFrame:
    """Delivered forecast files as typed rows: batch_id, line_no, year, country_region, brand, forecast."""
    rows = read_json_arrays(spark, path, FORECAST_JSON_SCHEMA)
    return rows.select("batch_id", "line_no",
                       *[F.col(key).alias(col) for key, col in FORECAST_JSON_KEYS.items()])
