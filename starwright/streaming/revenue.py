"""Keep revenue, quantity and order lines per order month current while deliveries arrive.

Deliveries are Parquet files with the sales_feed schema, landing in one folder or in folders below it.
The stream takes them in order of arrival, cleans them with the same rules as the batch build (and
stops with an error on a date those rules reject), and adds to the result table what each delivery
brings per (year, month).  Deliveries that wait together share a micro-batch, so a long backlog
doesn't cost one batch each.  However late a line arrives, it counts in its own month.

Progress lives in the checkpoint folder.  Every row of the result table names its delivery and is
tagged with the epoch of its micro-batch; readers add up the deliveries (:func:`read_result`).  A
batch replayed after a stop appends the same rows for the same epoch, which readers take once, so
nothing is counted twice and nothing already written is deleted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from starwright.functions.dates import first_part, parse_month_first, try_parse_month_first
from starwright.functions.money import line_amount, money
from starwright.functions.text import strip_ws
from starwright.schema import SALES_FEED_SCHEMA


def checked_order_date(text) -> "F.Column":
    """The month-first date of trimmed text, raising for day-first, null or impossible dates."""
    date = strip_ws(text)
    bad = date.isNull() | (first_part(date) > 12) | try_parse_month_first(date).isNull()
    return F.when(bad, F.raise_error(F.concat(F.lit("order date rejected: "),
                                              F.coalesce(date, F.lit("NULL")))))\
        .otherwise(parse_month_first(date))


#: What tells the rows of the result table apart.
UPDATE_KEY = ["epoch", "loaded_at", "batch_id", "year", "month"]


def monthly_revenue(lines: DataFrame) -> DataFrame:
    """(loaded_at, batch_id, year, month, sales, quantity, lines): what each delivery's raw sales rows bring."""
    dated = lines.select("loaded_at", "batch_id", checked_order_date(F.col("order_date")).alias("d"),
                         F.col("quantity").cast("int").alias("q"),
                         line_amount(F.col("quantity").cast("int"), money(F.col("net_price"))).alias("amount"))
    return dated.groupBy("loaded_at", "batch_id", F.year("d").alias("year"), F.month("d").alias("month")).agg(
        F.sum("amount").cast("decimal(28,4)").alias("sales"),
        F.sum("q").cast("long").alias("quantity"),
        F.count(F.lit(1)).alias("lines"))


def start_monthly_revenue(spark: SparkSession, deliveries: str, checkpoint: str, result: str,
                          files_per_batch: int = 1000, available_now: bool = True) -> StreamingQuery:
    """Start the stream over the delivery folder; ``result`` receives an update for each delivery."""
    source = (spark.readStream.schema(SALES_FEED_SCHEMA)
              .option("maxFilesPerTrigger", files_per_batch)
              .option("recursiveFileLookup", "true").parquet(deliveries))

    def publish(batch: DataFrame, epoch: int) -> None:
        monthly_revenue(batch).withColumn("epoch", F.lit(epoch).cast("long")).write.mode("append").parquet(result)

    writer = source.writeStream.option("checkpointLocation", checkpoint).foreachBatch(publish)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def read_result(spark: SparkSession, result: str) -> DataFrame:
    """The current monthly aggregate: all deliveries' updates added up, one row per year and month."""
    updates = spark.read.parquet(result).dropDuplicates(UPDATE_KEY)
    return updates.groupBy("year", "month").agg(
        F.sum("sales").cast("decimal(28,4)").alias("sales"), F.sum("quantity").alias("quantity"), F.sum("lines").alias("lines"))


def run_monthly_revenue(spark: SparkSession, deliveries: str, checkpoint: str, result: str) -> DataFrame:
    """Process every delivery now in the folder (resuming from the checkpoint) and return the result."""
    query = start_monthly_revenue(spark, deliveries, checkpoint, result)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return read_result(spark, result)
