"""Learned models over the order lines, trained and scored with Spark MLlib.

* The customer-type classifier tells business accounts from individuals by buying behaviour alone
  (never the code, name, education, occupation or key), and is checked against the code rule.
* The revenue model predicts next year's revenue per country and brand from earlier years, as an
  internal alternative to the delivered forecast, with a backtest on the last observed year.
* The restock forecast learns each business account's seasonal profile, to plan a year's sales and stock.

Features are per-customer or per-cell aggregates built with grouped Spark aggregations, so the
model sees one row per customer or cell, never single order lines.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starwright.operators.joins import join_small
from starwright.operators.measures import Slicers, scoped_lines
from starwright.schema import BUSINESS, INDIVIDUAL
from starwright.session import materialize

CUSTOMER_FEATURES = ["lines", "log_lines", "quantity_per_line", "amount_per_line", "log_amount",
                     "products", "order_days", "lines_per_day", "repeat_share", "top2_quarter_share",
                     "active_quarters", "places"]


def customer_behaviour(clean: DataFrame) -> DataFrame:
    """One row per customer with behavioural features from its order lines only."""
    per_day = clean.groupBy("CustomerKey", "OrderDate").agg(F.count(F.lit(1)).alias("__n"))
    repeats = (clean.groupBy("CustomerKey", "ProductKey", "City", "State", "CountryRegion", "OrderDate", "Quantity", "NetPrice").agg(F.count(F.lit(1)).alias("__copies"))
               .groupBy("CustomerKey").agg(F.sum(F.col("__copies") - 1).alias("__repeats")))
    quarters = (clean.groupBy("CustomerKey", F.year("OrderDate").alias("y"), F.quarter("OrderDate").alias("q"))
                .agg(F.sum("SalesAmount").alias("__s")))
    ranked = quarters.withColumn("__r", F.row_number().over(
        Window.partitionBy("CustomerKey", "y").orderBy(F.desc("__s"))))
    seasonal = ranked.groupBy("CustomerKey").agg(
        (F.sum(F.when(F.col("__r") <= 2, F.col("__s"))) / F.sum("__s")).cast("double").alias("top2_quarter_share"),
        F.count(F.lit(1)).alias("active_quarters"))
    base = clean.groupBy("CustomerKey").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("Quantity").alias("__q"),
        F.sum("SalesAmount").cast("double").alias("__amount"),
        F.count_distinct("ProductKey").alias("products"),
        F.count_distinct("City", "State", "CountryRegion").alias("places"))
    days = per_day.groupBy("CustomerKey").agg(F.count(F.lit(1)).alias("order_days"),
                                              F.max("__n").alias("__max_day"))
    feats = (base.join(days, "CustomerKey").join(repeats, "CustomerKey", "left")
             .join(seasonal, "CustomerKey", "left"))
    return feats.select(
        "CustomerKey", F.col("lines").cast("double").alias("lines"),
        F.log1p("lines").alias("log_lines"),
        (F.col("__q") / F.col("lines")).cast("double").alias("quantity_per_line"),
        (F.col("__amount") / F.col("lines")).alias("amount_per_line"),
        F.log1p(F.greatest(F.col("__amount"), F.lit(0.0))).alias("log_amount"),
        F.col("products").cast("double").alias("products"),
        F.col("order_days").cast("double").alias("order_days"),
        (F.col("lines") / F.col("order_days")).cast("double").alias("lines_per_day"),
        (F.coalesce(F.col("__repeats"), F.lit(0)) / F.col("lines")).cast("double").alias("repeat_share"),
        F.coalesce(F.col("top2_quarter_share"), F.lit(1.0)).alias("top2_quarter_share"),
        F.col("active_quarters").cast("double").alias("active_quarters"),
        F.col("places").cast("double").alias("places"))


def train_customer_type_classifier(features: DataFrame, labels: DataFrame, seed: int = 7):
    """Fit a gradient-boosted tree classifier on customers whose type is known."""
    labelled = (features.join(labels.where(F.col("CustomerType").isNotNull()), "CustomerKey")
                .withColumn("label", (F.col("CustomerType") == BUSINESS).cast("double")))
    assembler = VectorAssembler(inputCols=CUSTOMER_FEATURES, outputCol="features")
    gbt = GBTClassifier(featuresCol="features", labelCol="label", maxIter=40, maxDepth=4, seed=seed)
    return Pipeline(stages=[assembler, gbt]).fit(labelled)


def score_customer_types(model, features: DataFrame) -> DataFrame:
    """(CustomerKey, predicted_type, business_probability) for every customer."""
    scored = model.transform(features)
    prob = vector_to_array(F.col("probability"))[1]
    return scored.select("CustomerKey",
                         F.when(F.col("prediction") == 1.0, F.lit(BUSINESS)).otherwise(F.lit(INDIVIDUAL))
                         .alias("predicted_type"),
                         prob.alias("business_probability"))


def classifier_quality(predictions: DataFrame, labels: DataFrame) -> DataFrame:
    """(customers, accuracy, business_recall) of predictions against the code rule."""
    both = predictions.join(labels, "CustomerKey")
    return both.agg(
        F.count(F.lit(1)).alias("customers"),
        F.avg((F.col("predicted_type") == F.col("CustomerType")).cast("double")).alias("accuracy"),
        (F.count_if((F.col("CustomerType") == BUSINESS) & (F.col("predicted_type") == BUSINESS))
         / F.count_if(F.col("CustomerType") == BUSINESS)).alias("business_recall"))


# --- revenue model --------------------------------------------------------------------------------

CELL_FEATURES = ["log_rev", "log_rev_prev", "cell_share"]


def cell_history(star) -> DataFrame:
    """Revenue and lines per (Year, CountryRegion, Brand) cell of the star."""
    lines = scoped_lines(star, ["Year", "CountryRegion", "Brand"], Slicers())
    return lines.groupBy("Year", "CountryRegion", "Brand").agg(
        F.sum("SalesAmount").cast("double").alias("rev"), F.count(F.lit(1)).alias("n"))


def cell_features(history: DataFrame) -> DataFrame:
    """Features of each cell-year: its revenue, the year before, growth, share of the year, size."""
    prev = history.select("CountryRegion", "Brand", (F.col("Year") + 1).alias("Year"),
                          F.col("rev").alias("rev_prev"))
    year_total = history.groupBy("Year").agg(F.sum("rev").alias("__total"))
    nxt = history.select("CountryRegion", "Brand", (F.col("Year") - 1).alias("Year"),
                         F.col("rev").alias("target"))
    feats = (history.join(prev, ["Year", "CountryRegion", "Brand"], "left")
             .join(year_total, "Year").join(nxt, ["Year", "CountryRegion", "Brand"], "left"))
    return feats.select(
        "Year", "CountryRegion", "Brand", "rev", "target",
        F.log1p(F.greatest(F.col("rev"), F.lit(0.0))).alias("log_rev"),
        F.log1p(F.greatest(F.coalesce(F.col("rev_prev"), F.col("rev")), F.lit(0.0))).alias("log_rev_prev"),
        (F.col("rev") / F.col("__total")).alias("cell_share"),
        F.log1p(F.greatest(F.col("target"), F.lit(0.0))).alias("log_target"))


def forecast_revenue(star, forecast_cells: DataFrame | None = None) -> DataFrame:
    """Predicted next-year revenue per country and brand, with a backtest on the last observed year.

    Rows have kind 'forecast' (the year after the last one with sales, predicted from it) or
    'backtest' (the last observed year, predicted by a model trained only on earlier years, beside
    the actual revenue and the delivered forecast when there is one).
    """
    feats = cell_features(materialize(cell_history(star)))  # training reads the cells many times, the order lines once
    last = feats.agg(F.max("Year")).first()[0]
    assembler = VectorAssembler(inputCols=CELL_FEATURES, outputCol="features")

    def fit(train: DataFrame):
        # Log revenue is close to linear in last year's log revenue; a ridge penalty keeps the
        # fit stable when only one or two years of history exist.
        reg = LinearRegression(featuresCol="features", labelCol="log_target", regParam=0.01,
                               elasticNetParam=0.0)
        return Pipeline(stages=[assembler, reg]).fit(train)

    full = fit(feats.where(F.col("target").isNotNull()))
    ahead = full.transform(feats.where(F.col("Year") == last)).select(
        F.lit("forecast").alias("kind"), (F.col("Year") + 1).alias("Year"), "CountryRegion", "Brand",
        F.greatest(F.expm1(F.col("prediction")), F.lit(0.0)).alias("predicted_revenue"),
        F.lit(None).cast("double").alias("actual"))
    parts = [ahead]
    earlier = feats.where(F.col("target").isNotNull() & (F.col("Year") < last - 1))
    if earlier.limit(1).count():
        back = fit(earlier).transform(feats.where(F.col("Year") == last - 1)).select(
            F.lit("backtest").alias("kind"), (F.col("Year") + 1).alias("Year"), "CountryRegion", "Brand",
            F.greatest(F.expm1(F.col("prediction")), F.lit(0.0)).alias("predicted_revenue"),
            F.col("target").alias("actual"))
        parts.append(back)
    out = parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])
    if forecast_cells is not None:
        delivered = forecast_cells.select("Year", "CountryRegion", "Brand",
                                          F.col("ForecastAmount").cast("double").alias("delivered_forecast"))
        out = join_small(out, delivered, ["Year", "CountryRegion", "Brand"], "left")
    else:
        out = out.withColumn("delivered_forecast", F.lit(None).cast("double"))
    return out.select("kind", "Year", "CountryRegion", "Brand", "predicted_revenue", "actual",
                      "delivered_forecast")


# --- restock forecast -----------------------------------------------------------------------------

def restock_forecast(lines: DataFrame, dim_customer: DataFrame, year: int) -> DataFrame:
    """(CustomerKey, Quarter, predicted_sales): what each business account will buy in each quarter of ``year``.

    Accounts restock in the same quarters every year, by amounts that vary around their own level, so
    the prediction is the mean of the same quarter over all years since the account's first order.
    Only lines dated before ``year`` are read; a quarter without orders counts as 0.
    """
    past = lines.where(F.col("OrderDate") < F.make_date(F.lit(year), F.lit(1), F.lit(1)))
    totals = [F.sum(F.when(F.quarter("OrderDate") == q, F.col("SalesAmount"))).alias(f"q{q}") for q in range(1, 5)]
    profile = past.groupBy("CustomerKey").agg(F.min(F.year("OrderDate")).alias("first_year"), *totals)
    business = dim_customer.where(F.col("CustomerType") == BUSINESS).select("CustomerKey")
    mean = [F.struct(F.lit(q).alias("Quarter"), F.greatest(
        F.coalesce(F.col(f"q{q}").cast("double"), F.lit(0.0)) / (F.lit(year) - F.col("first_year")), F.lit(0.0))
        .alias("predicted_sales")) for q in range(1, 5)]
    return join_small(profile, business, ["CustomerKey"], "left_semi").select("CustomerKey", F.inline(F.array(*mean)))


def restock_error(predicted: DataFrame, lines: DataFrame, year: int) -> DataFrame:
    """(model_error, repeat_error): summed absolute errors of a restock forecast, and of repeating last year."""
    def quarter_sales(of: int, name: str) -> DataFrame:
        return (lines.where(F.year("OrderDate") == of).groupBy("CustomerKey", F.quarter("OrderDate").alias("Quarter"))
                .agg(F.sum("SalesAmount").cast("double").alias(name)))

    both = (predicted.join(quarter_sales(year, "actual"), ["CustomerKey", "Quarter"], "left")
            .join(quarter_sales(year - 1, "last"), ["CustomerKey", "Quarter"], "left").na.fill(0.0, ["actual", "last"]))
    return both.agg(F.sum(F.abs(F.col("predicted_sales") - F.col("actual"))).alias("model_error"),
                    F.sum(F.abs(F.col("last") - F.col("actual"))).alias("repeat_error"))
