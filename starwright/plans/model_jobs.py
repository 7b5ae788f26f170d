"""Jobs that train and apply the learned models.  Each takes ``(spark, tables_dir)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starwright.operators import models
from starwright.plans.star import DerivedStar
from starwright.session import materialize


def customer_type_classifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(CustomerKey, predicted_type, business_probability) for every customer, from behaviour alone.

    Trained on the customers labelled by the code rule (the customer dimension's type), then used
    to score every customer of the dimension.
    """
    star = DerivedStar.from_tables(spark, tables_dir, written=True)
    features = materialize(models.customer_behaviour(star.clean))  # training and scoring read them many times
    labels = star.dim_customer.select("CustomerKey", "CustomerType")
    star.discard()
    model = models.train_customer_type_classifier(features, labels)
    return models.score_customer_types(model, features)


def sales_forecast_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted next-year revenue per country and brand, plus a backtest against the delivered forecast.

    Columns: kind ('forecast' or 'backtest'), Year, CountryRegion, Brand, predicted_revenue, actual
    (backtest only) and delivered_forecast (when the delivered forecast covers the cell).
    """
    star = DerivedStar.from_tables(spark, tables_dir, written=True)
    found = models.forecast_revenue(star, star.fact_forecast)
    star.discard()
    return found


def account_restock_forecast(spark: SparkSession, tables_dir: str, year: int = 2023) -> DataFrame:
    """Predicted sales of every business account in each quarter of ``year``, from earlier orders alone.

    ``models.restock_error`` measures such a forecast once the year's orders are known.
    """
    star = DerivedStar.from_tables(spark, tables_dir)
    return models.restock_forecast(star.unplaced_lines, star.dim_customer, year)
