"""Queries built from other queries, round trips and approximations."""

import pytest
from pyspark.sql import functions as F

from starwright.operators import reports
from starwright.plans import feed_jobs, report_jobs, star_jobs
from starwright.plans.star import DerivedStar
from starwright.schema import STAR_COLUMNS, STAR_TABLES
from starwright.sources import sinks
from tests.support import assert_same_rows, duck, tables_dir

FOLDER = "sf0.001"


def test_measure_evaluator_matches_sql(spark):
    path = tables_dir(FOLDER)
    assert_same_rows(report_jobs.measure_evaluator(spark, path), duck(path), report_jobs.MEASURE_EVALUATOR_SQL)


def test_population_report_matches_its_parts(spark):
    path = tables_dir(FOLDER)
    assert_same_rows(feed_jobs.population_report(spark, path), duck(path), feed_jobs.POPULATION_REPORT_SQL)


def test_duplicate_verdict_matches_its_parts(spark):
    path = tables_dir(FOLDER)
    got = feed_jobs.duplicate_verdict(spark, path)
    assert_same_rows(got, duck(path), feed_jobs.DUPLICATE_VERDICT_SQL)
    err = {r["scenario"]: r["mape_percent"] for r in report_jobs.forecast_cell_error(spark, path).collect()}
    assert {r["scenario"]: r["mape_percent"] for r in got.collect()} == pytest.approx(err)


def test_csv_export_reads_back_exactly(spark, tmp_path):
    star = DerivedStar.from_tables(spark, tables_dir(FOLDER))
    tables = star.tables()
    twice = {name: tables[name].unionByName(tables[name]) for name in STAR_TABLES}
    sinks.export_csv(twice, str(tmp_path / "csv"))
    paths = sinks.export_csv(tables, str(tmp_path / "csv"))  # replaces the first export
    assert sorted(p.name for p in (tmp_path / "csv").iterdir()) == sorted(STAR_TABLES)
    for name in STAR_TABLES:
        original = tables[name].select(*STAR_COLUMNS[name])
        back = spark.read.schema(original.schema).option("header", "true").csv(paths[name])
        if name == "dim_customer":
            back = back.withColumn("CustomerName", F.coalesce("CustomerName", F.lit("")))
        assert back.exceptAll(original).count() == 0 and original.exceptAll(back).count() == 0, name
        header = spark.read.text(paths[name]).first()["value"]
        assert header == ",".join(STAR_COLUMNS[name])


def test_approx_distinct_customers_within_five_percent(spark):
    star = DerivedStar.from_tables(spark, tables_dir("sf0.01"))
    est = reports.approx_distinct_customers(star)
    exact = (star.lines.join(star.dim_date.select(F.col("Date").alias("OrderDate"), "Year", "MonthNumber"), "OrderDate")
             .groupBy("Year", "MonthNumber").agg(F.count_distinct("CustomerKey").alias("exact")))
    both = est.join(exact, ["Year", "MonthNumber"], "full_outer").collect()
    assert both and all(r["exact"] and abs(r["customers_estimate"] - r["exact"]) <= 0.05 * r["exact"] for r in both)


def test_checks_pass_on_the_feeds(spark):
    path = tables_dir(FOLDER)
    assert all(r["passed"] for r in star_jobs.validation_report(spark, path).collect())
    assert all(r["passed"] for r in star_jobs.reconcile_totals(spark, path).collect())
    assert all(r["published"] for r in star_jobs.publish_star(spark, path).collect())


def brute_lines(star):
    """Every order line joined to all its dimensions, the plain way."""
    return (star.lines.join(star.dim_date.withColumnRenamed("Date", "OrderDate"), "OrderDate")
            .join(star.dim_geography, "GeographyKey").join(star.dim_product, "ProductKey")
            .join(star.dim_customer, "CustomerKey"))


def test_evaluator_by_customer_type_and_continent(spark):
    from starwright.operators.measures import evaluate

    star = DerivedStar.from_tables(spark, tables_dir("sf0.001"))
    by = ["CustomerType", "Continent"]
    got = evaluate(star, ["total_sales", "total_quantity", "total_order_lines", "distinct_customers",
                          "total_forecast"], by)
    want = brute_lines(star).groupBy(*by).agg(
        F.sum("SalesAmount").alias("total_sales"), F.sum("Quantity").cast("long").alias("total_quantity"),
        F.count(F.lit(1)).alias("total_order_lines"), F.count_distinct("CustomerKey").alias("distinct_customers"))
    a = got.drop("total_forecast")
    assert a.exceptAll(want).count() == 0 and want.exceptAll(a).count() == 0
    assert got.where(F.col("total_forecast").isNotNull()).count() == 0


def test_evaluator_continent_forecast_and_state_slicer(spark):
    from starwright.operators.measures import Slicers, evaluate

    star = DerivedStar.from_tables(spark, tables_dir("sf0.001"))
    got = {r["Continent"]: r["total_forecast"] for r in
           evaluate(star, ["total_forecast"], ["Continent"], Slicers(years=(2023,))).collect()}
    want = {r["Continent"]: r["f"] for r in star.fact_forecast.where("Year = 2023")
            .join(star.dim_country, "CountryRegion").groupBy("Continent")
            .agg(F.sum("ForecastAmount").alias("f")).collect()}
    assert {k: v for k, v in got.items() if v is not None} == want
    state = star.dim_geography.first()["State"]
    row = evaluate(star, ["total_sales", "total_forecast", "forecast_variance"], [],
                   Slicers(states=(state,))).first()
    expect = brute_lines(star).where(F.col("State") == state).agg(F.sum("SalesAmount")).first()[0]
    assert row["total_sales"] == expect and row["total_forecast"] is None and row["forecast_variance"] is None
