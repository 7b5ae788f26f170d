"""Plan checks: no Python UDFs, filters and column pruning reach the scan, year folders are pruned."""

import pytest

from starwright.operators import reports
from starwright.operators.measures import MEASURES, Slicers, evaluate
from starwright.plans.feed_jobs import null_pattern
from starwright.plans.star import DerivedStar, StoredStar
from starwright.sources import sinks
from tests import fixtures
from tests.support import tables_dir

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas")


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def stored(spark, tmp_path_factory):
    star = DerivedStar(fixtures.sales_feed(spark), fixtures.forecast_feed(spark))
    root = str(tmp_path_factory.mktemp("star"))
    version = sinks.new_version_id()
    sinks.write_tables(star.tables(), sinks.version_path(root, version))
    return StoredStar(spark, sinks.version_path(root, version))


def test_star_jobs_run_without_python(spark, stored):
    frames = [stored.fact_sales, evaluate(stored, list(MEASURES), ["Year", "CountryRegion"]),
              reports.top_products(stored, Slicers(years=(2009,)), 3), reports.purchase_seasonality(stored),
              reports.customer_quarter_matrix(stored, Slicers(years=(2009,)), 2)]
    for df in frames:
        text = plan_text(df)
        assert not any(node in text for node in PYTHON_NODES), text


def test_year_slicer_prunes_fact_folders(spark, stored):
    df = evaluate(stored, ["total_sales", "sales_prior_year"], [], Slicers(years=(2009,)))
    text = df._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in text and "OrderYear" in text
    row = df.first()
    assert (row["total_sales"], row["sales_prior_year"]) == (1110, 400)


def test_profile_scan_reads_only_needed_columns(spark):
    df = null_pattern(spark, tables_dir("sf0.001"))
    text = df._jdf.queryExecution().executedPlan().toString()
    scan = [line for line in text.splitlines() if "ReadSchema" in line]
    assert scan and all("product_name" not in line for line in scan)
    assert all("customer_key" in line and "name" in line for line in scan)


def test_a_report_reads_only_its_columns_and_writes_no_copy_of_the_feed(spark, tmp_path):
    fixtures.sales_feed(spark).write.parquet(str(tmp_path / "sales_feed.parquet"))
    fixtures.forecast_feed(spark).write.parquet(str(tmp_path / "forecast_feed.parquet"))
    star = DerivedStar.from_tables(spark, str(tmp_path))
    assert not star._copies
    plan = plan_text(star.unplaced_lines.groupBy("OrderDate").sum("SalesAmount"))
    schema = plan[plan.index("ReadSchema"):].split("\n")[0]
    assert all(c in schema for c in ("order_date", "quantity", "net_price"))
    assert "product_name" not in schema and "city" not in schema
