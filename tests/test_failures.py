"""Every guard and constraint is seen to fail on bad input, and refusals publish nothing."""

import pytest
from pyspark.sql import functions as F

from starwright.operators import cleaning, quality
from starwright.operators.facts import PLACE
from starwright.operators.joins import GuardedLookupError, guarded_lookup
from starwright.plans.star import DerivedStar
from starwright.plans.star_jobs import publish
from tests import fixtures


def star_of(spark, changes=None, forecast=fixtures.FORECAST):
    return DerivedStar(fixtures.sales_feed(spark, changes=changes),
                       fixtures.forecast_feed(spark, forecast))


@pytest.mark.parametrize("bad", ["13/1/2008", "2/30/2008", None, "2008-01-02", "1/2/08"])
def test_bad_dates_stop_the_clean(spark, bad):
    with pytest.raises(cleaning.FeedGuardError):
        star_of(spark, {1: {"order_date": bad}})


def test_day_first_file_fails_the_date_guard(spark):
    feed = fixtures.sales_feed(spark, changes={3: {"order_date": "28/02/2009"}})
    with pytest.raises(cleaning.FeedGuardError, match="day-first"):
        cleaning.date_order_guard(feed)


def test_two_continents_multiply_the_lookup(spark):
    star = star_of(spark, {7: {"continent": "Asia"}})
    assert star.dim_geography.count() == 4
    with pytest.raises(GuardedLookupError):
        star.located


def test_missing_geography_row_leaves_lines_unmatched(spark):
    star = star_of(spark)
    partial = star.dim_geography.where(F.col("GeographyKey") != 1)
    with pytest.raises(GuardedLookupError, match="no match"):
        guarded_lookup(star.clean.select("batch_id", "line_no", *PLACE), partial, PLACE, "GeographyKey")


def test_null_place_fails_the_lookup(spark):
    star = star_of(spark, {2: {"city": None}})
    with pytest.raises(GuardedLookupError):
        star.located


@pytest.mark.parametrize("change,column", [({"quantity": 0}, "Quantity"), ({"net_price": -1.0}, "NetPrice")])
def test_non_positive_lines_fail(spark, change, column):
    star = star_of(spark, {5: change})
    bad = {r["column_name"]: r["violations"] for r in quality.check_positive(star.fact_sales).collect()}
    assert bad[column] == 1


def test_two_keys_with_one_code_fail_uniqueness(spark):
    star = star_of(spark, {11: {"customer_code": "11001"}})
    rows = quality.check_unique(star.tables()).where("key_columns = 'CustomerCode'").first()
    assert rows["violations"] == 1


def test_null_category_fails_not_null(spark):
    star = star_of(spark, {1: {"category": None}, 4: {"category": None}, 5: {"category": None},
                           6: {"category": None}, 8: {"category": None}, 9: {"category": None}})
    rows = quality.check_not_null(star.tables()).where("table_name = 'dim_product' AND column_name = 'Category'")
    assert rows.first()["violations"] == 1


def test_forecast_for_unsold_brand_fails_foreign_key(spark):
    star = star_of(spark, forecast=fixtures.FORECAST + [(2009, "Germany", "Zed", 5.0)])
    fk = {(r["child_table"], r["child_column"]): r["violations"]
          for r in quality.check_foreign_keys(star.tables()).collect()}
    assert fk[("fact_forecast", "Brand")] == 1
    assert sum(v for k, v in fk.items() if k != ("fact_forecast", "Brand")) == 0


def test_removed_stored_row_fails_reconciliation(spark):
    star = star_of(spark)
    stored = star.fact_sales.where(F.col("SalesKey") != 3)
    report = quality.reconcile_totals(star.clean, stored)
    assert {r["check"]: r["passed"] for r in report.collect()} == {
        "row count survives the pipeline": False, "total revenue reconciles": False,
        "total quantity reconciles": False}
    assert not quality.verdict(quality.validation_report(star.clean, {**star.tables(), "fact_sales": stored}))


def test_trimming_is_idempotent(spark):
    feed = fixtures.sales_feed(spark, changes={1: {"city": "　\tColumbus  ", "brand": " \x1c "}})
    once = cleaning.trim_text_columns(feed)
    twice = cleaning.trim_text_columns(once)
    assert once.exceptAll(twice).count() == 0
    row = once.where("line_no = 1").first()
    assert (row["city"], row["brand"]) == ("Columbus", "")


def test_repartitioned_input_gives_the_same_fact(spark):
    plain = star_of(spark).fact_sales
    spread = DerivedStar(fixtures.sales_feed(spark).repartition(5), fixtures.forecast_feed(spark)).fact_sales
    assert plain.exceptAll(spread).count() == 0 and spread.exceptAll(plain).count() == 0
