"""The small hand-made feed: every expected value of the edge cases."""

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from starwright.operators import profiling, quality, reports
from starwright.operators.measures import Slicers, evaluate
from starwright.plans.star import DerivedStar
from tests import fixtures


@pytest.fixture(scope="module")
def star(spark):
    return DerivedStar(fixtures.sales_feed(spark), fixtures.forecast_feed(spark))


def test_totals_survive_and_revenue_by_year(star):
    lines = star.fact_sales
    row = lines.agg(F.count(F.lit(1)).alias("n"), F.sum("Quantity").alias("q"),
                    F.sum("SalesAmount").alias("s")).first()
    assert (row["n"], row["q"], row["s"]) == (11, 21, Decimal("1510.0000"))
    by_year = {r["Year"]: r["sales"] for r in quality.revenue_by_year(lines, star.dim_date).collect()}
    assert by_year == {2008: Decimal("400.0000"), 2009: Decimal("1110.0000"), None: Decimal("1510.0000")}


def test_geography_keys_follow_country_state_city(star):
    rows = star.dim_geography.orderBy("GeographyKey").collect()
    assert [(r["GeographyKey"], r["City"], r["State"]) for r in rows] == [
        (1, "Saarbrücken", "Saar"), (2, "Columbus", "Georgia"), (3, "Columbus", "Ohio")]


def test_calendar_and_coverage(star):
    cov = profiling.date_coverage(star.clean, star.dim_date).first()
    assert (cov["calendar_days"], cov["days_with_sales"]) == (731, 8)
    leap = star.dim_date.where(F.col("Date") == "2008-02-29").first()
    assert (leap["DateKey"], leap["QuarterName"], leap["YearQuarter"], leap["MonthYear"],
            leap["DayName"], leap["DayOfWeek"], leap["IsWeekend"]) == (
        20080229, "Q1", "2008-Q1", "Feb 2008", "Friday", 5, False)


def test_forecast_cells_trimmed_and_summed(star):
    rows = {(r["CountryRegion"], r["Brand"]): r["ForecastAmount"] for r in star.fact_forecast.collect()}
    assert len(rows) == 4 and sum(rows.values()) == 1000
    assert rows[("United States", "Acme")] == 800


def test_labels_fallbacks_and_first_rows(star):
    cust = {r["CustomerKey"]: r for r in star.dim_customer.collect()}
    assert [cust[k]["CustomerLabel"] for k in (1, 2, 3, 4, 5, 900, 901)] == [
        "Ann Lee (11001)", "Ann Lee (11002)", "Unknown 11003", "Unknown 11004", "Di Roy",
        "Business CS7", "Business cs8"]
    assert [cust[k]["Education"] for k in (2, 3, 900, 901)] == ["Unknown", "Unknown",
                                                                "Not Applicable", "Not Applicable"]
    assert cust[4]["CustomerName"] == ""
    collapsed = {r["customer_key"]: r["name"] for r in
                 profiling.collapse_entity(fixtures.sales_feed(star.clean.sparkSession)).collect()}
    assert collapsed[4] == "Bo Chen"


def test_null_pattern_and_duplicates(spark):
    feed = fixtures.sales_feed(spark)
    pattern = profiling.null_pattern(profiling.entity_null_counts(feed)).first()
    assert (pattern["always_named"], pattern["never_named"], pattern["mixed"]) == (3, 3, 1)
    dup = profiling.duplicate_summary(feed).first()
    assert (dup["distinct_rows"], dup["duplicate_rows"]) == (9, 2)
    hist = {r["copies"]: r["rows"] for r in profiling.multiplicity_histogram(feed).collect()}
    assert hist == {1: 8, 3: 1}


def test_dedup_scenarios_against_forecast(spark):
    feed, fc = fixtures.sales_feed(spark), fixtures.forecast_feed(spark)
    impact = {r["year"]: (r["revenue_kept"], r["revenue_dedup"])
              for r in profiling.dedup_impact(feed).collect()}
    assert impact[2009] == (Decimal("1110.0000"), Decimal("570.0000"))
    ratios = {r["scenario"]: r["ratio"] for r in profiling.dedup_vs_forecast(
        profiling.dedup_impact(feed), fc, 2009).collect()}
    assert ratios == {"keep": 1.11, "dedup": 0.57}


def test_forecast_cell_error(star):
    cells = star.fact_forecast.where("Year = 2009 AND ForecastAmount > 0")
    actual = evaluate(star, ["total_sales"], ["Year", "CountryRegion", "Brand"], Slicers(years=(2009,)))
    err = (cells.join(actual, ["Year", "CountryRegion", "Brand"], "left")
           .agg(F.avg(F.abs(F.coalesce("total_sales", F.lit(0)) - F.col("ForecastAmount"))
                      / F.col("ForecastAmount")).alias("e")).first()["e"])
    assert float(err) * 100 == pytest.approx(58.4375)


def test_prior_year_measures(star):
    y = evaluate(star, ["total_sales", "sales_prior_year", "sales_yoy", "sales_yoy_pct"], [],
                 Slicers(years=(2009,))).first()
    assert (y["sales_prior_year"], y["sales_yoy"]) == (Decimal("400.0000"), Decimal("710.0000"))
    assert y["sales_yoy_pct"] == pytest.approx(1.775)
    feb = evaluate(star, ["sales_prior_year"], ["Year", "MonthNumber"], Slicers(years=(2009,)),
                   frame="dimension").where("MonthNumber = 2").first()
    assert feb["sales_prior_year"] == Decimal("100.2500")


def test_forecast_measures_and_blanks(star):
    measures = ["total_forecast", "forecast_variance", "forecast_variance_pct"]
    y = evaluate(star, measures, [], Slicers(years=(2009,))).first()
    assert (y["total_forecast"], y["forecast_variance"]) == (Decimal("1000.0000"), Decimal("110.0000"))
    assert y["forecast_variance_pct"] == pytest.approx(0.11)
    assert evaluate(star, measures, []).first()["forecast_variance_pct"] is None
    state = evaluate(star, measures, [], Slicers(years=(2009,), states=("Ohio",))).first()
    assert (state["total_forecast"], state["forecast_variance"], state["forecast_variance_pct"]) == (None, None, None)
    monthly = evaluate(star, measures, ["Year", "MonthNumber"], Slicers(years=(2009,)))
    assert monthly.where(F.col("total_forecast").isNotNull()).count() == 0


def test_slicers_reach_only_their_fact(star):
    rows = {r["fact"]: r for r in reports.slice_facts(star, Slicers(states=("Ohio",))).collect()}
    assert rows["sales"]["rows"] == 7 and rows["forecast"]["rows"] == 4
    assert rows["forecast"]["forecast_valid"] is False


def test_shares_sum_to_one_and_keys_run_one_to_n(star):
    shares = evaluate(star, ["total_sales", "sales_pct_of_total"], ["Year", "ProductKey"])
    for r in shares.groupBy("Year").agg(F.sum("sales_pct_of_total").alias("s")).collect():
        assert r["s"] == pytest.approx(1.0)
    keys = sorted(r["SalesKey"] for r in star.fact_sales.collect())
    assert keys == list(range(1, 12))


def test_checks_all_pass(star):
    report = quality.validation_report(star.clean, star.tables())
    assert quality.verdict(report)
    assert report.count() == 9


def test_prior_year_sales_without_a_year_in_view(star):
    """Only sales of 2008 have a next year in the calendar, whatever the report groups by."""
    assert evaluate(star, ["sales_prior_year"]).first()["sales_prior_year"] == 400
    brands = evaluate(star, ["sales_prior_year"], ["Brand"]).collect()
    assert {r["Brand"]: r["sales_prior_year"] for r in brands} == {"Acme": 200, "Bolt": 200}


def test_measures_by_day(star):
    days = {str(r["Date"]): (r["total_sales"], r["sales_prior_year"]) for r in
            evaluate(star, ["total_sales", "sales_prior_year"], ["Date"]).collect()}
    assert days["2009-02-28"] == (Decimal("50.1250"), Decimal("100.2500"))
    assert days["2009-01-02"] == (None, Decimal("199.7500"))


def test_shares_at_a_tie_round_to_the_even_digit(spark):
    rows = [(None if k < 23 else 1,) for k in range(80)]
    assert profiling.null_profile(spark.createDataFrame(rows, "x int")).first()["percent"] == 28.8


def test_an_empty_feed_still_has_a_profile_of_every_column(spark):
    feed = fixtures.sales_feed(spark)
    found = profiling.distinct_profile(feed.limit(0)).collect()
    assert sorted(r["column_name"] for r in found) == sorted(feed.columns)
    assert {r["distinct_values"] for r in found} == {0}


def test_reports_take_every_slicer(star):
    acme = Slicers(years=(2009,), brands=("Acme",))
    rows = [(r["ProductKey"], r["sales"], r["share"]) for r in reports.top_products(star, acme).collect()]
    assert rows == [(1, Decimal("910.0000"), 1.0)]
    ohio = reports.revenue_concentration(star, Slicers(years=(2009,), states=("Ohio",)), 1).first()
    assert ohio["total_sales"] == Decimal("959.8750")
    assert ohio["business_share"] == pytest.approx(810 / 959.875)


def test_dashboard_shows_only_the_selected_country(star):
    germany = Slicers(years=(2009,), countries=("Germany",))
    found = {(r["visual"], tuple(r["labels"]), r["measure"]): r["value"]
             for r in reports.dashboard_figures(star, germany).collect()}
    assert found["kpi_cards", (), "total_sales"] == 100
    assert found["kpi_cards", (), "sales_py"] == 100
    assert found["monthly_trend", ("2008", "6"), "sales"] == 100
    assert found["monthly_trend", ("2009", "12"), "sales"] == 100
    assert found["brand_vs_forecast", ("Acme",), "actual"] == 0
    assert found["brand_vs_forecast", ("Bolt",), "variance"] == 50
    assert found["country_vs_forecast", ("Germany",), "forecast"] == 75
    assert found["top_products", ("1", "2", "Laptop B2 Black"), "share"] == 1
    cells = {labels: value for (visual, labels, _), value in found.items() if visual == "customer_quarter_matrix"}
    assert cells == {("901", "Business cs8", "0", None, None): 100, ("901", "Business cs8", "1", "4", None): 100,
                     ("901", "Business cs8", "2", "4", "Computers"): 100}
    assert not any("United States" in labels for _, labels, _ in found)
