"""Yearly changes and the restock forecast, with expected values worked out by hand from the small feed."""

from decimal import Decimal

from starwright.operators import growth, models
from starwright.plans.star import DerivedStar
from tests import fixtures
from tests.support import tables_dir


def test_yearly_change_splits_by_customer_and_by_price(spark):
    star = DerivedStar(fixtures.sales_feed(spark), fixtures.forecast_feed(spark))
    bridge = growth.sales_change_bridge(star.unplaced_lines, star.dim_customer, star.dim_year).collect()
    assert {(r.Year, r.CustomerType, r.movement): (r.customers, r.sales_py, r.sales, r.sales_change) for r in bridge} == {
        (2009, "Individual", "lost"): (3, Decimal("299.75"), 0, Decimal("-299.75")),
        (2009, "Individual", "shrunk"): (1, Decimal("100.25"), Decimal("50.125"), Decimal("-50.125")),
        (2009, "Individual", "won"): (1, 0, Decimal("149.875"), Decimal("149.875")),
        (2009, "Business Account", "won"): (2, 0, 910, 910)}
    effects = growth.price_volume_effects(star.unplaced_lines, star.dim_product, star.dim_year).collect()
    found = {r.Brand: (r.sales_py, r.sales, round(r.volume_effect, 6), round(r.price_effect, 6)) for r in effects}
    assert found == {"Acme": (200, 910, 800, -90), "Bolt": (200, 200, 200, -200)}


def test_restock_forecast_learns_from_earlier_years_and_beats_repeating_last_year(spark):
    star = DerivedStar(fixtures.sales_feed(spark), fixtures.forecast_feed(spark))
    rows = models.restock_forecast(star.unplaced_lines, star.dim_customer, 2011).collect()
    assert {(r.CustomerKey, r.Quarter): r.predicted_sales for r in rows if r.predicted_sales} == {(900, 1): 405, (901, 4): 50}
    assert len(rows) == 8
    assert models.restock_forecast(star.unplaced_lines, star.dim_customer, 2009).count() == 0

    star = DerivedStar.from_tables(spark, tables_dir("sf0.01"))
    predicted = models.restock_forecast(star.unplaced_lines, star.dim_customer, 2023)
    error = models.restock_error(predicted, star.unplaced_lines, 2023).first()
    assert error["model_error"] <= 0.9 * error["repeat_error"]
