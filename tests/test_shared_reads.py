"""Jobs that use the order lines many times read and shuffle them no more than they must."""

import pytest
from pyspark.sql import functions as F

from starwright.functions.text import strip_ws, text_digest
from starwright.plans import model_jobs, star_jobs
from starwright.plans.star import DerivedStar
from starwright.operators import profiling
from tests import fixtures


@pytest.fixture(scope="module")
def small_feeds(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("feeds"))
    fixtures.sales_feed(spark).write.parquet(f"{folder}/sales_feed.parquet")
    fixtures.forecast_feed(spark).write.parquet(f"{folder}/forecast_feed.parquet")
    return folder


def test_revenue_model_trains_on_saved_cells(spark, small_feeds):
    found = model_jobs.sales_forecast_model(spark, small_feeds)
    assert found.count() and not [file for file in found.inputFiles() if "sales_feed" in file]


def test_customer_model_scores_saved_behaviour(spark, small_feeds):
    found = model_jobs.customer_type_classifier(spark, small_feeds)
    assert found.count() == len(fixtures.CUSTOMERS) and not [file for file in found.inputFiles() if "sales_feed" in file]


def test_reference_checks_leave_no_copy_of_the_lines(spark, small_feeds):
    found = star_jobs.check_foreign_keys(spark, small_feeds)
    assert found.count() == 10 and not [file for file in found.inputFiles() if "fact-sales" in file]


def test_repeats_are_compared_without_carrying_their_texts(spark):
    star = DerivedStar(fixtures.sales_feed(spark), fixtures.forecast_feed(spark))
    lines = star.dedup_located
    assert not [name for name, kind in lines.dtypes if kind == "string"]
    assert (star.clean.count(), lines.count()) == (11, 9)


def test_yearly_copies_count_whole_rows(spark):
    found = profiling.yearly_copies(fixtures.sales_feed(spark))
    assert {r.year: (r.total_rows, r.distinct_rows) for r in found.collect()} == {
        r.year: (r.rows, r.different) for r in profiling.row_copies(fixtures.sales_feed(spark)).groupBy(
            F.split_part(F.trim("order_date"), F.lit("/"), F.lit(-1)).cast("int").alias("year"))
        .agg(F.sum("copies").alias("rows"), F.count("copies").alias("different")).collect()}


def test_digest_keeps_different_texts_apart(spark):
    rows = [("a", None), (None, "a"), ("ab", "c"), ("a", "bc"), ("", None), (None, ""), (None, None), ("-", None), ("1:a", ""), ("", "1:a")]
    digests = spark.createDataFrame(rows + rows, "x string, y string").select(text_digest(["x", "y"]).alias("d"))
    assert digests.distinct().count() == len(rows) and len(digests.first()["d"]) == 16


def test_strip_takes_every_kind_of_space(spark):
    texts = ["a", "a b", " a", "a ", "　é", "é", "", " \t", None, "中 文\n"]
    found = spark.createDataFrame([(t,) for t in texts], "t string").select(strip_ws("t").alias("t")).collect()
    assert [r.t for r in found] == [t and t.strip() for t in texts]
