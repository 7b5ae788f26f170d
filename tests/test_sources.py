"""Delivered files: fail-fast JSON reading, and the stream stopping on a rejected date."""

import json

import pytest
from pyspark.sql import functions as F

from starwright.sources.feeds import read_forecast_json, read_sales_json
from starwright.streaming.revenue import read_result, run_monthly_revenue
from tests import fixtures


def write(path, text):
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text(text, encoding="utf-8")


def sales_objects(rows):
    keys = ["ProductKey", "Product Name", "Brand", "Category", "Subcategory", "Color", "CustomerKey",
            "Customer Code", "Name", "Education", "Occupation", "City", "State", "CountryRegion",
            "Continent", "OrderDate", "Quantity", "Net Price"]
    return [dict(zip(keys, r[3:])) for r in rows]


def test_sales_arrays_read_with_positions_and_delivery_ids(spark, tmp_path):
    # Made-up deliveries for the test: two files, the second with an unknown key and a missing key.
    rows = fixtures.sales_rows()
    objs = sales_objects(rows)
    write(tmp_path / "in" / "batch_id=7" / "a.json", json.dumps(objs[:4]))
    second = [dict(o, Extra="ignored") for o in objs[4:]]
    del second[0]["Name"]
    write(tmp_path / "in" / "batch_id=8" / "b.json", "  \n" + json.dumps(second))
    got = read_sales_json(spark, str(tmp_path / "in"))
    assert got.count() == 11
    assert sorted((r["batch_id"], r["line_no"]) for r in got.select("batch_id", "line_no").collect()) == (
        [(7, i) for i in range(1, 5)] + [(8, i) for i in range(1, 8)])
    first_of_8 = got.where("batch_id = 8 AND line_no = 1").first()
    assert first_of_8["name"] is None and first_of_8["product_name"] == objs[4]["Product Name"]
    assert dict(got.dtypes)["net_price"] == "decimal(18,4)"
    assert got.where("batch_id = 7 AND line_no = 2").first()["net_price"] == pytest.approx(50.125)


def test_a_file_that_is_not_an_array_fails_the_read(spark, tmp_path):
    # Made-up broken delivery for the test: a single object instead of an array.
    write(tmp_path / "in" / "batch_id=1" / "x.json", json.dumps(sales_objects(fixtures.sales_rows())[0]))
    with pytest.raises(Exception, match="not a JSON array"):
        read_sales_json(spark, str(tmp_path / "in")).collect()


@pytest.mark.parametrize("rest", ["[{}]", " trailing text", "]", ",[]", "{}"])
def test_anything_after_the_array_fails_the_read(spark, tmp_path, rest):
    # Made-up broken delivery for the test: more text after a good array.
    write(tmp_path / "in" / "batch_id=1" / "x.json", json.dumps(sales_objects(fixtures.sales_rows())) + rest)
    with pytest.raises(Exception, match="(?i)not a JSON array|malformed"):
        read_sales_json(spark, str(tmp_path / "in")).collect()


def test_a_byte_order_mark_and_an_empty_array_are_fine(spark, tmp_path):
    write(tmp_path / "in" / "batch_id=1" / "x.json", "\ufeff" + json.dumps(sales_objects(fixtures.sales_rows())) + "\n")
    write(tmp_path / "in" / "batch_id=2" / "y.json", "[ ]")
    assert read_sales_json(spark, str(tmp_path / "in")).count() == 11


def test_a_value_of_the_wrong_type_fails_the_read(spark, tmp_path):
    # Made-up broken delivery for the test: a quantity that is not a number.
    objs = sales_objects(fixtures.sales_rows())
    objs[2]["Quantity"] = "three"
    write(tmp_path / "in" / "batch_id=1" / "x.json", json.dumps(objs))
    with pytest.raises(Exception):
        read_sales_json(spark, str(tmp_path / "in")).collect()


def test_a_truncated_file_fails_the_read(spark, tmp_path):
    # Made-up broken delivery for the test: the array is cut off mid-object.
    text = json.dumps(sales_objects(fixtures.sales_rows()))
    write(tmp_path / "in" / "batch_id=1" / "x.json", text[: len(text) // 2])
    with pytest.raises(Exception):
        read_sales_json(spark, str(tmp_path / "in")).collect()


def test_forecast_arrays_keep_text_and_order(spark, tmp_path):
    objs = [{"Year": y, "CountryRegion": c, "Brand": b, "Forecast": f} for y, c, b, f in fixtures.FORECAST]
    write(tmp_path / "in" / "batch_id=9000" / "f.json", json.dumps(objs))
    got = read_forecast_json(spark, str(tmp_path / "in")).orderBy("line_no").collect()
    assert [(r["country_region"], r["brand"]) for r in got] == [(c, b) for _, c, b, _ in fixtures.FORECAST]
    assert [r["line_no"] for r in got] == [1, 2, 3, 4, 5]


def test_stream_stops_on_a_rejected_date(spark, tmp_path):
    good = fixtures.sales_feed(spark)
    bad = fixtures.sales_feed(spark, changes={2: {"order_date": "30/1/2009"}}).where("line_no = 2")
    deliveries = str(tmp_path / "in")
    good.coalesce(1).write.parquet(deliveries)
    result = run_monthly_revenue(spark, deliveries, str(tmp_path / "ckpt"), str(tmp_path / "out"))
    assert result.agg(F.sum("lines")).first()[0] == 11
    bad.coalesce(1).write.mode("append").parquet(deliveries)
    with pytest.raises(Exception, match="order date rejected"):
        run_monthly_revenue(spark, deliveries, str(tmp_path / "ckpt"), str(tmp_path / "out"))


def test_waiting_deliveries_share_a_batch_and_update_the_result_each(spark, tmp_path):
    feed, deliveries, out = fixtures.sales_feed(spark), str(tmp_path / "in"), str(tmp_path / "out")
    for n in range(1, 4):
        feed.withColumn("batch_id", F.lit(n).cast("long")).coalesce(1).write.parquet(f"{deliveries}/{n}")
    result = run_monthly_revenue(spark, deliveries, str(tmp_path / "ckpt"), out)
    assert result.agg(F.sum("lines")).first()[0] == 33
    updates = spark.read.parquet(out)
    assert [r[0] for r in updates.select("epoch").distinct().collect()] == [0]
    assert sorted(r[0] for r in updates.select("batch_id").distinct().collect()) == [1, 2, 3]
    updates.where("batch_id = 2").write.mode("append").parquet(out)  # as after a replayed batch
    assert read_result(spark, out).agg(F.sum("lines")).first()[0] == 33
