"""Gap-free surrogate keys: the bucketed numbering equals a plain global row number."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from starwright.operators.joins import join_small
from starwright.operators.keys import number_rows


def rows(n, seed, hot_share=0.0):
    # Made-up delivery positions for the test; a share of rows can sit in one hot delivery.
    rng = random.Random(seed)
    out = []
    for i in range(n):
        batch = 7 if rng.random() < hot_share else rng.randint(0, 30)
        out.append((batch, i + 1, rng.choice(["a", "b", None, "c"])))
    return out


def global_numbers(df, order):
    return df.withColumn("expected", F.row_number().over(Window.orderBy(*order)).cast("long"))


@pytest.mark.parametrize("seed,hot", [(1, 0.0), (2, 0.34), (3, 0.9)])
def test_bucketed_numbering_equals_global_row_number(spark, seed, hot):
    df = spark.createDataFrame(rows(2000, seed, hot), "batch long, line long, tag string").repartition(7)
    order = [F.col("batch"), F.col("line")]
    # Buckets of 16 lines inside each delivery, so a hot delivery spreads over many buckets.
    numbered = number_rows(df, "key", order, buckets=[F.col("batch"), F.floor(F.col("line") / 16)])
    checked = numbered.join(global_numbers(df, order).drop("tag"), ["batch", "line"])
    assert checked.count() == 2000
    assert checked.where(F.col("key") != F.col("expected")).count() == 0


def test_numbering_sorts_nulls_first_and_continues_from_a_start(spark):
    df = spark.createDataFrame(rows(300, 4), "batch long, line long, tag string")
    order = [F.col("tag").asc_nulls_first(), F.col("line")]
    numbered = number_rows(df, "key", ["tag", "line"], buckets=[F.col("tag")], start=100)
    expected = global_numbers(df, order).withColumnRenamed("tag", "t2")
    checked = numbered.join(expected, ["batch", "line"]).where(F.col("tag").eqNullSafe(F.col("t2")))
    assert checked.count() == 300
    assert checked.where(F.col("key") != F.col("expected") + 100).count() == 0


def test_null_safe_small_join_matches_null_keys(spark):
    big = spark.createDataFrame([(1, None), (2, "x")], "id int, k string")
    small = spark.createDataFrame([(None, 10), ("x", 20)], "k string, v int")
    got = {r["id"]: r["v"] for r in join_small(big, small, ["k"], null_safe=True).collect()}
    assert got == {1: 10, 2: 20}
    assert join_small(big, small, ["k"]).count() == 1
