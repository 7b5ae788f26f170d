"""Which rows of an embedding table can be compared."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def labelled_vectors(table: DataFrame) -> DataFrame:
    """(vec_id, label, vector) of every vec_id that has a label and a vector of finite numbers.

    Of rows that share a vec_id the smallest by label and vector counts, and the others are ignored.
    """
    whole = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = table.where("vec_id is not null and label is not null and embedding is not null").where(whole)
    first = F.min(F.struct("label", F.col("embedding").alias("vector"))).alias("first")
    return usable.groupBy(F.col("vec_id").cast("long").alias("vec_id")).agg(first).select("vec_id", "first.*")
