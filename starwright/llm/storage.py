"""Intermediate tables of a job, in the cluster's shared checkpoint folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from starwright.session import scratch_path
from starwright.sources.sinks import remove_own_folder


#: Spark's setting to delete the shuffle files of a query when it ends, not when the driver's memory runs short.
TIDY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


class Scratch:
    """Tables one job writes and reads again, so that work runs once and survives lost executors."""

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self.paths: dict[int, str] = {}

    def save(self, df: DataFrame) -> DataFrame:
        """Write ``df`` as Parquet and return the table read back; its shuffle files go at once."""
        path = scratch_path(self.spark, f"corpus-{uuid.uuid4().hex}")
        before = self.spark.conf.get(TIDY, "false")
        self.spark.conf.set(TIDY, "true")
        try:
            df.write.parquet(path)
        finally:
            self.spark.conf.set(TIDY, before)
        saved = self.spark.read.schema(df.schema).parquet(path)
        self.paths[id(saved)] = path
        return saved

    def drop(self, saved: DataFrame) -> None:
        """Delete a table that this object wrote, once nothing reads it any more."""
        remove_own_folder(self.spark, self.paths.pop(id(saved)))
