"""Writers for the finished star: versioned publication to Parquet and CSV export.

Publishing nine tables is not atomic on a file system, so each run writes a complete new version
folder that no reader sees, checks and reconciles that staged copy, and only then appends one row
to a pointer table.  Readers resolve the newest pointer, so they see the whole old set or the
whole new set, never a mix; a refused run leaves the pointer, and so the published star, unchanged.
"""

from __future__ import annotations

import os
import time
import uuid
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from starwright.operators.cleaning import iso_date_columns
from starwright.schema import STAR_COLUMNS, STAR_TABLES
from starwright.session import run_concurrently

POINTERS = "_published"
VERSIONS = "versions"


def new_version_id() -> str:
    return time.strftime("%Y%m%dT%H%M%S", time.gmtime()) + "-" + uuid.uuid4().hex[:12]


def version_path(root: str, version: str) -> str:
    return os.path.join(root, VERSIONS, version)


def write_tables(tables: dict[str, DataFrame], location: str) -> None:
    """Write every table as Parquet under ``location/<table>``; the writes run concurrently.

    The folder is a staging copy no reader sees until it is published, so the order of the
    writes does not matter.  The order-line fact is partitioned by order year so that date
    filters prune whole folders.
    """
    def write(name: str):
        df = tables[name].select(*STAR_COLUMNS[name])
        path = os.path.join(location, name)
        if name == "fact_sales":
            (df.withColumn("OrderYear", F.year("OrderDate")).write.mode("overwrite")
             .partitionBy("OrderYear").parquet(path))
        else:
            df.write.mode("overwrite").parquet(path)

    run_concurrently({name: (lambda n=name: write(n)) for name in STAR_TABLES})


def read_tables(spark: SparkSession, location: str) -> dict[str, DataFrame]:
    """The nine tables of a written version, with their declared columns."""
    return {name: spark.read.parquet(os.path.join(location, name)).select(*STAR_COLUMNS[name])
            for name in STAR_TABLES}


POINTER_SCHEMA = "seq long, version string, runs array<string>, customer_runs array<string>, sales_keys long, place_keys long"


def read_if_present(read: Callable[[], DataFrame]) -> DataFrame | None:
    """The table that ``read`` opens, or None if its folder doesn't exist yet."""
    try:
        return read()
    except AnalysisException as err:
        if err.getCondition() == "PATH_NOT_FOUND":
            return None
        raise


def _pointers(spark: SparkSession, root: str) -> DataFrame | None:
    return read_if_present(lambda: spark.read.schema(POINTER_SCHEMA).json(os.path.join(root, POINTERS)))


def current_pointer(spark: SparkSession, root: str) -> Row | None:
    """The newest pointer under ``root``, or None when nothing is published yet."""
    pointers = _pointers(spark, root)
    return None if pointers is None else pointers.orderBy(F.desc("seq")).limit(1).first()


def current_version(spark: SparkSession, root: str) -> str | None:
    """The newest published version under ``root``, or None when nothing is published yet."""
    pointer = current_pointer(spark, root)
    return pointer["version"] if pointer else None


def published_versions(spark: SparkSession, root: str) -> list[str]:
    """Every version ever published under ``root``."""
    pointers = _pointers(spark, root)
    return [] if pointers is None else [r["version"] for r in pointers.select("version").distinct().collect()]


def point_to(spark: SparkSession, root: str, version: str, runs: list[str] | None = None, customer_runs: list[str] | None = None,
             sales_keys: int = 0, place_keys: int = 0) -> None:
    """Publish ``version`` by appending one pointer (one committed file).

    ``runs`` hold its order lines and ``customer_runs`` its customer records, by default ``version``
    alone; the last two numbers are the highest keys of order lines and places ever used.
    """
    row = (time.time_ns(), version, runs or [version], customer_runs or [version], sales_keys, place_keys)
    spark.createDataFrame([row], POINTER_SCHEMA).coalesce(1).write.mode("append").json(os.path.join(root, POINTERS))


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder this run created (a refused staging copy), through the Hadoop file system."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    fs.delete(hpath, True)


def export_csv(tables: dict[str, DataFrame], folder: str) -> dict[str, str]:
    """Write each table as UTF-8 CSV with a header into ``folder/<table>``, replacing what was there.

    Dates are written as yyyy-MM-dd, booleans as true/false, decimals in plain notation; null is an
    empty field and an empty string a quoted empty field.  Returns the folder of each table.
    """
    def write(name: str) -> str:
        path = os.path.join(folder, name)
        (iso_date_columns(tables[name].select(*STAR_COLUMNS[name])).write.mode("overwrite")
         .option("header", "true").option("encoding", "UTF-8").option("quoteAll", "false")
         .option("escape", '"').csv(path))
        return path

    return run_concurrently({name: (lambda n=name: write(n)) for name in tables})
