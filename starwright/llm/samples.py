"""Bounded samples of labelled rows, for fitting small models on Spark's driver."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def labelled_sample(rows: DataFrame, key: str, label: str, per_label: int) -> DataFrame:
    """About ``per_label`` rows of each non-null label, or all where there are fewer.

    Rows are picked by a hash of ``key``, so the choice doesn't depend on partitioning, and a label
    that most rows carry costs one filter, not a sort.  Labels must be few enough to list.
    """
    counts = rows.where(F.col(label).isNotNull()).groupBy(label).count().collect()
    if not counts:
        return rows.limit(0)
    share = F.create_map(*[F.lit(x) for name, n in counts for x in (name, min(1.0, per_label / n))])
    drawn = F.pmod(F.xxhash64(F.lit(17), key), F.lit(1_000_000)) / 1_000_000
    return rows.where(F.col(label).isNotNull() & (drawn < share[F.col(label)]))
