"""Gap-free surrogate keys in a global order, without putting all rows on one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starwright.operators.joins import join_small
from starwright.session import materialize

#: Rows per bucket when the order has a numeric position column (e.g. line_no).
BUCKET_WIDTH = 1 << 20


def number_rows(df: DataFrame, name: str, order: list[Column | str],
                buckets: list[Column] | None = None, start: Column | int = 0) -> DataFrame:
    """Add ``name``, numbering rows ``start + 1`` .. ``start + N`` in ``order`` with no gaps.

    A global ``row_number`` would sort every row on one task.  Instead rows are grouped into
    buckets that follow the order (``buckets`` must be a monotone function of a prefix of
    ``order``; by default the first order column).  Each bucket's size is counted, the small table
    of counts gets running offsets (materialised once), the offsets are joined back (broadcast when
    proven small), and rows are numbered within their bucket.  Ties in ``order`` are broken
    arbitrarily, so they should only occur between identical rows.
    """
    order_cols = [F.col(c) if isinstance(c, str) else c for c in order]
    bucket_cols = buckets if buckets is not None else [order_cols[0]]
    names = [f"__b{i}" for i in range(len(bucket_cols))]
    tagged = df.withColumns({n: c for n, c in zip(names, bucket_cols)})
    counts = tagged.groupBy(*names).agg(F.count(F.lit(1)).alias("__n"))
    running = Window.orderBy(*[F.col(n).asc_nulls_first() for n in names]).rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = materialize(counts.select(
        *names, F.coalesce(F.sum("__n").over(running), F.lit(0)).alias("__offset")))
    joined = join_small(tagged, offsets, names, "inner", null_safe=True)
    within = Window.partitionBy(*names).orderBy(*order_cols)
    base = start if isinstance(start, Column) else F.lit(start)
    numbered = joined.withColumn(
        name, (base + F.col("__offset") + F.row_number().over(within)).cast("long"))
    return numbered.drop(*names, "__offset")


def feed_order_buckets() -> list[Column]:
    """Buckets that follow feed order: arrival, delivery file, and a block of line positions."""
    return [F.col("loaded_at"), F.col("batch_id"), F.floor(F.col("line_no") / BUCKET_WIDTH)]


FEED_ORDER_COLS = ["loaded_at", "batch_id", "line_no"]
