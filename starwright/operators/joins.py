"""Joins of facts to dimensions, with guards against lost or multiplied rows."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class GuardedLookupError(ValueError):
    """A lookup multiplied rows or left rows without a match."""


def join_small(big: DataFrame, small: DataFrame, on: list[str], how: str = "inner",
               null_safe: bool = False) -> DataFrame:
    """Join ``big`` to a table that is usually small, such as a dimension.

    No hint is given: adaptive execution broadcasts ``small`` if its measured size in bytes allows
    it, and splits skewed keys if not.  ``null_safe`` matches nulls to nulls on the key columns.
    """
    if not null_safe:
        return big.join(small, on, how)
    renamed = small.withColumnsRenamed({c: f"__r_{c}" for c in on})
    cond: Column = reduce(lambda a, b: a & b,
                          [big[c].eqNullSafe(renamed[f"__r_{c}"]) for c in on])
    return big.join(renamed, cond, how).drop(*[f"__r_{c}" for c in on])


def duplicate_keys(dim: DataFrame, on: list[str]) -> DataFrame:
    """Key values of ``dim`` held by more than one row."""
    return dim.groupBy(*on).count().where(F.col("count") > 1)


def guarded_lookup(fact: DataFrame, dim: DataFrame, on: list[str], key: str) -> DataFrame:
    """Left-join ``dim``'s ``key`` onto every fact row, failing if rows multiply or miss.

    Rows can only multiply when a key value of ``dim`` repeats, so that is checked on the
    dimension itself; unmatched rows (a null in any key column counts as unmatched) are counted in
    one aggregate over the join.  Both checks are actions; the joined rows are returned lazily.
    """
    dup = duplicate_keys(dim, on).limit(1).count()
    if dup:
        raise GuardedLookupError(f"lookup on {on} would multiply rows: a key occurs twice in the dimension")
    joined = join_small(fact, dim.select(*on, key), on, "left")
    missing = joined.agg(F.count_if(F.col(key).isNull()).alias("n")).first()["n"]
    if missing:
        raise GuardedLookupError(f"{missing} rows found no match on {on}")
    return joined


def orphan_rows(child: DataFrame, parent: DataFrame, child_col: str, parent_col: str) -> DataFrame:
    """Child rows whose value has no equal parent value; a null value counts as an orphan."""
    keys = parent.select(F.col(parent_col).alias("__parent")).distinct()
    return child.join(keys, child[child_col] == keys["__parent"], "left_anti")
