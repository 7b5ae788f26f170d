"""Constraints and end-of-run checks over the star, returning violations as data.

Parquet tables enforce no keys, so these jobs are the only enforcement.  Every check reduces a
table with one aggregate (partial aggregation happens map-side) before anything is joined; the
foreign-key checks compare the distinct child values, not the child rows, against the parent.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starwright.operators.joins import join_small, orphan_rows
from starwright.schema import (BUSINESS, FOREIGN_KEYS, INDIVIDUAL, OPTIONAL_COLUMNS, STAR_COLUMNS,
                               UNIQUE_KEYS)


def union_all(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def side_by_side(*frames: DataFrame) -> DataFrame:
    """Combine one-row frames with distinct column names into one row (no join needed)."""
    stacked = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)
    return stacked.agg(*[F.first(c, ignorenulls=True).alias(c) for c in stacked.columns])


def _long(wide: DataFrame, label: str, value: str, names: list[str], cast: str) -> DataFrame:
    """Unpivot a one-row frame into (label, value) rows, in ``names`` order."""
    pairs = ", ".join(f"'{n}', CAST(`{n}` AS {cast})" for n in names)
    return wide.selectExpr(f"stack({len(names)}, {pairs}) AS ({label}, {value})")


def required_columns(table_name: str) -> list[str]:
    return [c for c in STAR_COLUMNS[table_name] if (table_name, c) not in OPTIONAL_COLUMNS]


def check_not_null(tables: dict[str, DataFrame]) -> DataFrame:
    """(table_name, column_name, violations): nulls in every required column, one scan per table."""
    parts = []
    for name, table in tables.items():
        required = required_columns(name)
        counts = table.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in required])
        parts.append(_long(counts, "column_name", "violations", required, "BIGINT")
                     .select(F.lit(name).alias("table_name"), "column_name", "violations"))
    return union_all(parts)


def key_summary(table: DataFrame, key: list[str]) -> DataFrame:
    """rows, distinct non-null keys and repeated keys of one table, in one grouped pass."""
    grouped = table.groupBy(*key).agg(F.count(F.lit(1)).alias("__n"))
    complete = reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in key])
    return grouped.agg(
        F.coalesce(F.sum("__n"), F.lit(0)).cast("long").alias("rows"),
        F.count_if(complete).alias("distinct_keys"),
        F.count_if(complete & (F.col("__n") > 1)).alias("violations"))


def check_unique(tables: dict[str, DataFrame]) -> DataFrame:
    """(table_name, key_columns, rows, distinct_keys, violations) for the 9 primary and 4 unique keys."""
    parts = [key_summary(tables[t], key).select(
        F.lit(t).alias("table_name"), F.lit(",".join(key)).alias("key_columns"),
        "rows", "distinct_keys", "violations") for t, key in UNIQUE_KEYS]
    return union_all(parts)


POSITIVE_COLUMNS = ["Quantity", "NetPrice", "SalesAmount"]


def check_positive(fact_sales: DataFrame) -> DataFrame:
    """(column_name, violations): order lines whose quantity, price or amount is 0 or below."""
    counts = fact_sales.agg(*[F.count_if(F.col(c) <= 0).alias(c) for c in POSITIVE_COLUMNS])
    return _long(counts, "column_name", "violations", POSITIVE_COLUMNS, "BIGINT")


def reference_violations(child: DataFrame, child_col: str, parent: DataFrame,
                         parent_col: str) -> DataFrame:
    """One row: child rows whose non-null value has no equal parent value.

    The child is first reduced to its distinct values with their row counts, so a fact of any
    size (and any skew) meets the parent as a table no larger than the parent's key space.
    """
    values = (child.where(F.col(child_col).isNotNull())
              .groupBy(F.col(child_col).alias("__v")).agg(F.count(F.lit(1)).alias("__n")))
    parents = parent.select(F.col(parent_col).alias("__v")).distinct()
    missing = values.join(parents, "__v", "left_anti")
    return missing.agg(F.coalesce(F.sum("__n"), F.lit(0)).cast("long").alias("violations"))


def check_foreign_keys(tables: dict[str, DataFrame]) -> DataFrame:
    """(child_table, child_column, parent_table, violations) for the star's ten references."""
    parts = [reference_violations(tables[ct], cc, tables[pt], pc).select(
        F.lit(ct).alias("child_table"), F.lit(cc).alias("child_column"),
        F.lit(pt).alias("parent_table"), "violations") for ct, cc, pt, pc in FOREIGN_KEYS]
    return union_all(parts)


def sales_totals(prefix: str) -> list[Column]:
    """Aggregates for the row count, revenue (half-even, 2 places) and quantity of order lines."""
    return [
        F.count(F.lit(1)).cast("decimal(38,2)").alias(f"{prefix}rows"),
        F.bround(F.coalesce(F.sum("SalesAmount"), F.lit(0)), 2).cast("decimal(38,2)").alias(f"{prefix}revenue"),
        F.coalesce(F.sum("Quantity"), F.lit(0)).cast("decimal(38,2)").alias(f"{prefix}quantity")]


RECONCILE_CHECKS = [("rows", "row count survives the pipeline"),
                    ("revenue", "total revenue reconciles"),
                    ("quantity", "total quantity reconciles")]


def reconcile_totals(source: DataFrame, stored: DataFrame) -> DataFrame:
    """(check, expected, actual, passed): rows, revenue and quantity of source against stored lines."""
    both = side_by_side(source.agg(*sales_totals("e_")), stored.agg(*sales_totals("a_")))
    rows = [both.select(F.lit(label).alias("check"), F.col(f"e_{m}").alias("expected"),
                        F.col(f"a_{m}").alias("actual")) for m, label in RECONCILE_CHECKS]
    return union_all(rows).withColumn("passed", F.col("expected") == F.col("actual"))


def check_accepted_values(dim_customer: DataFrame, col: str = "CustomerType",
                          allowed: tuple[str, ...] = (INDIVIDUAL, BUSINESS)) -> DataFrame:
    """(expected, actual, passed): customers, and those whose type is one of ``allowed``."""
    counts = dim_customer.agg(F.count(F.lit(1)).alias("expected"),
                              F.count_if(F.col(col).isin(*allowed)).alias("actual"))
    return counts.withColumn("passed", F.col("expected") == F.col("actual"))


def orphan_sales_dates(fact_sales: DataFrame, dim_date: DataFrame) -> DataFrame:
    """(SalesKey, OrderDate) of order lines whose date is not in the calendar (null included)."""
    return orphan_rows(fact_sales.select("SalesKey", "OrderDate"), dim_date, "OrderDate", "Date")


CHECK_ROW_SCHEMA = ("kind string, table_name string, detail string, rows bigint, "
                    "distinct_keys bigint, violations bigint, expected decimal(38,2), actual decimal(38,2)")


def fact_measurements(source: DataFrame, fact_sales: DataFrame) -> DataFrame:
    """Nulls, non-positive values and totals of the order-line fact, in one pass over it."""
    required = required_columns("fact_sales")
    found = fact_sales.agg(*[F.count_if(F.col(c).isNull()).alias(f"null_{c}") for c in required],
                           *[F.count_if(F.col(c) <= 0).alias(f"low_{c}") for c in POSITIVE_COLUMNS], *sales_totals("a_"))
    amount = F.lit(None).cast("decimal(38,2)")

    def row(kind: str, detail: str, violations: Column, expected: Column = amount, actual: Column = amount) -> Column:
        return F.struct(F.lit(kind).alias("kind"), F.lit("fact_sales").alias("table_name"), F.lit(detail).alias("detail"),
                        violations.alias("violations"), expected.alias("expected"), actual.alias("actual"))

    rows = [row("not_null", c, F.col(f"null_{c}")) for c in required]
    rows += [row("positive", c, F.col(f"low_{c}")) for c in POSITIVE_COLUMNS]
    rows += [row("reconcile", label, F.lit(None).cast("bigint"), F.col(f"e_{m}"), F.col(f"a_{m}")) for m, label in RECONCILE_CHECKS]
    return side_by_side(source.agg(*sales_totals("e_")), found).select(F.inline(F.array(*rows)))


def check_rows(source: DataFrame, tables: dict[str, DataFrame]) -> DataFrame:
    """Every constraint and end-of-run measurement of a star as rows of one table.

    Kinds: not_null, unique, positive, foreign_key (with violations), reconcile and accepted.
    Collecting it runs all checks as one job, whose independent stages overlap.  Besides the checks
    of its keys and references, the fact is read once.
    """
    dimensions = {name: table for name, table in tables.items() if name != "fact_sales"}
    parts = [
        fact_measurements(source, tables["fact_sales"]),
        check_not_null(dimensions).select(F.lit("not_null").alias("kind"), "table_name",
                                          F.col("column_name").alias("detail"), "violations"),
        check_unique(tables).select(F.lit("unique").alias("kind"), "table_name",
                                    F.col("key_columns").alias("detail"), "rows", "distinct_keys",
                                    "violations"),
        check_foreign_keys(tables).select(
            F.lit("foreign_key").alias("kind"), F.col("child_table").alias("table_name"),
            F.concat_ws("->", "child_column", "parent_table").alias("detail"), "violations"),
        check_accepted_values(tables["dim_customer"]).select(
            F.lit("accepted").alias("kind"), F.lit("dim_customer").alias("table_name"),
            F.lit("CustomerType").alias("detail"), "expected", "actual"),
    ]
    stacked = reduce(lambda x, y: x.unionByName(y, allowMissingColumns=True), parts)
    return stacked.selectExpr(*[f"CAST({c.split()[0]} AS {c.split()[1]}) AS {c.split()[0]}"
                                for c in CHECK_ROW_SCHEMA.split(", ")])


CONSTRAINT_KINDS = ("not_null", "unique", "positive", "foreign_key")


VALIDATION_SCHEMA = "check string, expected decimal(38,2), actual decimal(38,2), passed boolean"


def validation_rows(rows: list) -> list[tuple]:
    """The nine end-of-run checks (check, expected, actual, passed) from collected check rows.

    The inputs are the few dozen result rows of :func:`check_rows`, so this is plain arithmetic
    on the driver over check results, never over data.
    """
    from decimal import Decimal

    def pick(kind: str, table: str | None = None, detail: str | None = None) -> list:
        return [r for r in rows if r["kind"] == kind and (table is None or r["table_name"] == table)
                and (detail is None or r["detail"] == detail)]

    def keyed(label: str, table: str, key: str) -> tuple:
        hit = pick("unique", table, key)
        return (label, hit[0]["rows"], hit[0]["distinct_keys"]) if hit else (label, None, None)

    report = [(r["detail"], r["expected"], r["actual"]) for r in pick("reconcile")]
    report.append(("foreign key violations", 0, sum(r["violations"] or 0 for r in pick("foreign_key"))))
    undated = pick("foreign_key", "fact_sales", "OrderDate->dim_date") + pick("not_null", "fact_sales", "OrderDate")
    report.append(("every sale has a matching calendar day", 0, sum(r["violations"] or 0 for r in undated)))
    report.append(keyed("product keys are unique", "dim_product", "ProductKey"))
    report.append(keyed("customer keys are unique", "dim_customer", "CustomerKey"))
    report.append(keyed("geography is keyed on city+state+country", "dim_geography",
                        "City,State,CountryRegion"))
    report += [("no customer is left unclassified", r["expected"], r["actual"]) for r in pick("accepted")]

    def dec(v):
        return None if v is None else Decimal(v).quantize(Decimal("0.01"))

    return [(c, dec(e), dec(a), e is not None and a is not None and dec(e) == dec(a))
            for c, e, a in report]


def summarize_checks(rows: list) -> tuple[int, list[dict], dict[str, int]]:
    """(constraint violations, end-of-run report, rows per table) from collected check rows."""
    violations = sum(r["violations"] or 0 for r in rows if r["kind"] in CONSTRAINT_KINDS)
    report = [dict(zip(("check", "expected", "actual", "passed"), r)) for r in validation_rows(rows)]
    counts = {r["table_name"]: r["rows"] for r in rows
              if r["kind"] == "unique" and r["detail"] == STAR_COLUMNS[r["table_name"]][0]}
    return violations, report, counts


def validation_report(source: DataFrame, tables: dict[str, DataFrame]) -> DataFrame:
    """The nine end-of-run checks as (check, expected, actual, passed); every check always runs.

    All measurements run as one job (:func:`check_rows`); their few dozen result rows are then
    turned into the report, so no check is computed twice.
    """
    rows = check_rows(source, tables).collect()
    return source.sparkSession.createDataFrame(validation_rows(rows), VALIDATION_SCHEMA)


def verdict(report: DataFrame) -> bool:
    """True only if every check of a validation report passed."""
    row = report.agg(F.bool_and("passed").alias("ok"), F.count(F.lit(1)).alias("n")).first()
    return bool(row["ok"]) and row["n"] > 0


def customer_name_pattern(sales_feed: DataFrame) -> DataFrame:
    """Per customer_key of the raw feed: rows, rows with a name, rows without."""
    return (sales_feed.groupBy("customer_key")
            .agg(F.count(F.lit(1)).alias("rows"), F.count("name").alias("rows_with_name"))
            .withColumn("rows_without_name", F.col("rows") - F.col("rows_with_name")))


def classification_crosscheck(sales_feed: DataFrame, dim_customer: DataFrame) -> DataFrame:
    """Do code prefix, key range and name pattern agree on who is a business account?

    One row per CustomerType: key range, how many customers are always, never or sometimes named,
    how many break their type's expected pattern, and whether the key range overlaps another type's.
    """
    pattern = customer_name_pattern(sales_feed).select(
        F.col("customer_key").alias("CustomerKey"), "rows_with_name", "rows_without_name")
    people = dim_customer.select("CustomerKey", "CustomerType").join(pattern, "CustomerKey", "left")
    always = F.coalesce(F.col("rows_without_name") == 0, F.lit(False))
    never = F.coalesce(F.col("rows_with_name") == 0, F.lit(False))
    expected = (F.when(F.col("CustomerType") == INDIVIDUAL, always)
                .when(F.col("CustomerType") == BUSINESS, never).otherwise(F.lit(True)))
    per_type = people.groupBy("CustomerType").agg(
        F.count(F.lit(1)).alias("customers"),
        F.min("CustomerKey").alias("min_key"), F.max("CustomerKey").alias("max_key"),
        F.count_if(always).alias("always_named"), F.count_if(never).alias("never_named"),
        F.count_if(~always & ~never).alias("mixed"),
        F.count_if(~expected).alias("disagreements"))
    # The per-type table has one row per type (at most three), so a window over all of it is tiny.
    ranges = F.collect_list(F.struct(F.col("CustomerType").alias("t"), F.col("min_key").alias("lo"),
                                     F.col("max_key").alias("hi"))).over(Window.partitionBy())
    overlap = F.exists(ranges, lambda r: (~r["t"].eqNullSafe(F.col("CustomerType")))
                       & (r["lo"] <= F.col("max_key")) & (r["hi"] >= F.col("min_key")))
    return per_type.withColumn("range_overlap", overlap).select(
        "CustomerType", "customers", "min_key", "max_key", "always_named", "never_named", "mixed",
        "disagreements", "range_overlap")


def revenue_by_year(fact_sales: DataFrame, dim_date: DataFrame) -> DataFrame:
    """(Year, sales): exact revenue per calendar year plus a grand-total row with Year null."""
    dated = join_small(fact_sales.select("OrderDate", "SalesAmount"),
                       dim_date.select(F.col("Date").alias("OrderDate"), "Year"), ["OrderDate"])
    return dated.rollup("Year").agg(F.sum("SalesAmount").alias("sales"))
