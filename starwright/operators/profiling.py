"""Profiling the raw feed: nulls, distinct values, repeated rows and the hidden customer population.

All of these run on the feed as delivered (nothing trimmed) unless they say otherwise.  Whole-row
comparisons use the 18 delivered fields only: the delivery columns (batch_id, line_no, loaded_at)
would make every row look distinct.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starwright.functions.dates import last_part
from starwright.functions.money import line_amount, money, pct, ratio
from starwright.functions.text import strip_ws, text_digest
from starwright.operators.cleaning import string_columns
from starwright.operators.dimensions import first_non_null_per_key
from starwright.operators.keys import number_rows
from starwright.operators.measures import attach_total
from starwright.operators.quality import side_by_side, union_all
from starwright.schema import FEED_ORDER, SALES_FIELDS


def _unpivot(wide: DataFrame, columns: list[str], fields: dict[str, str]) -> DataFrame:
    """One row per profiled column from a one-row frame holding ``<field>__<column>`` values."""
    structs = [F.struct(F.lit(c).alias("column_name"),
                        *[F.col(f"{f}__{c}").cast(t).alias(f) for f, t in fields.items()])
               for c in columns]
    return wide.select(F.explode(F.array(*structs)).alias("p")).select("p.*")


def null_profile(df: DataFrame) -> DataFrame:
    """(column_name, nulls, percent): nulls per column and their share of all rows (1 place)."""
    cols = df.columns
    wide = df.agg(F.count(F.lit(1)).alias("__rows"),
                  *[F.count_if(F.col(c).isNull()).alias(f"nulls__{c}") for c in cols])
    long = _unpivot(wide.withColumns({f"rows__{c}": F.col("__rows") for c in cols}), cols,
                    {"nulls": "bigint", "rows": "bigint"})
    return long.select("column_name", "nulls", pct(F.col("nulls"), F.col("rows"), 1).alias("percent"))


def distinct_profile(df: DataFrame) -> DataFrame:
    """(column_name, distinct_values, dtype): exact distinct non-null values and the stored type."""
    return feed_profile_report(df).select("column_name", "distinct_values", "dtype")


def column_value_counts(df: DataFrame) -> DataFrame:
    """(column_name, value slots..., n): how often each value of each column occurs, from one scan.

    Every row is exploded into one narrow (column, value) pair per column; the value goes into a
    slot of its own type (one slot per column type present), so nothing is cast to text and
    distinctness is the column type's own.  One grouping then counts every value of every column;
    partial aggregation combines repeated values map-side.  A null value is its own group.
    """
    type_of = {f.dataType.simpleString(): f.dataType for f in df.schema.fields}
    slot = {t: f"__v{i}" for i, t in enumerate(sorted(type_of))}
    column_type = {f.name: f.dataType.simpleString() for f in df.schema.fields}

    def pair(c: str):
        values = [(F.col(c) if column_type[c] == t else F.lit(None).cast(type_of[t])).alias(name)
                  for t, name in slot.items()]
        return F.struct(F.lit(c).alias("column_name"), *values)

    pairs = [pair(c) for c in df.columns]
    exploded = df.select(F.explode(F.array(*pairs)).alias("p")).select("p.*")
    return exploded.groupBy("column_name", *slot.values()).agg(F.count(F.lit(1)).alias("n"))


def feed_profile_report(df: DataFrame) -> DataFrame:
    """(column_name, dtype, nulls, null_percent, distinct_values) of every column in one scan.

    Built on :func:`column_value_counts`: a column's distinct values are its non-null groups, its
    nulls the size of its null group, and its rows the sum of all its groups.
    """
    counts = column_value_counts(df)
    slots = [c for c in counts.columns if c.startswith("__v")]
    is_null = F.lit(True)
    for c in slots:
        is_null = is_null & F.col(c).isNull()
    per = counts.groupBy("column_name").agg(
        F.count_if(~is_null).alias("distinct_values"),
        F.coalesce(F.sum(F.when(is_null, F.col("n"))), F.lit(0)).cast("bigint").alias("nulls"),
        F.sum("n").cast("bigint").alias("rows"))
    types = {f.name: f.dataType.simpleString() for f in df.schema.fields}
    dtype = F.create_map(*[x for c in df.columns for x in (F.lit(c), F.lit(types[c]))])
    # An empty feed has no values to count, but still a row for each column.
    names = df.sparkSession.createDataFrame([(c,) for c in df.columns], "column_name string")
    zero = F.lit(0).cast("bigint")
    return names.join(per, "column_name", "left").select(
        "column_name", dtype[F.col("column_name")].alias("dtype"), F.coalesce("nulls", zero).alias("nulls"),
        pct(F.col("nulls"), F.col("rows"), 1).alias("null_percent"),
        F.coalesce(F.col("distinct_values").cast("bigint"), zero).alias("distinct_values"))


def column_match_rate(df: DataFrame, a: str = "color", b: str = "subcategory") -> DataFrame:
    """(same, total, percent): rows where both columns are non-null and equal; 2 places."""
    return df.agg(F.count_if(F.col(a) == F.col(b)).alias("same"),
                  F.count(F.lit(1)).alias("total")).select(
        "same", "total", pct(F.col("same"), F.col("total"), 2).alias("percent"))


def value_domain(df: DataFrame, col: str = "color") -> DataFrame:
    """(position, value): distinct values numbered in code-point order; a null comes last.

    Numbering is bucketed by an 8-character prefix (a prefix preserves code-point order), so a
    column with many distinct values is never sorted on one task.
    """
    values = df.select(F.col(col).alias("value")).distinct()
    present = values.where(F.col("value").isNotNull())
    numbered = number_rows(present, "position", ["value"], buckets=[F.substring("value", 1, 8)])
    null_row = values.agg(F.count_if(F.col("value").isNotNull()).alias("__n"),
                          F.count_if(F.col("value").isNull()).alias("__nulls"))
    null_row = null_row.where(F.col("__nulls") > 0).select(
        (F.col("__n") + 1).alias("position"), F.lit(None).cast("string").alias("value"))
    return numbered.select(F.col("position").cast("int"), "value").unionByName(
        null_row.select(F.col("position").cast("int"), "value"))


def entity_null_counts(df: DataFrame, key: str = "customer_key", col: str = "name") -> DataFrame:
    """Per entity: rows, rows with ``col`` present, rows without."""
    return (df.groupBy(key).agg(F.count(F.lit(1)).alias("rows"), F.count(col).alias("rows_with_name"))
            .withColumn("rows_without_name", F.col("rows") - F.col("rows_with_name")))


def null_pattern(counts: DataFrame, key: str = "customer_key") -> DataFrame:
    """(customers, always_named, never_named, mixed) from per-entity null counts."""
    return counts.agg(
        F.count(F.lit(1)).alias("customers"),
        F.count_if(F.col("rows_without_name") == 0).alias("always_named"),
        F.count_if(F.col("rows_with_name") == 0).alias("never_named"),
        F.count_if((F.col("rows_with_name") > 0) & (F.col("rows_without_name") > 0)).alias("mixed"))


def raw_amount(df: DataFrame) -> DataFrame:
    """Add ``amount``: quantity × net_price at 4 places, on raw rows."""
    return df.withColumn("amount", line_amount(F.col("quantity"), money(F.col("net_price"))))


def segment_summary(df: DataFrame) -> DataFrame:
    """Customers, rows and revenue of rows with and without a name, each with its share (1 place)."""
    seg = raw_amount(df).withColumn("has_name", F.col("name").isNotNull())
    per = seg.groupBy("has_name").agg(
        F.count_distinct("customer_key").alias("customers"), F.count(F.lit(1)).alias("records"),
        F.sum("amount").cast("decimal(28,4)").alias("revenue"))
    for c in ("customers", "records", "revenue"):
        per = attach_total(per, c, [], f"__{c}")
    return per.select("has_name", "customers", "records", "revenue",
                      *[pct(F.col(c), F.col(f"__{c}"), 1).alias(f"{c}_pct")
                        for c in ("customers", "records", "revenue")])


def revenue_per_customer(summary: DataFrame) -> DataFrame:
    """(has_name, revenue_per_customer): segment revenue over its customers, half-even to a whole unit."""
    per = F.try_divide(F.col("revenue"), F.col("customers").cast("decimal(20,0)"))
    return summary.select("has_name", F.bround(per, 0).cast("bigint").alias("revenue_per_customer"))


def collapse_entity(df: DataFrame, key: str = "customer_key",
                    cols: tuple[str, ...] = ("customer_code", "name")) -> DataFrame:
    """One row per entity with each column's first non-null value in feed order, and has_name."""
    return first_non_null_per_key(df, key, list(cols)).withColumn("has_name", F.col("name").isNotNull())


def segment_key_range(entities: DataFrame, segment: str = "has_name",
                      key: str = "customer_key") -> DataFrame:
    """(segment, customers, min_key, max_key) per segment value."""
    return entities.groupBy(segment).agg(F.count(F.lit(1)).alias("customers"),
                                         F.min(key).alias("min_key"), F.max(key).alias("max_key"))


def segment_samples(entities: DataFrame, segment: str = "has_name", key: str = "customer_key",
                    n: int = 8, values: tuple = (True, False)) -> DataFrame:
    """The n entities with the smallest key in each segment, numbered 1..n.

    Each segment's cut is its own ``orderBy().limit(n)``, which keeps n rows per task before the
    merge, so a segment of any size never gathers on one task.
    """
    parts = []
    for v in values:
        top = (entities.where(F.col(segment) == F.lit(v)).orderBy(F.col(key)).limit(n)
               .select(segment, key, "customer_code"))
        parts.append(top)
    rows = union_all(parts)
    ranked = rows.withColumn("position", F.row_number().over(
        Window.partitionBy(segment).orderBy(key)).cast("int"))
    return ranked.select(segment, "position", key, "customer_code")


def row_copies(df: DataFrame, cols: tuple[str, ...] = SALES_FIELDS) -> DataFrame:
    """Distinct whole rows (nulls equal to nulls) with their number of copies."""
    return df.groupBy(*cols).agg(F.count(F.lit(1)).alias("copies"))


def counted_copies(df: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Like :func:`row_copies`, but texts not in ``keep`` are compared by their digest and left out."""
    texts = [c for c in SALES_FIELDS if c in string_columns(df) and c not in keep]
    rest = [c for c in SALES_FIELDS if c not in texts]
    return df.groupBy(*rest, text_digest(texts).alias("__texts")).agg(F.count(F.lit(1)).alias("copies")).drop("__texts")


def duplicate_summary(df: DataFrame) -> DataFrame:
    """(total_rows, distinct_rows, duplicate_rows, duplicate_pct) over the delivered fields."""
    return (counted_copies(df).agg(F.sum("copies").cast("long").alias("total_rows"),
                               F.count(F.lit(1)).alias("distinct_rows"))
            .withColumn("duplicate_rows", F.col("total_rows") - F.col("distinct_rows"))
            .withColumn("duplicate_pct", pct(F.col("duplicate_rows"), F.col("total_rows"), 1)))


def multiplicity_histogram(df: DataFrame, n: int = 10) -> DataFrame:
    """(copies, rows): how many distinct rows occur exactly ``copies`` times; the n lowest."""
    hist = counted_copies(df).groupBy("copies").agg(F.count(F.lit(1)).alias("rows"))
    return hist.orderBy("copies").limit(n)


def top_repeated_rows(df: DataFrame, n: int = 5) -> DataFrame:
    """The n most repeated whole rows: rank, copies and the 18 values; ties by the values, nulls first."""
    order = [F.desc("copies")] + [F.col(c).asc_nulls_first() for c in SALES_FIELDS]
    top = row_copies(df).orderBy(*order).limit(n)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    return ranked.select("rank", "copies", *SALES_FIELDS)


def yearly_copies(df: DataFrame) -> DataFrame:
    """(year, revenue_kept, revenue_dedup, total_rows, distinct_rows) per text year, repeats kept and removed.

    One grouping of whole rows gives both: each distinct row's amount times its copies is the kept
    revenue, the amount once is the deduplicated revenue.
    """
    copies = raw_amount(counted_copies(df, ("order_date",))).withColumn("year", last_part(strip_ws(F.col("order_date"))))
    return copies.groupBy("year").agg(
        F.sum((F.col("amount") * F.col("copies").cast("decimal(20,0)")).cast("decimal(28,4)"))
        .cast("decimal(28,4)").alias("revenue_kept"),
        F.sum("amount").cast("decimal(28,4)").alias("revenue_dedup"),
        F.sum("copies").cast("long").alias("total_rows"), F.count(F.lit(1)).alias("distinct_rows"))


def dedup_impact(df: DataFrame) -> DataFrame:
    """(year, revenue_kept, revenue_dedup): revenue per text year with repeats kept and removed."""
    return yearly_copies(df).select("year", "revenue_kept", "revenue_dedup")


def dedup_vs_forecast(impact: DataFrame, forecast_feed: DataFrame, year: int = 2023) -> DataFrame:
    """(scenario, revenue, forecast, ratio): each scenario's revenue as a multiple of one year's forecast."""
    fc = forecast_feed.where(F.col("year") == year).agg(F.sum("forecast").alias("forecast"))
    rev = impact.where(F.col("year") == year).agg(
        F.coalesce(F.sum("revenue_kept"), F.lit(0)).cast("decimal(28,4)").alias("keep"),
        F.coalesce(F.sum("revenue_dedup"), F.lit(0)).cast("decimal(28,4)").alias("dedup"))
    row = side_by_side(rev, fc)
    parts = [row.select(F.lit(s).alias("scenario"), F.col(s).alias("revenue"), "forecast")
             for s in ("keep", "dedup")]
    out = union_all(parts)
    return out.withColumn("ratio", F.bround(ratio(F.col("revenue"), F.col("forecast")), 2))


def forecast_coverage(forecast_feed: DataFrame) -> DataFrame:
    """(rows, years, countries, brands, total) of the raw forecast feed; years are few, so a set is fine."""
    return forecast_feed.agg(
        F.count(F.lit(1)).alias("rows"),
        F.sort_array(F.collect_set("year")).alias("years"),
        F.count_distinct("country_region").alias("countries"),
        F.count_distinct("brand").alias("brands"),
        F.sum("forecast").alias("total"))


def preview_rows(df: DataFrame, n: int = 5) -> DataFrame:
    """The first n rows in feed order, unchanged."""
    return df.orderBy(*FEED_ORDER).limit(n)


def date_coverage(clean: DataFrame, calendar: DataFrame) -> DataFrame:
    """(first_sale, last_sale, days_with_sales, calendar_days)."""
    sales = clean.agg(F.min("OrderDate").alias("first_sale"), F.max("OrderDate").alias("last_sale"),
                      F.count_distinct("OrderDate").alias("days_with_sales"))
    days = calendar.agg(F.count(F.lit(1)).alias("calendar_days"))
    return side_by_side(sales, days)


def ambiguous_names(customers: DataFrame, name_col: str = "Name", key: str = "CustomerKey") -> DataFrame:
    """(name, customers): non-null names held by two or more customers."""
    return (customers.where(F.col(name_col).isNotNull()).groupBy(F.col(name_col).alias("name"))
            .agg(F.count_distinct(key).alias("customers")).where(F.col("customers") > 1))


def ambiguous_cities(geography: DataFrame) -> DataFrame:
    """(city, places): city names that occur with two or more (State, CountryRegion) pairs."""
    return (geography.select("City", "State", "CountryRegion").distinct()
            .groupBy(F.col("City").alias("city")).agg(F.count(F.lit(1)).alias("places"))
            .where(F.col("places") > 1))


__all__ = ["null_profile", "distinct_profile", "feed_profile_report", "column_match_rate",
           "value_domain", "entity_null_counts", "null_pattern", "segment_summary",
           "revenue_per_customer", "collapse_entity", "segment_key_range", "segment_samples",
           "duplicate_summary", "multiplicity_histogram", "top_repeated_rows", "dedup_impact",
           "dedup_vs_forecast", "forecast_coverage", "preview_rows", "date_coverage",
           "ambiguous_names", "ambiguous_cities"]


def _first_and_latest(clean: DataFrame, key: str, value: list[str], out: str) -> DataFrame:
    """Per key whose value changes: the first and latest value in feed order and how many it had."""
    pos = F.struct(*[F.col(c) for c in FEED_ORDER])
    val = F.struct(*[F.col(c) for c in value])
    per = clean.groupBy(key).agg(
        F.min_by(val, pos).alias("__first"), F.max_by(val, pos).alias("__latest"),
        F.count_distinct(*[F.col(c) for c in value]).alias(out))
    return per.where(F.col(out) > 1)


def renamed_products(clean: DataFrame) -> DataFrame:
    """(ProductKey, first_name, latest_name, names): products whose name changed over the feed."""
    per = _first_and_latest(clean, "ProductKey", ["ProductName"], "names")
    return per.select("ProductKey", F.col("__first.ProductName").alias("first_name"),
                      F.col("__latest.ProductName").alias("latest_name"), "names")


def customer_moves(clean: DataFrame) -> DataFrame:
    """Customers seen at more than one (City, State, CountryRegion), with their first and latest place."""
    per = _first_and_latest(clean, "CustomerKey", ["City", "State", "CountryRegion"], "places")
    return per.select("CustomerKey",
                      F.col("__first.City").alias("first_city"), F.col("__first.State").alias("first_state"),
                      F.col("__first.CountryRegion").alias("first_country"),
                      F.col("__latest.City").alias("latest_city"), F.col("__latest.State").alias("latest_state"),
                      F.col("__latest.CountryRegion").alias("latest_country"), "places")


#: Attributes of which a dimension keeps one value per key: (table, key, attributes).
KEPT_ATTRIBUTES = [("dim_product", "ProductKey", ["ProductName", "Brand", "Category", "Subcategory"]),
                   ("dim_customer", "CustomerKey", ["CustomerCode", "Name", "Education", "Occupation"])]


def _conflicts(clean: DataFrame, table: str, key: str, attributes: list[str]) -> DataFrame:
    """Lines of one dimension whose own attribute isn't the one on their key's first line."""
    variants = clean.groupBy(key, *attributes).agg(
        F.min(F.struct(*FEED_ORDER)).alias("position"), F.count(F.lit(1)).alias("lines"), F.sum("SalesAmount").alias("sales"))
    kept = F.first(F.struct(*attributes)).over(Window.partitionBy(key).orderBy("position"))
    compared = variants.withColumn("kept", kept)
    own = [F.struct(F.lit(table).alias("table_name"), F.lit(a).alias("attribute"),
                    (~F.col(a).eqNullSafe(F.col(f"kept.{a}"))).alias("differs")) for a in attributes]
    per_key = (compared.select(key, "lines", "sales", F.inline(F.array(*own)))
               .groupBy("table_name", "attribute", key)
               .agg(F.sum(F.when(F.col("differs"), F.col("lines"))).alias("lines"),
                    F.sum(F.when(F.col("differs"), F.col("sales"))).alias("sales")))
    return per_key.groupBy("table_name", "attribute").agg(
        F.count("lines").alias("conflicting_keys"), F.coalesce(F.sum("lines"), F.lit(0)).alias("differing_lines"),
        F.coalesce(F.sum("sales"), F.lit(0)).cast("decimal(28,4)").alias("differing_sales"))


def attribute_conflicts(clean: DataFrame) -> DataFrame:
    """Per dimension attribute, the keys, lines and revenue that the star describes differently than delivered.

    Eight rows, also for an empty feed.  Lines are first reduced to the variants of each key, so a
    customer with a third of all lines costs a few rows.
    """
    found = union_all([_conflicts(clean, *kept) for kept in KEPT_ATTRIBUTES])
    names = clean.sparkSession.createDataFrame([(t, a) for t, _, attributes in KEPT_ATTRIBUTES for a in attributes],
                                               "table_name string, attribute string")
    return names.join(found, ["table_name", "attribute"], "left").na.fill(0)
