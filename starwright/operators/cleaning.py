"""Cleaning the raw sales feed: trimming, date guards and parsing, amounts and customer types.

The guards are Spark actions.  They are folded into one aggregate over the trimmed feed
(:func:`feed_checks`), so the job scans the checked columns once and fails before any strict
parse, with a message that names the broken rule.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starwright.functions.customers import customer_type
from starwright.functions.dates import (first_part, iso_text, last_part, parse_month_first,
                                        try_parse_month_first)
from starwright.functions.money import line_amount, money
from starwright.functions.text import strip_ws
from starwright.schema import CLEAN_NAMES


class FeedGuardError(ValueError):
    """The feed breaks a rule that must hold before it can be cleaned."""


def string_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]


def trim_text_columns(df: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """Strip outer whitespace of every kind from every string column (or from ``cols``).

    Columns keep their names, order and types; nulls stay null and all-blank text becomes ''.
    """
    targets = cols if cols is not None else string_columns(df)
    return df.withColumns({c: strip_ws(F.col(c)) for c in targets})


@dataclass(frozen=True)
class FeedChecks:
    """The result of the one-pass guard aggregate over a trimmed sales feed."""

    rows: int
    max_first_part: int | None
    null_dates: int
    bad_first_parts: int
    bad_dates: int
    first_date: object
    last_date: object
    color_differs: int | None = None
    null_places: int | None = None

    def raise_for_dates(self) -> None:
        """Fail on a day-first file, a missing date, or text that is not a real month-first date."""
        if self.null_dates:
            raise FeedGuardError(f"{self.null_dates} order dates are null")
        if self.bad_first_parts:
            raise FeedGuardError(f"{self.bad_first_parts} order dates do not start with an integer")
        if self.max_first_part is not None and self.max_first_part > 12:
            raise FeedGuardError(
                f"order dates look day-first: a first part reaches {self.max_first_part}")
        if self.bad_dates:
            raise FeedGuardError(f"{self.bad_dates} order dates are not real month-first dates")


def _check_inputs(date: Column, color: str | None, twin: str | None,
                  places: list[str] | None) -> list[Column]:
    """Each value the guards need, computed once per row (trim, first part, parse)."""
    cols = [date.alias("__d")]
    cols.append(first_part(F.col("__d")).alias("__first"))
    cols.append(try_parse_month_first(F.col("__d")).alias("__parsed"))
    if color and twin:
        cols.append(F.coalesce(F.col(color) == F.col(twin), F.lit(False)).alias("__same"))
    if places:
        missing = F.lit(False)
        for c in places:
            missing = missing | F.col(c).isNull()
        cols.append(missing.alias("__missing"))
    return cols


def _check_aggregates(color: bool, places: bool) -> list[Column]:
    d, first, parsed = F.col("__d"), F.col("__first"), F.col("__parsed")
    cols = [
        F.count(F.lit(1)).alias("rows"),
        F.max(first).alias("max_first_part"),
        F.count_if(d.isNull()).alias("null_dates"),
        F.count_if(d.isNotNull() & first.isNull()).alias("bad_first_parts"),
        F.count_if(d.isNotNull() & parsed.isNull()).alias("bad_dates"),
        F.min(parsed).alias("first_date"),
        F.max(parsed).alias("last_date"),
    ]
    if color:
        cols.append(F.count_if(~F.col("__same")).alias("color_differs"))
    if places:
        cols.append(F.count_if(F.col("__missing")).alias("null_places"))
    return cols


def feed_checks(trimmed: DataFrame, date_col: str = "order_date", color: str | None = None,
                twin: str | None = None, places: list[str] | None = None) -> FeedChecks:
    """Run every feed guard in one aggregate (one action, one scan of the named columns).

    The per-row values are projected first so the trim and the parse run once per row, not once
    per aggregate that uses them.
    """
    inputs = trimmed.select(*_check_inputs(F.col(date_col), color, twin, places))
    row = inputs.agg(*_check_aggregates(bool(color and twin), bool(places))).first()
    return FeedChecks(**row.asDict())


def date_order_guard(df: DataFrame, date_col: str = "order_date") -> FeedChecks:
    """Prove the dates are not day-first before any parse; raises :class:`FeedGuardError` if they are.

    Passing does not prove month-first order, it only rules out day-first order.
    """
    checks = feed_checks(df.select(strip_ws(F.col(date_col)).alias(date_col)), date_col)
    if checks.null_dates:
        raise FeedGuardError(f"{checks.null_dates} order dates are null")
    if checks.bad_first_parts:
        raise FeedGuardError(f"{checks.bad_first_parts} order dates do not start with an integer")
    if checks.max_first_part is not None and checks.max_first_part > 12:
        raise FeedGuardError(f"order dates look day-first: a first part reaches {checks.max_first_part}")
    return checks


def parse_order_date(df: DataFrame, date_col: str = "order_date", out: str = "OrderDate",
                     checked: bool = False) -> DataFrame:
    """Replace month-first date text by a date, failing on nulls, other shapes or impossible days.

    ``checked`` says the guards already ran on this feed (as :func:`clean_sales` does).
    """
    text = strip_ws(F.col(date_col))
    if not checked:
        feed_checks(df.select(text.alias(date_col)), date_col).raise_for_dates()
    return df.withColumn(out, parse_month_first(text))


def drop_redundant_column(trimmed: DataFrame, col: str = "color", twin: str = "subcategory"
                          ) -> tuple[DataFrame, DataFrame]:
    """Drop ``col`` and report whether it equalled ``twin`` on every row (null never equals).

    Returns the feed without the column and a one-row report (identical, differing_rows, rows).
    The drop happens whatever the answer.
    """
    same = F.coalesce(F.col(col) == F.col(twin), F.lit(False))
    report = trimmed.agg(F.count_if(~same).alias("differing_rows"),
                         F.count(F.lit(1)).alias("rows"))
    report = report.select((F.col("differing_rows") == 0).alias("identical"), "differing_rows", "rows")
    return trimmed.drop(col), report


def derive_sales_amount(df: DataFrame, qty: str = "quantity", price: str = "net_price") -> DataFrame:
    """Add Quantity (int), NetPrice (half-even at 4 places) and SalesAmount = Quantity × NetPrice."""
    return df.withColumns({
        "Quantity": F.col(qty).cast("int"),
        "NetPrice": money(F.col(price)),
    }).withColumn("SalesAmount", line_amount(F.col("Quantity"), F.col("NetPrice")))


def classify_customer_type(df: DataFrame, code_col: str = "CustomerCode",
                           out: str = "CustomerType") -> DataFrame:
    """Add the customer type read from the (trimmed) customer code."""
    return df.withColumn(out, customer_type(F.col(code_col)))


def presence_flag(df: DataFrame, col: str = "name", out: str = "has_name") -> DataFrame:
    """Add a flag that is true where ``col`` is not null (blank text counts as present)."""
    return df.withColumn(out, F.col(col).isNotNull())


def year_from_date_text(df: DataFrame, col: str = "order_date", out: str = "year") -> DataFrame:
    """Add the integer after the last '/' of the date text; a non-integer fails the job."""
    return df.withColumn(out, last_part(strip_ws(F.col(col))))


def iso_date_columns(df: DataFrame) -> DataFrame:
    """Render every date column as yyyy-MM-dd text, for export."""
    return df.withColumns({f.name: iso_text(F.col(f.name)) for f in df.schema.fields
                           if isinstance(f.dataType, T.DateType)})


#: Column order of the cleaned feed.
CLEAN_COLUMNS = ["batch_id", "line_no", "loaded_at", "ProductKey", "ProductName", "Brand",
                 "Category", "Subcategory", "CustomerKey", "CustomerCode", "Name", "Education",
                 "Occupation", "City", "State", "CountryRegion", "Continent", "OrderDate",
                 "Quantity", "NetPrice", "SalesAmount", "CustomerType"]


def project_rename(df: DataFrame, mapping: dict[str, str], keep_others: bool = True) -> DataFrame:
    """Rename columns by ``mapping`` (old -> new); with ``keep_others=False`` select only those."""
    if keep_others:
        return df.withColumnsRenamed(mapping)
    return df.select(*[F.col(old).alias(new) for old, new in mapping.items()])


def filter_rows(df: DataFrame, predicate: Column | str) -> DataFrame:
    """Keep the rows where ``predicate`` holds (a Column or a SQL condition)."""
    return df.where(predicate)


def sort_rows(df: DataFrame, *keys: str) -> DataFrame:
    """Ascending sort on the keys, text by code point, nulls last."""
    return df.orderBy(*[F.col(k).asc_nulls_last() for k in keys])


def clean_rows(trimmed: DataFrame) -> DataFrame:
    """The typed clean order lines of a trimmed feed whose guards have passed (lazy, no action)."""
    renamed = project_rename(trimmed, {raw: clean for raw, clean in CLEAN_NAMES.items()
                                       if raw not in ("order_date", "quantity", "net_price")})
    typed = derive_sales_amount(renamed).withColumn("OrderDate",
                                                     parse_month_first(F.col("order_date")))
    typed = classify_customer_type(typed)
    return typed.select(*CLEAN_COLUMNS)


def clean_sales(feed: DataFrame) -> tuple[DataFrame, FeedChecks]:
    """Clean the raw sales feed, guarding first.

    One aggregate checks the dates (day-first, nulls, impossible days), compares the colour field
    with subcategory, and counts rows without a full place; then the cleaned rows are returned
    lazily with ``color`` dropped.  Repeated rows are kept.
    """
    trimmed = trim_text_columns(feed)
    checks = feed_checks(trimmed, "order_date", "color", "subcategory",
                         ["city", "state", "country_region"])
    checks.raise_for_dates()
    return clean_rows(trimmed.drop("color")), checks


def clean_sales_to(feed: DataFrame, path: str) -> tuple[DataFrame, FeedChecks]:
    """Clean the raw sales feed into Parquet at ``path`` in one pass, guarding on the way.

    The guard aggregates are observed while the rows are written (``DataFrame.observe``), so the
    feed is read, trimmed and parsed once for both.  Dates are parsed leniently during that pass;
    if any guard fires the written folder (made by this call) is removed and the error raised, so
    no cleaned output survives a failed guard.  The cleaned table is returned read back from
    ``path``: later dimension and fact passes read its columns instead of re-cleaning the feed.
    """
    from pyspark.sql import Observation

    from starwright.sources.sinks import remove_own_folder

    trimmed = trim_text_columns(feed)
    inputs = trimmed.select("*", *_check_inputs(F.col("order_date"), "color", "subcategory",
                                                ["city", "state", "country_region"]))
    observation = Observation("feed_checks")
    observed = inputs.observe(observation, *_check_aggregates(True, True))
    renamed = project_rename(observed.drop("color"),
                             {raw: clean for raw, clean in CLEAN_NAMES.items()
                              if raw not in ("order_date", "quantity", "net_price")})
    typed = classify_customer_type(derive_sales_amount(renamed).withColumn("OrderDate", F.col("__parsed")))
    typed.select(*CLEAN_COLUMNS).write.mode("overwrite").parquet(path)
    checks = FeedChecks(**observation.get)
    try:
        checks.raise_for_dates()
    except FeedGuardError:
        remove_own_folder(feed.sparkSession, path)
        raise
    return feed.sparkSession.read.parquet(path), checks
