"""Order-date text rules and calendar attributes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Month-first order dates, with or without zero padding (3/4/2022 and 03/04/2022).
MONTH_FIRST = "M/d/yyyy"

#: The accepted shape: one or two digits, slash, one or two digits, slash, four digits.
DATE_SHAPE = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$"


def first_part(text: Column) -> Column:
    """The text before the first '/', as an integer (null when it is not an integer)."""
    return F.split_part(text, F.lit("/"), F.lit(1)).try_cast("int")


def last_part(text: Column) -> Column:
    """The text after the last '/', as an integer; a non-integer fails under ANSI mode."""
    return F.split_part(text, F.lit("/"), F.lit(-1)).cast("int")


def try_parse_month_first(text: Column) -> Column:
    """The date named by month-first text, or null when the text has another shape or no such day."""
    return F.when(text.rlike(DATE_SHAPE), F.try_to_date(text, MONTH_FIRST))


def parse_month_first(text: Column) -> Column:
    """Strict month-first parse; under ANSI mode an impossible date raises."""
    return F.to_date(text, MONTH_FIRST)


def one_year_later(date: Column) -> Column:
    """The same day a year later; 29 February lands on 28 February."""
    return F.add_months(date, 12)


def calendar_columns(date: Column) -> list[Column]:
    """The dim_date attributes of a date column, in table order."""
    year, quarter, month = F.year(date), F.quarter(date), F.month(date)
    dow = F.weekday(date) + F.lit(1)
    return [
        F.date_format(date, "yyyyMMdd").cast("int").alias("DateKey"),
        date.alias("Date"),
        year.alias("Year"),
        quarter.alias("Quarter"),
        F.concat(F.lit("Q"), quarter.cast("string")).alias("QuarterName"),
        F.concat(year.cast("string"), F.lit("-Q"), quarter.cast("string")).alias("YearQuarter"),
        month.alias("MonthNumber"),
        F.date_format(date, "MMMM").alias("MonthName"),
        F.date_format(date, "MMM").alias("MonthShort"),
        F.date_format(date, "MMM yyyy").alias("MonthYear"),
        (year * 100 + month).alias("MonthYearSort"),
        F.date_format(date, "EEEE").alias("DayName"),
        dow.alias("DayOfWeek"),
        (dow >= 6).alias("IsWeekend"),
    ]


def iso_text(date: Column) -> Column:
    """ISO ``yyyy-MM-dd`` rendering of a date; null stays null."""
    return F.date_format(date, "yyyy-MM-dd")


def utc_date(instant: Column) -> Column:
    """The UTC calendar day of a timestamp, whatever the session's time zone."""
    return F.date_add(F.lit("1970-01-01").cast("date"), F.floor(F.unix_seconds(instant) / 86400).cast("int"))
