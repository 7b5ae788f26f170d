"""Customer rules: type from the code, fallbacks for missing attributes, display labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from starwright.schema import BUSINESS, INDIVIDUAL

#: A business code: C then S, either letter in either case, then only Unicode decimal digits.
BUSINESS_CODE = r"(?U)^[Cc][Ss]\d+\z"

#: Fallbacks for a missing education or occupation, by customer type.
NOT_APPLICABLE = "Not Applicable"
UNKNOWN = "Unknown"


def customer_type(code: Column) -> Column:
    """'Business Account' or 'Individual' from the (trimmed) code; null code gives null."""
    is_business = code.rlike(BUSINESS_CODE)
    return F.when(is_business, F.lit(BUSINESS)).when(code.isNotNull(), F.lit(INDIVIDUAL))


def contextual_fill(value: Column, ctype: Column) -> Column:
    """Keep a present value; a null becomes 'Not Applicable' for a business, 'Unknown' otherwise."""
    return F.coalesce(value, F.when(ctype == BUSINESS, F.lit(NOT_APPLICABLE))
                      .when(ctype.isNotNull(), F.lit(UNKNOWN)))


def customer_label(code: Column, name: Column, ctype: Column, name_holders: Column) -> Column:
    """Display label; the first rule that applies wins.

    Business accounts show 'Business <code>', nameless customers 'Unknown <code>', a name held by
    several customers '<name> (<code>)', and any other customer the name itself.
    """
    return (F.when(ctype == BUSINESS, F.concat(F.lit("Business "), code))
            .when(name.isNull(), F.concat(F.lit("Unknown "), code))
            .when(name_holders > 1, F.concat(name, F.lit(" ("), code, F.lit(")")))
            .otherwise(name))
