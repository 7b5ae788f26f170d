"""A small hand-made feed whose expected results are known.

Made up for the tests: seven customers (namesakes, a nameless person, a person named only on a
later line, two business accounts with codes in either case), two products (one brand padded with
spaces), eleven order lines over 2008 and 2009 (a leap day, a padded date, three identical lines)
and five forecast submissions, two of which land in the same cell once trimmed.
"""

from __future__ import annotations

import datetime as dt

from starwright.schema import FORECAST_FEED_SCHEMA, SALES_FEED_SCHEMA

PRODUCTS = {
    1: ("Fridge A1 White", " Acme ", "Home", "Fridges"),
    2: ("Laptop B2 Black", "Bolt", "Computers", "Laptops"),
}

CUSTOMERS = {
    1: ("11001", "Ann Lee", "College", "Clerical", "Columbus", "Ohio", "United States", "North America"),
    2: ("11002", "Ann Lee", None, "Manual", "Columbus", "Georgia", "United States", "North America"),
    3: ("11003", None, None, None, "Saarbrücken", "Saar", "Germany", "Europe"),
    4: ("11004", "Bo Chen", "College", "Manual", "Columbus", "Ohio", "United States", "North America"),
    5: ("11005", "Di Roy", "School", "Clerical", "Columbus", "Ohio", "United States", "North America"),
    900: ("CS7", None, None, None, "Columbus", "Ohio", "United States", "North America"),
    901: ("cs8", None, None, None, "Saarbrücken", "Saar", "Germany", "Europe"),
}

#: (line, order date text, product, customer, quantity, net price)
LINES = [
    (1, "1/2/2008", 1, 1, 1, 100.0),
    (2, "2/29/2008", 2, 2, 2, 50.125),
    (3, "02/28/2009", 2, 2, 1, 50.125),
    (4, "3/1/2009", 1, 900, 3, 90.0),
    (5, "3/1/2009", 1, 900, 3, 90.0),
    (6, "3/1/2009", 1, 900, 3, 90.0),
    (7, "12/31/2009", 2, 901, 4, 25.0),
    (8, "6/15/2008", 1, 3, 1, 100.0),
    (9, "7/4/2009", 1, 4, 1, 100.0),
    (10, "7/5/2009", 2, 4, 1, 49.875),
    (11, "1/2/2008", 2, 5, 1, 99.75),
]

FORECAST = [
    (2009, "United States", "Acme", 600.0),
    (2009, " United States", "Acme ", 200.0),
    (2009, "United States", "Bolt", 125.0),
    (2009, "Germany", "Bolt", 50.0),
    (2009, "Germany", "Acme", 25.0),
]

LOADED = dt.datetime(2010, 1, 5, 3, 0, 0)


def sales_rows(lines=LINES, unnamed_lines=(9,), changes=None):
    """Rows of the sales feed; ``changes`` maps a line to column overrides."""
    rows = []
    for line, date, pk, ck, qty, price in lines:
        name, brand, cat, sub = PRODUCTS[pk]
        code, person, edu, occ, city, state, country, continent = CUSTOMERS[ck]
        if line in unnamed_lines:
            person = None
        row = {"batch_id": 1, "line_no": line, "loaded_at": LOADED, "product_key": pk,
               "product_name": name, "brand": brand, "category": cat, "subcategory": sub,
               "color": sub, "customer_key": ck, "customer_code": code, "name": person,
               "education": edu, "occupation": occ, "city": city, "state": state,
               "country_region": country, "continent": continent, "order_date": date,
               "quantity": qty, "net_price": price}
        row.update((changes or {}).get(line, {}))
        rows.append(tuple(row[f.name] for f in SALES_FEED_SCHEMA.fields))
    return rows


def sales_feed(spark, **kwargs):
    return spark.createDataFrame(sales_rows(**kwargs), SALES_FEED_SCHEMA)


def forecast_feed(spark, rows=FORECAST):
    return spark.createDataFrame([(9000, *r) for r in rows], FORECAST_FEED_SCHEMA)
