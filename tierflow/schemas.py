"""Table schemas of the three layers and the sentinel values of the data contract."""

from __future__ import annotations

import re

from pyspark.sql import types as T

# Sentinels the tables carry: the attribute of an unmatched dimension lookup, the phone that
# cannot be formatted, the text a spreadsheet tool writes for a blank name, and the end of an
# open Type 2 interval (2099-12-31 23:59:59 UTC, as seconds since the epoch).
UNKNOWN = "unknown"
INVALID_PHONE = "Invalid phone"
MISSING_NAME = "NaN"
OPEN_VALID_TO_EPOCH_SECONDS = 4102444799


_SIMPLE_TYPES = {
    "string": T.StringType(), "int": T.IntegerType(), "bigint": T.LongType(),
    "float": T.FloatType(), "double": T.DoubleType(), "date": T.DateType(),
    "timestamp": T.TimestampType(), "boolean": T.BooleanType(),
}


def _schema(spec: str) -> T.StructType:
    """All-nullable StructType from ``name type, ...`` (flat types and ``decimal(p,s)`` only)."""
    fields = []
    for name, typ in re.findall(r"(\w+)\s+(decimal\(\d+,\d+\)|\w+)", spec):
        m = re.fullmatch(r"decimal\((\d+),(\d+)\)", typ)
        dtype = T.DecimalType(int(m.group(1)), int(m.group(2))) if m else _SIMPLE_TYPES[typ]
        fields.append(T.StructField(name, dtype, True))
    return T.StructType(fields)


BRONZE_PRODUCTS = _schema(
    "product_id string, category string, sub_category string, product_name string, "
    "state string, price_per_product float"
)
PRODUCT_ATTRIBUTES = ["category", "sub_category", "product_name", "state", "price_per_product"]

BRONZE_CUSTOMERS = _schema(
    "customer_id string, customer_name string, email string, phone string, address string, "
    "segment string, country string, city string, state string, postal_code int, region string"
)
# The ten customer columns a Type 2 version tracks, in declared order.
CUSTOMER_TRACKED = [
    "customer_name", "email", "phone", "address", "segment",
    "country", "city", "state", "postal_code", "region",
]
CUSTOMER_COLUMNS = ["customer_id"] + CUSTOMER_TRACKED

BRONZE_ORDERS = _schema(
    "customer_id string, discount double, order_date string, order_id string, price double, "
    "product_id string, profit double, quantity bigint, row_id bigint, ship_date string, "
    "ship_mode string"
)
ORDER_COLUMNS = BRONZE_ORDERS.fieldNames()

# Key names of an order landing document, in the order a landing file lists them.
ORDER_SOURCE_KEYS = [
    "Row ID", "Order ID", "Order Date", "Ship Date", "Ship Mode", "Customer ID",
    "Product ID", "Quantity", "Price", "Discount", "Profit",
]

SILVER_PRODUCTS = _schema(
    "product_id string, category string, sub_category string, product_name string, "
    "state string, price_per_product decimal(10,2), last_updated_timestamp timestamp"
)

SILVER_CUSTOMERS = _schema(
    "customer_id string, customer_name string, email string, phone string, address string, "
    "segment string, country string, city string, state string, postal_code int, "
    "region string, valid_from timestamp, valid_to timestamp, is_current int"
)

ENRICHED_ORDERS = _schema(
    "customer_id string, discount double, order_date string, order_id string, price double, "
    "product_id string, profit double, quantity bigint, row_id bigint, ship_date string, "
    "ship_mode string, product_category string, product_sub_category string, "
    "customer_name string, customer_country string"
)
ENRICHED_ATTRIBUTES = ["product_category", "product_sub_category", "customer_name", "customer_country"]

SILVER_ORDERS = _schema(
    "customer_id string, discount double, order_date date, order_id string, price double, "
    "product_id string, profit decimal(20,2), quantity bigint, row_id bigint, ship_date date, "
    "ship_mode string, product_category string, product_sub_category string, "
    "customer_name string, customer_country string, record_creation_timestamp timestamp"
)

GOLD_PROFIT = _schema(
    "year int, product_category string, product_sub_category string, customer_name string, "
    "total_profit decimal(20,2)"
)
GOLD_KEYS = ["year", "product_category", "product_sub_category", "customer_name"]
