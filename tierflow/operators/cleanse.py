"""Customer cleansing: repair contact fields, then drop rows without a usable name."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierflow.functions import clean_address, clean_email, clean_name, clean_phone
from tierflow.schemas import MISSING_NAME


def cleanse_customer_fields(df: DataFrame) -> DataFrame:
    """Repair address, name, email and phone in one projection; no rows are dropped."""
    return df.withColumns(
        {
            "address": clean_address("address"),
            "customer_name": clean_name("customer_name"),
            "email": clean_email("email"),
            "phone": clean_phone("phone"),
        }
    )


def drop_missing_names(df: DataFrame, name_col: str = "customer_name") -> DataFrame:
    """Drop rows whose (already cleaned) name is NULL or exactly ``NaN``; empty names stay."""
    c = F.col(name_col)
    return df.where(c.isNotNull() & (c != F.lit(MISSING_NAME)))


def cleanse_customers(df: DataFrame) -> DataFrame:
    """Cleanse the contact fields, then drop missing names, ready for the Type 2 merge."""
    return drop_missing_names(cleanse_customer_fields(df))
