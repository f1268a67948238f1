"""Column-level functions: each takes and returns a Column and stays inside code generation."""

from tierflow.functions.dates import date_shape_ok, parse_day_first, utc_date
from tierflow.functions.money import parse_plain_price, round_cents, to_price_decimal
from tierflow.functions.partitions import decode_partition, encode_partition
from tierflow.functions.text import clean_address, clean_email, clean_name, clean_phone

__all__ = [
    "clean_address", "clean_email", "clean_name", "clean_phone",
    "date_shape_ok", "parse_day_first", "utc_date",
    "parse_plain_price", "round_cents", "to_price_decimal",
    
    "decode_partition", "encode_partition",
]
