"""Column expressions and keyed-merge building blocks."""

from akindo.functions.keyed import insert_if_absent, latest_per_key, upsert
from akindo.functions.parsing import parse_int_text, parse_iso_date, utc_day

__all__ = [
    "insert_if_absent",
    "latest_per_key",
    "parse_int_text",
    "parse_iso_date",
    "upsert",
    "utc_day",
]
