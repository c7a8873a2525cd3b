"""Column expressions shared by the models. All are built-in Spark expressions,
so they run inside whole-stage code generation with no Python per row."""

from growthlens.functions.dates import (
    days_between,
    month_label,
    month_offset,
    month_start,
    seconds_between,
    to_utc_day,
    week_label,
    week_start,
)
from growthlens.functions.json import json_scalar, parse_properties
from growthlens.functions.numbers import parse_amount_text, tagged_number, tagged_number_of

__all__ = [
    "days_between",
    "json_scalar",
    "month_label",
    "month_offset",
    "month_start",
    "parse_amount_text",
    "parse_properties",
    "seconds_between",
    "tagged_number",
    "tagged_number_of",
    "to_utc_day",
    "week_label",
    "week_start",
]
