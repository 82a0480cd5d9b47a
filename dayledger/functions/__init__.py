"""Column expressions shared by the operators; all are Spark built-ins."""

from dayledger.functions.dates import iso_date, is_iso_date
from dayledger.functions.numbers import percent_text, round_half_away, shortest_float_text
from dayledger.functions.ranking import with_position

__all__ = [
    "iso_date",
    "is_iso_date",
    "percent_text",
    "round_half_away",
    "shortest_float_text",
    "with_position",
]
