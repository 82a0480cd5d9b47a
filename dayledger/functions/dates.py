"""Strict calendar-date parsing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Exactly four, two and two digits, nothing before or after.
_ISO_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def iso_date(text: Column | str) -> Column:
    """Parse a strict ``yyyy-MM-dd`` calendar date; anything else is null.

    Unpadded parts, other layouts, surrounding spaces and impossible days such as
    2026-02-30 all give null rather than an error.
    """
    c = F.col(text) if isinstance(text, str) else text
    return F.when(c.rlike(_ISO_PATTERN), c.try_cast("date"))


def is_iso_date(text: Column | str) -> Column:
    """True when the text is a valid strict ``yyyy-MM-dd`` date (false for null)."""
    return F.coalesce(iso_date(text).isNotNull(), F.lit(False))
