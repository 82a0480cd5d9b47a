"""Number formatting and rounding that stays inside whole-stage codegen."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


# Shift applied away from zero before rounding.  A mean or sum of decimal data
# that is exactly a rounding midpoint can come out of floating-point arithmetic
# a few ulps below it; the shift, far smaller than any real difference between
# values, makes such halves round away from zero as their exact value does.
MIDPOINT_SHIFT = 5e-10


def round_half_away(c: Column, places: int = 2) -> Column:
    """Round to ``places`` decimals, halves away from zero; NaN and null pass through."""
    return F.round(c + F.signum(c) * F.lit(MIDPOINT_SHIFT), places)


def percent_text(ratio: Column) -> Column:
    """A ratio as a percentage with one decimal, e.g. 0.0625 -> '6.2'.

    The ratio is multiplied by 100 in doubles and printed from its exact binary
    value with halves to even, as Python's ``{:.1%}`` does.
    """
    return F.format_number(ratio * F.lit(100.0), 1)


def shortest_float_text(c: Column) -> Column:
    """The shortest decimal text that reads back as the same double.

    Plain notation for exponents -4..15 and scientific notation (``1e-05``,
    ``1e+16``) outside, as Python prints floats.  Spark's own cast switches to
    ``4.0E-4`` style already below 1e-3, so those cases are rebuilt from the
    mantissa digits and the exponent.  The digits are the JVM's: on Java 17 a
    few large-magnitude values print with one digit more than needed (still
    reading back as the same double); coordinates and other values with up to
    about twelve significant digits print exactly as Python prints them.
    """
    s = c.cast("string")
    mantissa = F.regexp_extract(s, r"^(-?)([0-9])\.([0-9]+)E(-?[0-9]+)$", 0)
    sign = F.regexp_extract(s, r"^(-?)([0-9])\.([0-9]+)E(-?[0-9]+)$", 1)
    lead = F.regexp_extract(s, r"^(-?)([0-9])\.([0-9]+)E(-?[0-9]+)$", 2)
    frac = F.regexp_replace(
        F.regexp_extract(s, r"^(-?)([0-9])\.([0-9]+)E(-?[0-9]+)$", 3), r"0+$", ""
    )
    exp = F.regexp_extract(s, r"^(-?)([0-9])\.([0-9]+)E(-?[0-9]+)$", 4).cast("int")
    digits = F.concat(lead, frac)
    n_digits = F.length(digits)
    # Plain form for exponents -4..15: shift the decimal point through the digits.
    plain_small = F.concat(sign, F.lit("0."), F.repeat(F.lit("0"), -exp - 1), digits)
    point = exp + 1
    plain_large = F.concat(
        sign,
        F.rpad(digits, F.greatest(point, n_digits), "0").substr(F.lit(1), point),
        F.lit("."),
        F.when(n_digits > point, digits.substr(point + 1, F.lit(1000))).otherwise(F.lit("0")),
    )
    sci = F.concat(
        sign,
        lead,
        F.when(F.length(frac) > 0, F.concat(F.lit("."), frac)).otherwise(F.lit("")),
        F.lit("e"),
        F.when(exp < 0, F.lit("-")).otherwise(F.lit("+")),
        # At least two exponent digits, never truncated (lpad would cut 100 to 10).
        F.when(F.abs(exp) < 10, F.concat(F.lit("0"), F.abs(exp).cast("string")))
        .otherwise(F.abs(exp).cast("string")),
    )
    rebuilt = (
        F.when((exp >= -4) & (exp < 0), plain_small)
        .when((exp >= 0) & (exp < 16), plain_large)
        .otherwise(sci)
    )
    return (
        F.when(c.isNull(), F.lit(None).cast("string"))
        .when(F.isnan(c), F.lit("nan"))
        .when(c == F.lit(float("inf")), F.lit("inf"))
        .when(c == F.lit(float("-inf")), F.lit("-inf"))
        .when(mantissa != "", rebuilt)
        .otherwise(s)
    )
