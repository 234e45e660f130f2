"""Parsing of raw ledger and climate text into typed values.

Everything here is a built-in Spark expression, so it stays inside whole-stage
code generation.  Text that does not fit a rule becomes NULL rather than
raising, since ANSI casts would otherwise fail the whole job on one bad field.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Whole-number text, optionally signed.
INTEGER_TEXT = r"^[+-]?[0-9]+$"
# Plain decimal notation, optionally signed: 7028, 7028.0, .5 (no exponent).
DECIMAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"
# Digits with an optional all-zero fraction (7028, 7028.0, 7028.) and a bare zero fraction (.0).
WHOLE_DECIMAL_TEXT = r"^[+-]?[0-9]+(\.0*)?$"
ZERO_FRACTION_TEXT = r"^[+-]?\.0+$"
# Month-first ledger clock text: M/D/YYYY H:MM.
MONTH_FIRST_TIME = r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4}) ([0-9]{1,2}):([0-9]{2})$"
# ISO ledger clock text: YYYY-MM-DD HH:MM, optionally :SS and a fraction.
ISO_TIME = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,6})?)?$"

WHITE_SPACE = " \t\n\r\x0b\x0c"


def strip_ws(col: Column) -> Column:
    """Remove surrounding white space (spaces, tabs, line breaks)."""
    return F.btrim(col, F.lit(WHITE_SPACE))


def integer_text(col: Column, dtype: str = "int") -> Column:
    """Integer text to ``dtype``; anything else (or out of range) is NULL."""
    text = strip_ws(col)
    return F.when(text.rlike(INTEGER_TEXT), text.try_cast(dtype))


def whole_number_id(col: Column) -> Column:
    """Numeric text with a whole value (7028 or 7028.0) to INT, else NULL.

    A whole value is digits with an optional all-zero fraction; the fraction
    is cut off and the rest cast, so no decimal arithmetic runs per row.
    """
    text = strip_ws(col)
    integral = F.when(text.rlike(WHOLE_DECIMAL_TEXT), F.regexp_replace(text, r"\.0*$", ""))
    zero = F.when(text.rlike(ZERO_FRACTION_TEXT), F.lit("0"))
    return F.coalesce(integral, zero).try_cast("int")


def decimal_text(col: Column, dtype: str) -> Column:
    """Plain decimal text to the given numeric type; empty or other text is NULL."""
    text = strip_ws(col)
    return F.when(text.rlike(DECIMAL_TEXT), text.try_cast(dtype))


def ledger_time(col: Column) -> Column:
    """Ledger clock text to TIMESTAMP_NTZ, read as wall clock without a zone.

    Accepts ``M/D/YYYY H:MM`` and ``YYYY-MM-DD HH:MM[:SS[.ffffff]]``.  Month-first
    text is rewritten to ISO order and cast, so no session time zone is involved
    and times inside a spring-forward gap keep their face value.  Impossible
    dates and any other text give NULL.
    """
    text = strip_ws(col)
    # Unpadded month, day and hour are fine for the cast once the text is in ISO order.
    iso_from_month_first = F.regexp_replace(text, MONTH_FIRST_TIME, "$3-$1-$2 $4:$5:00")
    iso = F.when(text.rlike(MONTH_FIRST_TIME), iso_from_month_first).when(text.rlike(ISO_TIME), text)
    return iso.try_cast("timestamp_ntz")


def climate_time(col: Column) -> Column:
    """Climate pull clock text ``YYYY-MM-DD HH:MM`` to TIMESTAMP_NTZ, else NULL."""
    text = strip_ws(col)
    return F.when(text.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}$"), text.try_cast("timestamp_ntz"))
