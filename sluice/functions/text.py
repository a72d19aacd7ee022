"""Text helpers that stay inside Spark's native expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ASCII white space: space, tab, line feed, carriage return, vertical tab, form feed.
ASCII_SPACE = " \t\n\r\x0b\x0c"

# Optional sign, then digits with an optional fraction, or a bare fraction.
LENIENT_NUMBER = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)\z"
# The sign and whole-number digits at the front of such text.
WHOLE_PART = r"^[+-]?[0-9]*"

INT32_MIN = -(2**31)
INT32_MAX = 2**31 - 1


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utf8_text(c: Column | str) -> Column:
    """Bytes decoded as UTF-8, each invalid sequence replaced by U+FFFD; NULL stays NULL."""
    return F.make_valid_utf8(_col(c).cast("string"))


def ascii_trim(c: Column | str) -> Column:
    """Trim ASCII white space (not Unicode spaces) from both ends."""
    return F.btrim(_col(c), F.lit(ASCII_SPACE))


def unicode_trim(c: Column | str) -> Column:
    """Trim Unicode white space (tabs, line breaks, no-break spaces included) from both ends."""
    return F.regexp_replace(_col(c), r"(?U)^\s+|\s+$", "")


def is_lenient_number(text: Column) -> Column:
    """Sign, digits and an optional fraction, with at least one digit ('7.', '.5' pass; '.' fails)."""
    return text.rlike(LENIENT_NUMBER)


def lenient_int(c: Column | str) -> Column:
    """Read text as a 32-bit integer the forgiving way, returned as BIGINT.

    Trim ASCII white space; accept an optional sign and ASCII digits with an optional fraction;
    truncate toward zero; the result must fit 32 bits. Anything else ('x', '1e2', '0x1F', '',
    non-ASCII digits, out-of-range numbers, NULL) is NULL.
    """
    text = ascii_trim(_col(c))
    whole = F.regexp_extract(text, WHOLE_PART, 0)
    # '.5' and '-.5' have no whole digits: they truncate to zero.
    value = F.when(whole.rlike("[0-9]$"), whole.try_cast("bigint")).otherwise(F.lit(0).cast("bigint"))
    return F.when(
        is_lenient_number(text) & value.between(INT32_MIN, INT32_MAX), value
    ).cast("bigint")


def lenient_int_reason(c: Column | str) -> Column:
    """Why a value is not a lenient integer: 'null', 'empty', 'range', 'format', or NULL if it is."""
    raw = _col(c)
    text = ascii_trim(raw)
    return (
        F.when(raw.isNull(), F.lit("null"))
        .when(text == "", F.lit("empty"))
        .when(lenient_int(raw).isNotNull(), F.lit(None).cast("string"))
        .when(is_lenient_number(text), F.lit("range"))
        .otherwise(F.lit("format"))
    )


def utc_wallclock(ts: Column | str) -> Column:
    """The timestamp shifted so that rendering it in the session zone shows UTC wall-clock time."""
    return F.to_utc_timestamp(_col(ts), F.current_timezone())


def utc_text(ts: Column | str) -> Column:
    """'yyyy-MM-dd HH:mm:ss[.ffffff]' in UTC with trailing zero fractions dropped."""
    return utc_wallclock(ts).cast("timestamp_ntz").cast("string")
