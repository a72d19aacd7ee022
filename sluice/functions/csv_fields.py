"""CSV line splitting and typed field checks as native column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Stands for a comma that separates fields: a line has no line feed of its own.
SEPARATOR = "\n"


def drop_trailing_cr(line: Column) -> Column:
    """The line without one trailing carriage return."""
    return F.regexp_replace(line, r"\r\z", "")


def split_csv(line: Column) -> Column:
    """Fields of a CSV line; commas inside double quotes do not split.

    A comma separates fields if an even number of quotes follows it, so of the pieces between
    quotes, counted from the end, every other one is searched for commas.
    """
    pieces = F.transform(
        F.reverse(F.split(line, '"', -1)),
        lambda piece, i: F.when(i % 2 == 0, F.translate(piece, ",", SEPARATOR)).otherwise(piece),
    )
    return F.split(F.array_join(F.reverse(pieces), '"'), SEPARATOR, -1)


def unquote(field: Column) -> Column:
    """A field without its enclosing double quotes, doubled quotes inside made single."""
    quoted = field.rlike('(?s)^".*"\\z') & (F.length(field) >= 2)
    inner = F.regexp_replace(field.substr(F.lit(2), F.length(field) - 2), '""', '"')
    return F.when(quoted, inner).otherwise(field)


def empty_to_null(field: Column) -> Column:
    return F.when(field == "", F.lit(None)).otherwise(field)


def is_integer_text(field: Column) -> Column:
    return field.rlike(r"^[+-]?[0-9]+\z")


def integer_or_empty(field: Column, bits: int = 64) -> tuple[Column, Column]:
    """(valid, value): empty gives NULL and is valid; otherwise integer text that fits."""
    target = "bigint" if bits == 64 else "int"
    value = F.when(is_integer_text(field), field.try_cast(target))
    valid = (field == "") | value.isNotNull()
    return valid, value


def decimal_or_empty(field: Column, precision: int = 7, scale: int = 2) -> tuple[Column, Column]:
    """(valid, value): empty gives NULL and is valid; otherwise a plain decimal that fits exactly."""
    shape = field.rlike(r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z")
    fraction = F.regexp_replace(F.regexp_extract(field, r"\.([0-9]*)$", 1), "0+$", "")
    value = F.when(shape & (F.length(fraction) <= scale), field.try_cast(f"decimal({precision},{scale})"))
    valid = (field == "") | value.isNotNull()
    return valid, value


def day_month_year(field: Column, pivot: int = 70) -> Column:
    """'dd-MM-yyyy', or 'dd-MM-yy' where yy >= pivot means 19yy and below it 20yy; else NULL.

    Day and month take exactly two digits, nothing surrounds the date, and the calendar date
    must exist.
    """
    pattern = r"^([0-9]{2})-([0-9]{2})-([0-9]{4}|[0-9]{2})\z"
    ok = field.rlike(pattern)
    day = F.regexp_extract(field, pattern, 1)
    month = F.regexp_extract(field, pattern, 2)
    year = F.regexp_extract(field, pattern, 3)
    full_year = F.when(
        F.length(year) == 2,
        F.when(year.cast("int") >= pivot, F.concat(F.lit("19"), year)).otherwise(F.concat(F.lit("20"), year)),
    ).otherwise(year)
    return F.when(ok, F.try_to_date(F.concat_ws("-", full_year, month, day), "yyyy-MM-dd"))


def date_or_empty(field: Column) -> tuple[Column, Column]:
    value = day_month_year(field)
    return (field == "") | value.isNotNull(), value
