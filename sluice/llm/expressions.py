"""Column expressions that several operators share."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def bound(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is worked out once for each row, however often ``body`` uses it.

    The optimizer may put a column's definition wherever the column is used, also inside a lambda,
    where it would run again for every element.
    """
    return F.transform(F.array(value), body)[0]


def blank_separated(text: Column) -> Column:
    """The words of a text: runs without ASCII white space."""
    return F.filter(F.split(text, r"[\x20\x09-\x0D]+"), lambda w: w != "")
