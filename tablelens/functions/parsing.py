"""Strict typing of text fields, the way a delimited text table reads them."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An optional minus sign followed by ASCII digits, nothing else (no spaces, no '+').
STRICT_INT_PATTERN = r"\A-?[0-9]+\z"


def strict_int(field: Column) -> Column:
    """INT value of ``field``, or NULL unless it is ``-?[0-9]+`` and fits in INT."""
    return F.when(field.rlike(STRICT_INT_PATTERN), field.try_cast("int"))


def is_strict_int(field: Column) -> Column:
    """True when ``field`` is ``-?[0-9]+`` and its value fits in INT."""
    return field.rlike(STRICT_INT_PATTERN) & field.try_cast("int").isNotNull()
