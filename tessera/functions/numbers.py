"""Numeric parsing expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number: optional sign, digits with an optional fraction (or a
# bare fraction), and an optional exponent.
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_decimal(text) -> Column:
    """The number written in ``text`` (surrounding white space trimmed), else null."""
    trimmed = F.regexp_replace(_col(text), r"^\s+|\s+$", "")
    return F.when(trimmed.rlike(DECIMAL_PATTERN), trimmed.try_cast("double"))


def to_double_or_default(text, default: float = 0.0) -> Column:
    """Like ``parse_decimal`` but text that does not parse gives ``default``."""
    return F.coalesce(parse_decimal(text), F.lit(default))
