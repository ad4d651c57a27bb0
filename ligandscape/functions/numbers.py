"""Number parsing that follows the rules of a text report reader.

A token is a number when a decimal float literal would accept it: optional
sign, digits with optional single underscores between them, optional fraction
and exponent, or the words inf, infinity and nan in any case.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_DIGITS = r"\d(?:_?\d)*"
_EXP = rf"(?:[eE][+-]?{_DIGITS})"
NUMBER_PATTERN = (
    rf"^[+-]?(?:(?:{_DIGITS})?\.{_DIGITS}{_EXP}?|{_DIGITS}\.?{_EXP}?|(?i:inf|infinity|nan))$"
)


def is_number(token: Column) -> Column:
    """True when ``token`` is a float literal; false for null."""
    return F.coalesce(token.rlike(NUMBER_PATTERN), F.lit(False))


def to_number(token: Column) -> Column:
    """Parse a float literal into a double; null when it is not one."""
    return F.when(is_number(token), F.regexp_replace(token, "_", "").try_cast("double"))
