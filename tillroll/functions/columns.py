"""Predicates, rounding and ratio expressions used across the reports.

Money stays decimal end to end: sums of ``decimal(12,2)`` are exact, and
``round`` on a decimal rounds half away from zero, which is the rounding the
reports promise. Ratios divide decimals, whose quotient keeps at least twelve
places before the final rounding.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillroll.schema import DEAD_STATUSES

# Output types of rounded money and of rounded fractions.
MONEY = "decimal(38,2)"
FRACTION = "decimal(38,6)"


def is_live(status: Column | str = "status") -> Column:
    """A live order: status present and not exactly Cancelled or Returned.

    ``NOT IN`` is NULL for a NULL status, so such orders drop out as well.
    """
    col = F.col(status) if isinstance(status, str) else status
    return col.isNotNull() & ~col.isin(*DEAD_STATUSES)


def round_to(value: Column, places: int, type_name: str | None = None) -> Column:
    """Round half away from zero and cast to ``decimal(38, places)``."""
    return F.round(value, places).cast(type_name or f"decimal(38,{places})")


def as_money(value: Column) -> Column:
    """Round a money amount to cents as ``decimal(38,2)``."""
    return round_to(value, 2, MONEY)


# Operand type for exact division: eighteen integer digits and cents keep the
# quotient at eighteen decimal places, far beyond any rounding done on it.
_OPERAND = "decimal(20,2)"


def safe_ratio(num: Column, den: Column, scale: int = 1) -> Column:
    """``scale * num / den`` in exact decimals, NULL when ``den`` is zero or NULL."""
    top = num.cast(_OPERAND) * F.lit(scale).cast("decimal(5,0)") if scale != 1 else num.cast(_OPERAND)
    return F.try_divide(top, F.nullif(den.cast(_OPERAND), F.lit(0)))


def floored_ratio(num: Column, den: Column, scale: int = 1) -> Column:
    """``scale * num / max(den, 1)``: denominators below one divide by one."""
    top = num.cast(_OPERAND) * F.lit(scale).cast("decimal(5,0)") if scale != 1 else num.cast(_OPERAND)
    return F.try_divide(top, F.greatest(den.cast(_OPERAND), F.lit(1).cast(_OPERAND)))


def mean_of(total: Column, count: Column) -> Column:
    """Exact mean ``total / count`` (NULL when nothing was counted)."""
    return F.try_divide(total.cast(_OPERAND), F.nullif(count, F.lit(0)).cast("decimal(20,0)"))


def round_fraction(value: Column) -> Column:
    """A fraction rounded to six places."""
    return round_to(value, 6, FRACTION)


def month_label(day: Column | str = "order_date") -> Column:
    """``yyyy-MM`` label of a date; NULL for a NULL date."""
    col = F.col(day) if isinstance(day, str) else day
    return F.date_format(col, "yyyy-MM")


def full_name(first: Column | str = "first_name", last: Column | str = "last_name") -> Column:
    """First name, a space and last name; NULL when either part is NULL."""
    first_col = F.col(first) if isinstance(first, str) else first
    last_col = F.col(last) if isinstance(last, str) else last
    return F.concat(first_col, F.lit(" "), last_col)
