"""Column expressions shared by every report.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation and never leave the JVM.
"""

from tillroll.functions.columns import (
    MONEY,
    FRACTION,
    as_money,
    floored_ratio,
    full_name,
    is_live,
    mean_of,
    month_label,
    round_fraction,
    round_to,
    safe_ratio,
)

__all__ = [
    "MONEY",
    "FRACTION",
    "as_money",
    "floored_ratio",
    "full_name",
    "is_live",
    "mean_of",
    "month_label",
    "round_fraction",
    "round_to",
    "safe_ratio",
]
