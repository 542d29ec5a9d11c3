"""Column expressions shared by the operators."""

from keelson.functions.columns import (
    exact_status,
    full_name,
    month_of,
    net_of,
    utc_date,
)
from keelson.functions.rules import active_threshold

__all__ = [
    "active_threshold",
    "exact_status",
    "full_name",
    "month_of",
    "net_of",
    "utc_date",
]
