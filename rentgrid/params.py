"""Report parameters.

A report takes its as-of date, period and selections as plain arguments; this
module only holds the selection helper.  A selection of `None` means "no filter";
an empty list selects nothing, as an empty multi-value choice does.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_date(value) -> _dt.date:
    if isinstance(value, _dt.datetime):
        return value.date()
    if isinstance(value, _dt.date):
        return value
    return _dt.date.fromisoformat(str(value))


def select_values(column: Column, values: Iterable | None) -> Column:
    """Multi-value filter: `None` keeps every row, a list keeps rows whose value is in it."""
    if values is None:
        return F.lit(True)
    values = list(values)
    if not values:
        return F.lit(False)
    return column.isin(values)


def month_to_month_filter(flag: Column, month_to_month: bool | None) -> Column:
    """Select month-to-month leases (`True`), the others (`False`), or both (`None`); NULL reads false."""
    if month_to_month is None:
        return F.lit(True)
    value = F.coalesce(flag, F.lit(False))
    return value if month_to_month else ~value


def add_months(day: _dt.date, months: int) -> _dt.date:
    """Calendar month arithmetic on a date, clamping to the month's last day."""
    y, m = divmod(day.month - 1 + months, 12)
    year, month = day.year + y, m + 1
    for d in (day.day, 30, 29, 28):
        try:
            return _dt.date(year, month, min(day.day, d))
        except ValueError:
            continue
    raise ValueError(day)
