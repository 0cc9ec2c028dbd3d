"""Column expressions shared by the reports.

All are built from Spark's own functions, so they run inside whole-stage code
generation; none is a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Billing frequencies as stored, with their billing periods per year.
PERIODS_PER_YEAR = {
    "Monthly": 12,
    "Weekly": 52,
    "Bi-weekly": 26,
    "Quarterly": 4,
    "Semi-annually": 2,
    "Annually": 1,
}
ONE_TIME = "One Time"
KNOWN_FREQUENCIES = (*PERIODS_PER_YEAR, ONE_TIME)

# Lease status values as stored, and how abstracts display them.
STATUS_LABELS = {"current": "Current", "canceled": "Canceled", "terminated": "Terminated", "future": "Future"}
LISTED_STATUSES = ("current", "terminated", "future")


def _sql_literal(value) -> str:
    if isinstance(value, float):
        return f"{value!r}D"
    return "'" + str(value).replace("'", "''") + "'"


def _by_frequency(freq: Column | str, values: dict, otherwise) -> Column:
    """Value by the exact text of `freq`; a column name gives one SQL CASE expression."""
    if isinstance(freq, str):
        cases = " ".join(f"WHEN {_sql_literal(k)} THEN {_sql_literal(v)}" for k, v in values.items())
        return F.expr(f"CASE `{freq}` {cases} ELSE {_sql_literal(otherwise)} END")
    expr = None
    for text, value in values.items():
        cond = freq == F.lit(text)
        expr = F.when(cond, F.lit(value)) if expr is None else expr.when(cond, F.lit(value))
    return expr.otherwise(F.lit(otherwise))


def annual_factor(freq: Column | str, unknown: float = 0.0) -> Column:
    """Billing periods per year by exact frequency text; `One Time` counts once, others give `unknown`."""
    values = {k: float(v) for k, v in PERIODS_PER_YEAR.items()}
    values[ONE_TIME] = 1.0
    return _by_frequency(freq, values, float(unknown))


def monthly_factor(freq: Column | str, unknown: float = 0.0) -> Column:
    """Share of a month one billing amount covers: periods per year over 12; `One Time` is 1."""
    values = {k: v / 12.0 for k, v in PERIODS_PER_YEAR.items()}
    values[ONE_TIME] = 1.0
    return _by_frequency(freq, values, float(unknown))


def status_label(status: Column | str) -> Column:
    """Display status of a lease; anything other than the four stored values reads as the text 'null'."""
    return _by_frequency(status, STATUS_LABELS, "null")


def yes_no(flag: Column) -> Column:
    """'YES' / 'NO' for a boolean, NULL for NULL."""
    return F.when(flag, F.lit("YES")).when(~flag, F.lit("NO"))


def safe_ratio(numerator: Column, denominator: Column, on_zero=None) -> Column:
    """numerator / denominator; `on_zero` (a value or NULL) when the denominator is 0; NULL on NULL."""
    zero = F.lit(on_zero) if on_zero is not None else F.lit(None).cast("double")
    return F.when(denominator == 0, zero).otherwise(numerator / denominator)


def percent(part: Column, whole: Column, on_zero=None) -> Column:
    return safe_ratio(part * F.lit(100.0), whole, on_zero)


def round_half_up(x: Column, digits: int = 0) -> Column:
    """Round halves away from zero (as PostgreSQL rounds numerics)."""
    return F.round(x, digits)


def natural_key(name: Column) -> Column:
    """Sort key that orders text naturally: 'Unit 2' before 'Unit 10'.

    The name is cut into maximal runs of digits and of non-digits.  A digit run
    becomes (0, significant length, significant digits, '') so it compares by
    numeric value whatever its length or leading zeros; any other run becomes
    (1, 0, '', run) and compares by code points.  Arrays compare element by
    element and a prefix sorts first, which gives the natural order; digits come
    before non-digits at the same position.
    """
    runs = F.regexp_extract_all(name, F.lit("[0-9]+|[^0-9]+"), 0)

    def piece(run: Column) -> Column:
        is_digits = run.rlike("^[0-9]")
        digits = F.regexp_replace(run, "^0+", "")
        return F.when(
            is_digits,
            F.struct(F.lit(0).alias("kind"), F.length(digits).alias("size"),
                     digits.alias("digits"), F.lit("").alias("text")),
        ).otherwise(
            F.struct(F.lit(1).alias("kind"), F.lit(0).alias("size"),
                     F.lit("").alias("digits"), run.alias("text")),
        )

    return F.transform(runs, piece)


def month_start(d: Column) -> Column:
    return F.trunc(d, "month")


def days_in_month(d: Column) -> Column:
    return F.dayofmonth(F.last_day(d))


def date_lit(value) -> Column:
    """A date as a column; a column is returned as it is, so rules can also be applied to many dates at once."""
    return value if isinstance(value, Column) else F.lit(str(value)).cast("date")


def in_period(column: Column, lo, hi, closed: str = "both") -> Column:
    """`column` within [lo, hi] ("both"), (lo, hi) ("neither") or [lo, hi) ("left")."""
    lo_c, hi_c = date_lit(lo), date_lit(hi)
    if closed == "both":
        return (column >= lo_c) & (column <= hi_c)
    if closed == "neither":
        return (column > lo_c) & (column < hi_c)
    if closed == "left":
        return (column >= lo_c) & (column < hi_c)
    raise ValueError(closed)


def any_date_in_period(columns: list[Column], lo, hi) -> Column:
    """Some date is before `hi` and some date, possibly another, is on or after `lo` (NULLs ignored)."""
    return (F.least(*columns) < date_lit(hi)) & (F.greatest(*columns) >= date_lit(lo))


def period_label(d: Column, style: str = "month_year") -> Column:
    """Period captions: 'Jan, 26' (month_year), 'Jan, 2026' (month_full_year), '2026-01' (year_month)."""
    patterns = {"month_year": "MMM, yy", "month_full_year": "MMM, yyyy", "year_month": "yyyy-MM"}
    return F.date_format(d, patterns[style])
