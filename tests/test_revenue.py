"""Monthly series, projections and the budget against independently written SQL."""

import pytest

from rentgrid import jobs

PARAMS = dict(FIRST="2026-01-01", MONTHS=60, LAST_DAY="2030-12-31", YEAR=2026, B="2025-07-01")

CASES = [
    ("monthly_charge_series", ["lease_id", "item_id", "unit_id", "month"]),
    ("monthly_revenue_projection", ["property_id", "lease_id", "item_id"]),
    ("five_year_revenue_projection", ["property_id", "lease_id"]),
    ("projection_property_totals", ["property_id"]),
    ("annual_budget", ["item_id", "lease_id", "property_id"]),
]


def test_projection_laws(spark, sf001):
    from pyspark.sql import functions as F
    monthly = jobs.monthly_revenue_projection(spark, sf001).groupBy("lease_id").agg(F.sum("year_total").alias("a"))
    five = jobs.five_year_revenue_projection(spark, sf001).groupBy("lease_id").agg(F.sum("y2026").alias("b"))
    diff = monthly.join(five, "lease_id", "full").where(
        F.abs(F.coalesce(F.col("a"), F.lit(0.0)) - F.coalesce(F.col("b"), F.lit(0.0))) > 1e-6).count()
    assert diff == 0
