"""Detailed rent roll, unit-status filter and deposit reports."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from rentgrid import jobs
from rentgrid.sql import report_sql
from tests.compare import assert_same

CASES = [("detailed_rent_roll", None), ("unit_statuses", None), ("unit_status_filter", ["unit_id", "lease_id"]),
         ("lease_deposit_list", ["deposit_id"])]


@pytest.mark.parametrize("name,key", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_matches_sql(spark, request, which, name, key):
    location = request.getfixturevalue(which)
    df = getattr(jobs, name)(spark, location)
    assert assert_same(df, report_sql(name, D="2025-06-15"), location, key) > 0


def test_detailed_totals_sum_allocated_amounts(spark, sf001):
    rows = jobs.detailed_rent_roll_totals(spark, sf001)
    check = (rows.groupBy("lease_name", "unit_id")
             .agg(F.sum("amount_fix").alias("s"), F.first("lease_unit_amount_fix").alias("w"))
             .where(F.abs(F.coalesce(F.col("s"), F.lit(0.0)) - F.coalesce(F.col("w"), F.lit(0.0))) > 1e-6))
    assert check.count() == 0
