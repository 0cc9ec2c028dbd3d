"""Rent-roll reports and their building blocks against independently written SQL."""

import pytest

from rentgrid import jobs
from rentgrid.sql import report_sql
from tests.compare import assert_same

D = "2025-06-15"

CASES = [
    ("active_lease_units", ["lease_id", "unit_id"]),
    ("detailed_active_lease_units", ["lease_id", "unit_id"]),
    ("unit_area_as_of", ["unit_id"]),
    ("unit_area_share", ["unit_id"]),
    ("current_charge_amounts", ["charge_id", "amount", "frequency"]),
    ("normalised_lease_unit_charges", ["lease_id", "unit_id"]),
    ("lease_deposit_flags", ["lease_id"]),
    ("future_rent_steps", ["charge_id", "effective_date", "amount", "frequency"]),
    ("unit_prior_occupancy", ["unit_id"]),
    ("summarized_rent_roll", ["unit_id", "lease_id"]),
    ("rent_roll_unit_summary", ["property_id", "unit_name", "floor_plan"]),
    ("rent_roll_kpis", ["company_id"]),
    ("rent_roll_property_subtotals", ["property_id"]),
    ("rent_roll_increases", ["unit_id", "lease_id", "step_date", "step_amount"]),
]


@pytest.mark.parametrize("name,key", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_matches_sql(spark, request, which, name, key):
    location = request.getfixturevalue(which)
    df = getattr(jobs, name)(spark, location)
    n = assert_same(df, report_sql(name, D=D), location, key)
    assert n > 0
