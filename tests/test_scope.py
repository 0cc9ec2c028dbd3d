"""Reports restricted to companies, entities and properties, and projections of chosen leases."""

import datetime as dt

import pytest

from rentgrid import jobs
from rentgrid.sources.tables import load_tables
from tests.builder import build

ADDITIVE = [
    "summarized_rent_roll", "rent_roll_increases", "detailed_rent_roll", "property_rent_summary", "occupancy_detail",
    "occupancy_totals", "monthly_revenue_projection", "annual_budget", "missing_sales", "monthly_sales_by_lease", "move_ins",
    "move_outs", "lease_expirations", "lease_list", "lease_headers", "charge_schedule", "letters_of_credit",
    "lease_deposit_list", "deposit_ledger", "late_charge_terms",
]


@pytest.mark.parametrize("name", ADDITIVE)
def test_companies_add_up(spark, sf001, name):
    t, job = load_tables(spark, sf001), getattr(jobs, name)
    companies = [r[0] for r in t.staged("properties").select("company_id").distinct().collect()]
    parts = [job(spark, t.scoped(company_id=c)) for c in companies]
    whole = job(spark, sf001)
    assert len(companies) > 1
    assert [part.columns for part in parts] == [whole.columns] * len(parts)
    assert sum(part.count() for part in parts) == whole.count() > 0


def two_properties(spark):
    """Made up for the test: a lease and a charge in each of two properties of different companies."""
    day = dt.date(2020, 1, 1)
    return build(spark, {
        "properties": [dict(name="Plaza"), dict(name="Tower", entity_id="E2", company_relation_id="2")],
        "units": [dict(), dict(property_id=2)],
        "tenants": [dict()],
        "leases": [dict(start=day, move_in=day), dict(start=day, move_in=day, property_id=2, status="future", month_to_month=True)],
        "lease_units": [dict(lease_id=1, unit_id=1, move_in=day), dict(lease_id=2, unit_id=2, move_in=day)],
        "lease_recurring_charges": [dict(lease_id=1, unit_id=1, order_entry_item_id="RENT"), dict(lease_id=2, unit_id=2, order_entry_item_id="RENT")],
        "lease_recurring_charge_amounts": [dict(recurring_charge_id=1, amount=100.0, effective_date=day), dict(recurring_charge_id=2, amount=7.0, effective_date=day)],
    })
