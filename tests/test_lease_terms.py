"""Late fees, clauses, insurance, recoveries, utilities and CPI adjustments on small built tables."""

import datetime as dt
import json

import pytest

from rentgrid.plans import lease_terms
from rentgrid.sources.schemas import OPTIONAL_SCHEMAS
from rentgrid.sources.tables import load_tables


@pytest.fixture(scope="module")
def core(spark, odd_dir):
    t = load_tables(spark, odd_dir)
    leases = (t.staged("leases").join(t.staged("properties").select("property_id"), "property_id")
              .join(t.staged("tenants").select(t.staged("tenants").tenant_id.alias("primary_tenant_id")),
                    "primary_tenant_id")
              .orderBy("lease_id").limit(3).collect())
    return t, leases


def _df(spark, name, rows):
    return spark.createDataFrame(rows, OPTIONAL_SCHEMAS[name])


def test_late_charge_terms_text_and_as_of(spark, core):
    t, leases = core
    lease = leases[0].lease_id
    # Made-up late-fee policy: one flat and one percentage step; the second policy was deleted later.
    policies = _df(spark, "lease_late_charges", [
        (1, "Standard", 100.0, 5.0, lease, "Day", None, None),
        (2, "Old", 0.0, 0.0, lease, "Day", None, dt.datetime(2025, 1, 10))])
    steps = _df(spark, "lease_late_charge_steps", [
        (10, "Initial", 5.0, "Monthly", 1, "Flat", 50.0, None, 1, None, None),
        (11, "Daily", 10.0, "Daily", None, "Percent", None, 1.5, 1, None, None),
        (12, "Initial", 3.0, "Monthly", 2, "Flat", 20.0, None, 2, None, None)])
    now = {(r.policy_id, r.step_id): (r.repeat, r.amount)
           for r in lease_terms.late_charge_terms(t, policies, steps).collect()}
    assert now == {(1, 10): ("Monthly: 1", 50.0), (1, 11): (None, 1.5)}
    then = {r.policy_id for r in lease_terms.late_charge_terms(t, policies, steps, as_of="2025-01-01").collect()}
    assert then == {1, 2}


def test_expiring_clauses_are_strictly_inside(spark, core):
    t, leases = core
    lease = leases[1].lease_id
    unit = t.staged_rows("lease_units").where(f"lease_id = {lease}").first().unit_id
    # Made-up clauses expiring on, inside and after the range.
    options = _df(spark, "lease_options", [
        (1, "Renewal", None, dt.date(2025, 1, 1), None, "on start", lease, None, unit, None, False, None, None),
        (2, "Renewal", None, dt.date(2025, 3, 1), None, "inside", lease, None, unit, "n", True, None, None),
        (3, "Exit", None, dt.date(2025, 7, 1), None, "on end", lease, None, unit, None, False, None, None)])
    got = [r.clause_id for r in lease_terms.expiring_clauses(t, options, "2025-01-01", "2025-07-01").collect()]
    assert got == [2]
    assert lease_terms.lease_clauses(t, options).count() == 3


def test_insurance_range_and_types(spark, core):
    t, leases = core
    lease = leases[2].lease_id
    # Made-up insurance policies.
    policies = _df(spark, "insurances", [
        (1, "Liability", "Acme", "P1", None, dt.date(2024, 1, 1), dt.date(2025, 6, 30), 1e6, lease, None, None, None, None),
        (2, "Property", "Acme", "P2", None, dt.date(2024, 1, 1), dt.date(2026, 1, 1), 5e5, lease, None, None, None, None)])
    pairs = t.staged_rows("lease_units").where(f"lease_id = {lease}").select("unit_id").distinct().count()
    inside = lease_terms.insurance_policies(t, policies, "2025-01-01", "2025-06-30")
    assert {r.insurance_id for r in inside.collect()} == {1} and inside.count() == pairs
    assert lease_terms.insurance_policies(t, policies, "2025-01-01", "2025-06-30", ignore_range=True).count() == 2 * pairs
    assert [r.insurance_type for r in lease_terms.insurance_types(t, policies, "2025-01-01", "2025-06-30").collect()] == ["Liability"]


def test_recovery_terms_and_money_text(spark, core):
    t, _ = core
    charge = t.staged("lease_recurring_charges").orderBy("charge_id").first()
    spark_t = t.staged("lease_recurring_charges")
    controls = _df(spark, "lease_recovery_control", [(charge.recovery_control_id or 1, "CAM pool", 1234.5, None, None)])
    cats = _df(spark, "recovery_control_expense_category", [(1, charge.recovery_control_id or 1, None, None)])
    rows = lease_terms.recovery_terms(t, controls, cats).collect()
    with_control = spark_t.where(f"recovery_control_id = {charge.recovery_control_id or 1}").count()
    assert len(rows) <= with_control
    assert all(r.base_amount_text == "$1,234.50" for r in rows)


def test_cpi_adjustment_latest_and_ratio(spark, core):
    t, _ = core
    charge = (t.staged("lease_recurring_charges").where("terminate_date IS NULL")
              .join(t.staged("leases").select("lease_id", "primary_tenant_id"), "lease_id")
              .join(t.staged("tenants").select(t.staged("tenants").tenant_id.alias("primary_tenant_id")),
                    "primary_tenant_id")
              .orderBy("charge_id").first())
    controls = _df(spark, "lease_recurring_charge_cpi_controls", [(1, charge.charge_id, dt.date(2026, 1, 1), "CPI-U", "US", 2.0, None)])
    # Made-up index adjustments: the later one (30 on 1,000) is the one reported.
    def detail(new, prev, adj):
        return json.dumps({"newChargeAmount": new, "previousChargeAmount": prev, "finalAdjustmentAmount": adj})
    calc = json.dumps({"currentCPIDate": "2025-01-01T00:00:00Z", "previousCPIDate": "2024-01-01T00:00:00Z"})
    history = _df(spark, "cpi_history", [
        (1, charge.charge_id, dt.datetime(2024, 1, 5), detail("1000", "980", "20"), calc, None),
        (2, charge.charge_id, dt.datetime(2025, 1, 5), detail("1030", "1000", "30"), calc, None)])
    rows = lease_terms.cpi_adjustments(t, controls, history, "2025-06-15").collect()
    assert len(rows) == 1
    r = rows[0]
    assert float(r.new_amount) == 1030.0 and float(r.previous_amount) == 1000.0
    assert abs(r.change_pct - 0.03) < 1e-12
