"""Rent changes, spreads, exceptions, due dates and restated sales against independently written SQL."""

import datetime as dt
import os
import re

import pytest
from pyspark.sql import functions as F

from rentgrid import jobs
from rentgrid.plans import exceptions, pick_lists, rent_history, rent_roll
from rentgrid.sources.tables import load_tables
from rentgrid.sql import report_sql
from tests.builder import build
from tests.compare import assert_same

D = "2025-06-15"
CASES = [
    ("releasing_spreads", ["unit_id", "lease_id"], {}),
    ("straight_line_rent", ["lease_id", "month"], {}),
    ("sales_restatements", ["lease_id", "month"], {}),
    ("billing_exceptions", ["rule", "lease_id", "unit_id", "charge_id"], {"D": D}),
    ("lease_critical_dates", ["lease_id", "event", "source_id", "event_date"], {"D": D, "UNTIL": "2026-06-15"}),
    ("portfolio_occupancy", ["level", "company_id", "entity_id"], {"D": D}),
    ("pick_list_choices", None, {"D": D}),
    ("rent_roll_changes", ["unit_id", "lease_id"], {"BEFORE_ROLL": report_sql("summarized_rent_roll", D="2024-06-15"),
                                                    "AFTER_ROLL": report_sql("summarized_rent_roll", D=D)}),
]


@pytest.mark.parametrize("name,key,params", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_matches_sql(spark, request, which, name, key, params):
    location = request.getfixturevalue(which)
    assert assert_same(getattr(jobs, name)(spark, location), report_sql(name, **params), location, key) > 0


def test_rent_roll_changes_laws(spark, sf001):
    t = load_tables(spark, sf001)
    changes = rent_history.rent_roll_changes(t, "2024-06-15", D).collect()
    back = {(r.unit_id, r.lease_id): r for r in rent_history.rent_roll_changes(t, D, "2024-06-15").collect()}
    opposite = {"moved_in": "moved_out", "moved_out": "moved_in", "increase": "decrease", "decrease": "increase", "unchanged": "unchanged"}
    assert {r.change for r in changes} == set(opposite)
    for r in changes:
        other = back[r.unit_id, r.lease_id]
        assert other.change == opposite[r.change] and other.rent_change == -r.rent_change

    def total(day):
        return rent_roll.summarized_rent_roll(t, day).agg({"annual_rent": "sum"}).first()[0]

    assert abs(total("2024-06-15") + sum(r.rent_change for r in changes) - total(D)) < 0.01 * len(changes)


def test_rolls_of_many_dates_read_the_amounts_once(spark, sf001):
    rolls = rent_history.rent_rolls_on(load_tables(spark, sf001), ["2023-06-15", "2024-06-15", D])
    plan = rolls._jdf.queryExecution().optimizedPlan().toString()
    scans = [line for line in plan.splitlines() if "Relation" in line]
    assert sum("recurring_charge_id" in line for line in scans) == 1
    assert len(scans) == len(set(re.sub(r"#\d+L?", "", line) for line in scans))


def test_spread_takes_the_last_and_the_first_rent(spark):
    day = dt.date
    # Made up for the test: two charges of the old lease, one raised after its end, and a tie on one date.
    t = load_tables(spark, build(spark, {
        "properties": [{}], "units": [{}], "tenants": [{}],
        "leases": [dict(start=day(2020, 1, 1), end=day(2021, 12, 31)), dict(start=day(2022, 2, 1)), dict(start=day(2023, 1, 1), primaryTenantId=2)],
        "lease_units": [dict(lease_id=i, unit_id=1) for i in (1, 2, 3)],
        "property_charge_controls": [dict(item_id="RENT", base_rent=True), dict(item_id="CAM", base_rent=False)],
        "lease_recurring_charges": [dict(lease_id=i, unit_id=1, order_entry_item_id=item) for i, item in ((1, "RENT"), (1, "RENT"), (1, "CAM"), (2, "RENT"), (3, "RENT"))],
        "lease_recurring_charge_amounts": [dict(recurring_charge_id=c, effective_date=d, amount=a, frequency=f) for c, d, a, f in (
            (1, day(2020, 1, 1), 100.0, "Monthly"), (1, day(2021, 12, 31), 110.0, "Monthly"), (1, day(2022, 1, 1), 900.0, "Monthly"),
            (2, day(2020, 1, 1), 40.0, "Quarterly"), (2, day(2020, 1, 1), 20.0, "Monthly"), (3, day(2020, 1, 1), 5.0, "Monthly"),
            (4, day(2022, 2, 1), 130.0, "Monthly"), (4, day(2023, 2, 1), 140.0, "Monthly"), (5, day(2023, 1, 1), 70.0, "One Time"))]}))
    row, = rent_history.releasing_spreads(t).collect()
    assert (row.lease_id, row.prev_lease_id, row.gap_days, row.renewal) == (2, 1, 31, True)
    assert (row.old_rent, row.new_rent) == (110.0 * 12 + 20.0 * 12, 130.0 * 12)
    assert abs(row.spread_pct - (1560 - 1560) / 1560 * 100) < 1e-9


def test_deferred_rent_ends_at_zero(spark, sf001):
    rows = rent_history.straight_line_rent(load_tables(spark, sf001))
    last = rows.groupBy("lease_id").agg(F.max_by("deferred_rent", "month").alias("left"), F.max(F.abs("deferred_rent")).alias("most"))
    assert last.where("abs(left) > 0.01").count() == 0 and last.where("most > 1").count() > 0


def test_arrival_order_changes_no_restatement(spark, odd_dir, tmp_path):
    for name in ("leases", "rent_percentages", "sales_entry"):
        rows = spark.read.parquet(os.path.join(odd_dir, f"{name}.parquet"))
        rows.repartition(7).orderBy(F.rand(5)).write.parquet(str(tmp_path / f"{name}.parquet"))
    mixed, given = (sorted(jobs.sales_restatements(spark, folder).collect()) for folder in (str(tmp_path), odd_dir))
    assert mixed == given


def test_one_case_for_each_billing_rule(spark):
    long_ago = dt.date(2020, 1, 1)
    # Made up for the test: one lease for each way in which rent goes missing, and one in order.
    items = ["RENT", "CAM", "RENT", "RENT", "PCT", "RENT"]
    amounts = [(1, 100.0, "Monthly"), (2, 10.0, "Monthly"), (3, None, "Monthly"), (4, 9.0, "monthly"), (5, 7.0, "Monthly"), (6, 1.0, "Monthly")]
    t = load_tables(spark, build(spark, {
        "properties": [{}], "units": [{} for _ in range(5)], "tenants": [{}], "leases": [dict(start=long_ago) for _ in range(5)],
        "lease_units": [dict(lease_id=i, unit_id=i) for i in range(1, 6)],
        "property_charge_controls": [dict(item_id="RENT", base_rent=True), dict(item_id="CAM", base_rent=None)],
        "lease_recurring_charges": [dict(lease_id=min(i, 5), unit_id=min(i, 5), order_entry_item_id=item) for i, item in enumerate(items, 1)],
        "lease_recurring_charge_amounts": [dict(recurring_charge_id=c, amount=a, frequency=f, effective_date=long_ago) for c, a, f in amounts]}))
    found = sorted((r.lease_id, r.rule, r.charge_id, r.amount) for r in exceptions.billing_exceptions(t, D).collect())
    assert found == [(2, "no_rent", None, None), (3, "empty_rent", 3, None), (4, "unknown_frequency", 4, 9.0), (5, "no_control", 5, 7.0)]


def test_longer_window_only_adds_dates(spark, sf001):
    t = load_tables(spark, sf001)
    near, far = (set(exceptions.lease_critical_dates(t, D, until).collect()) for until in ("2025-12-31", "2026-12-31"))
    assert near < far


def test_pick_lists_follow_earlier_choices(spark, sf001):
    t = load_tables(spark, sf001)
    table = pick_lists.pick_list_choices(t, D).cache()

    def values(name, **earlier):
        return {r.value for r in pick_lists.choose(table, name, **earlier).collect()}

    entity = table.where("list = 'item'").first()
    for name in ("lease_status", "month_to_month", "item", "lease_name", "deposit_type", "floor_plan", "unit_class"):
        everything, company = values(name), values(name, company_id=entity.company_id)
        narrow = values(name, company_id=entity.company_id, property_name=[entity.property_name], lease_status=entity.lease_status)
        assert everything >= company >= narrow
    assert entity.value in values("item", property_name=entity.property_name, lease_status=entity.lease_status)
    active = t.staged("properties").where("property_status = 'Active'").select("property_id")
    plans = t.staged("units").join(active, "property_id").select("floor_plan").distinct()
    assert values("floor_plan", lease_status="Current") == {r.floor_plan for r in plans.collect()}
    with pytest.raises(ValueError):
        pick_lists.choose(table, "item", colour="red")
