"""Report books: control totals, replacement as a whole, and reports as they read on a past day."""

import datetime as dt
import os

import pytest

from rentgrid import jobs
from rentgrid.plans import report_book
from rentgrid.plans.occupancy import occupancy_detail
from rentgrid.plans.pick_lists import charge_items
from rentgrid.sources.tables import load_tables
from tests.builder import build

DATES = report_book.BookDates(dt.date(2025, 6, 15), (dt.date(2025, 7, 1), dt.date(2027, 6, 30)), 2026, dt.date(2025, 7, 1))


def rows(totals):
    return {(r.company_id, r.report): (r.row_count, r.leases, round(r.total, 2)) for r in totals.collect()}


@pytest.fixture(scope="module")
def book(spark, sf0001, tmp_path_factory):
    target = str(tmp_path_factory.mktemp("book"))
    return target, rows(report_book.issue_book(load_tables(spark, sf0001), target, DATES))


def test_companies_add_up_to_the_reports(spark, sf0001, book):
    _, totals = book
    companies = {r.company_id for r in load_tables(spark, sf0001).staged("properties").select("company_id").distinct().collect()}
    assert set(totals) == {(c, name) for c in companies for name in report_book.REPORTS}
    for name in ("summarized_rent_roll", "annual_budget", "deposit_ledger"):
        whole = getattr(jobs, name)(spark, sf0001)
        want = whole.select(report_book.row_value(name).alias("v")).agg({"v": "sum"}).first()[0] or 0.0
        assert sum(totals[c, name][0] for c in companies) == whole.count()
        assert abs(sum(totals[c, name][2] for c in companies) - want) < 0.1


def test_failed_run_leaves_the_book_whole(spark, sf0001, book, monkeypatch):
    target, totals = book
    t = load_tables(spark, sf0001).scoped(company_id=1)

    def broken(*args):
        raise report_book.ControlTotalMismatch("made up for the test")

    with monkeypatch.context() as patched:
        patched.setattr(report_book, "check_totals", broken)
        with pytest.raises(report_book.ControlTotalMismatch):
            report_book.issue_book(t, target, DATES)
    assert rows(report_book.issued_totals(spark, target)) == totals
    assert report_book.issued_report(spark, target, "lease_expirations", 1).count() == totals[1, "lease_expirations"][0]
    # One company alone has the same rows, and its book takes the place of the other.
    alone = rows(report_book.issue_book(t, target, DATES))
    assert alone == {key: value for key, value in totals.items() if key[0] == 1}
    assert rows(report_book.issued_totals(spark, target)) == alone


def test_totals_that_differ_are_refused(spark):
    totals = spark.createDataFrame([(1, "a", 2, 1, 10.0), (2, "a", 1, 1, 5.0)], "company_id int, report string, row_count long, leases long, total double")
    report_book.check_totals(totals, {"a": {"rows": 3, "total": 15.0}})
    for seen in ({"rows": 4, "total": 15.0}, {"rows": 3, "total": 15.5}):
        with pytest.raises(report_book.ControlTotalMismatch):
            report_book.check_totals(totals, {"a": seen})


def leased(**tables):
    """Made up for the tests: one lease on one unit with a monthly rent of 100."""
    day = dt.date(2020, 1, 1)
    return {"properties": [{}], "units": [{}], "tenants": [{}], "leases": [dict(start=day, end=dt.date(2026, 12, 31))],
            "lease_units": [dict(lease_id=1, unit_id=1)], "property_charge_controls": [dict(item_id="RENT", base_rent=True)],
            "lease_recurring_charges": [dict(lease_id=1, unit_id=1, order_entry_item_id="RENT")],
            "lease_recurring_charge_amounts": [dict(recurring_charge_id=1, amount=100.0, effective_date=day)]} | tables


def test_rows_deleted_since_show_in_old_reports_only(spark):
    later, earlier = dt.datetime(2025, 6, 15), dt.datetime(2025, 6, 14, 23)
    day = dt.date(2020, 1, 1)
    amounts = [dict(recurring_charge_id=1, amount=100.0, effective_date=day, deleted_at=later), dict(recurring_charge_id=1, amount=9.0, effective_date=day, deleted_at=earlier)]
    folder = build(spark, leased(lease_recurring_charge_amounts=amounts, leases=[dict(start=day, end=dt.date(2026, 12, 31)), dict(start=day, deleted_at=later)],
                                 units=[{}, {}], lease_units=[dict(lease_id=1, unit_id=1), dict(lease_id=2, unit_id=2)]))
    spark.createDataFrame([], "id long, invoiceNumber string, deleted_at timestamp").write.parquet(os.path.join(folder, "deposit_invoices.parquet"))
    spark.createDataFrame([], "id long, lease_deposit_id long, amount double, deleted_at timestamp").write.parquet(os.path.join(folder, "lease_deposit_refunds.parquet"))
    t = load_tables(spark, folder)
    then = t.as_it_stood("2025-06-15")
    assert t.raw("lease_recurring_charge_amounts").count() == 2 and then.live("lease_recurring_charge_amounts").count() == 1
    got = {r.report: r for r in report_book.report_restatements(t, "2025-06-15", DATES).collect()}
    roll, budget = got["summarized_rent_roll"], got["annual_budget"]
    assert (roll.rows_then, roll.rows_now, roll.rows_gone, roll.rows_added, roll.total_then, roll.total_now) == (2, 2, 1, 1, 1200.0, 0.0)
    assert (budget.rows_then, budget.rows_now, budget.rows_gone, budget.total_then) == (1, 0, 1, 1200.0)
    assert all(r.rows_then - r.rows_gone + r.rows_added == r.rows_now for r in got.values())


@pytest.mark.parametrize("flags,times", [([False, None], 1), ([True, False], 2), ([True, None], 2), ([True, False, None], 2), ([True, True], 1), ([], 1)])
def test_mixed_deposits_double_charges_once(spark, flags, times):
    t = load_tables(spark, build(spark, leased(lease_deposits=[dict(lease_id=1, unit_id=1, refundable=f) for f in flags])))
    assert occupancy_detail(t, "2025-06-15").first().rent == 100.0 * times


def test_charge_items_follow_the_scope(spark, sf001):
    t = load_tables(spark, sf001)
    everything = {r.item_id for r in charge_items(t, "2025-06-15").collect()}
    one = t.staged("properties").first().property_name
    assert charge_items(t.scoped(property_names=[]), "2025-06-15").count() == 0
    assert {r.item_id for r in charge_items(t.scoped(property_names=[one]), "2025-06-15").collect()} <= everything
