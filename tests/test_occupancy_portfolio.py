"""Occupancy, portfolio and sales reports against independently written SQL."""

import functools
import math
import re

import pytest

from rentgrid import jobs
from rentgrid.sql import report_sql
from tests.compare import duck

D = "2025-06-15"

CASES = [
    ("property_rent_summary", ["property_id"]),
    ("occupancy_detail", ["unit_id", "lease_id"]),
    ("occupancy_summary", ["property_id", "unit_name", "unit_class"]),
    ("occupancy_totals", ["property_id"]),
    ("occupancy_portfolio_totals", None),
    ("occupancy_monthly_trend", ["property_id", "month_end"]),
    ("tenant_rent_concentration", ["tenant_id"]),
    ("weighted_lease_term", ["property_id"]),
    ("expiring_rent_by_year", ["property_id", "end_year"]),
    ("occupancy_cost_ratio", ["lease_id"]),
    ("unit_vacancy_gaps", ["unit_id", "lease_id"]),
    ("monthly_sales_by_lease", ["lease_id", "month"]),
    ("dedupe_sales_entries", ["lease_id", "transaction_date", "sales_volume"]),
    ("missing_sales", ["rule_id"]),
]


def _natural_cmp(a, b):
    """Brute-force natural comparison, character run by character run."""
    if a is None or b is None:
        return (a is None) - (b is None)
    ra = re.findall(r"[0-9]+|[^0-9]+", a)
    rb = re.findall(r"[0-9]+|[^0-9]+", b)
    for x, y in zip(ra, rb):
        dx, dy = x[0].isdigit(), y[0].isdigit()
        if dx and dy:
            if int(x) != int(y):
                return -1 if int(x) < int(y) else 1
        elif dx != dy:
            return -1 if dx else 1
        elif x != y:
            return -1 if x < y else 1
    return (len(ra) > len(rb)) - (len(ra) < len(rb))


def test_natural_unit_order_brute_force(spark, odd_dir):
    got = {r.unit_id: r.position for r in jobs.natural_unit_order(spark, odd_dir).collect()}
    units = duck(odd_dir).execute(
        "SELECT DISTINCT id, property_id, name FROM units WHERE deleted_at IS NULL").fetchall()
    by_prop = {}
    for uid, pid, name in units:
        by_prop.setdefault(pid, []).append((uid, name))
    want = {}
    for rows in by_prop.values():
        def cmp(x, y):
            c = _natural_cmp(x[1], y[1])
            return c if c else (x[0] > y[0]) - (x[0] < y[0])
        for pos, (uid, _) in enumerate(sorted(rows, key=functools.cmp_to_key(cmp)), 1):
            want[uid] = pos
    assert got == want


def test_natural_order_small_names(spark):
    # Made-up unit names covering digits, leading zeros, prefixes and NULL.
    names = ["Unit 10", "Unit 2", "Suite 10A", "Suite 9B", "Unit 02", "Unit", None, "26E", "Bldg C - 40", "unit 3"]
    df = spark.createDataFrame([(1, i, n) for i, n in enumerate(names)], "property_id long, unit_id long, unit_name string")
    from rentgrid.operators.ordering import natural_unit_order
    order = [r.unit_name for r in natural_unit_order(df, partitions=3).orderBy("position").collect()]
    assert order == ["26E", "Bldg C - 40", "Suite 9B", "Suite 10A", "Unit", "Unit 2", "Unit 02", "Unit 10", "unit 3", None]


def test_rank_by_value_splits_ties(spark):
    from rentgrid.operators.ordering import rank_by_value
    vals = [5.0, 3.0, 5.0, 1.0, 3.0, 3.0, 0.0, 0.0, 9.0] + [0.0] * 50
    df = spark.createDataFrame([(i, v) for i, v in enumerate(vals)], "id long, v double")
    got = {r.id: r.rank for r in rank_by_value(df, "v", partitions=4).collect()}
    want = {i: 1 + sum(1 for w in vals if w > v) for i, v in enumerate(vals)}
    assert got == want


def test_approx_quantiles_within_bounds(spark, sf001):
    got = {r.property_id: r for r in jobs.approx_rent_per_area_quantiles(spark, sf001).collect()}
    sql = report_sql("summarized_rent_roll", D=D)
    rows = duck(sf001).execute(
        f"SELECT property_id, annual_rent_per_area FROM ({sql}) WHERE lease_id IS NOT NULL AND area > 0").fetchall()
    values = {}
    for pid, v in rows:
        values.setdefault(pid, []).append(v)
    assert set(got) == set(values)
    for pid, vs in values.items():
        vs.sort()
        n = len(vs)
        assert got[pid].n == n
        for q, col in ((0.5, "p50"), (0.9, "p90")):
            target = math.ceil(q * n)
            value = getattr(got[pid], col)
            ranks = [i + 1 for i, v in enumerate(vs) if abs(v - value) <= 1e-9 * max(1, abs(v))]
            assert any(abs(r - target) <= 0.01 * n for r in ranks), (pid, col, target, ranks)


def test_approx_distinct_tenants_close(spark, sf001):
    got = {r.property_id: r for r in jobs.approx_distinct_tenants(spark, sf001).collect()}
    con = duck(sf001)
    active = report_sql("active_lease_units", D=D)
    exact_t = dict(con.execute(
        f"""SELECT p.id, count(DISTINCT l.primaryTenantId) FROM (SELECT DISTINCT * FROM properties WHERE deleted_at IS NULL) p
            LEFT JOIN (SELECT DISTINCT * FROM units WHERE deleted_at IS NULL) u ON u.property_id = p.id
            LEFT JOIN ({active}) a ON a.unit_id = u.id
            LEFT JOIN (SELECT DISTINCT * FROM leases WHERE deleted_at IS NULL) l ON l.id = a.lease_id GROUP BY p.id""").fetchall())
    exact_r = dict(con.execute(
        """SELECT p.id, count(DISTINCT s.lease_id) FROM (SELECT DISTINCT * FROM properties WHERE deleted_at IS NULL) p
           LEFT JOIN (SELECT DISTINCT * FROM leases WHERE deleted_at IS NULL) l ON l.property_id = p.id
           LEFT JOIN (SELECT * FROM sales_entry WHERE deleted_at IS NULL) s ON s.lease_id = l.id GROUP BY p.id""").fetchall())
    assert set(got) == set(exact_t)
    for pid, row in got.items():
        for est, exact in ((row.tenants, exact_t[pid]), (row.reporting_leases, exact_r[pid])):
            assert abs(est - exact) <= (2 if exact < 40 else 0.05 * exact), (pid, est, exact)
