"""Insurance lapses against a day-by-day count, and the choices of the price-index report."""

import datetime as dt
import random

from rentgrid import jobs
from rentgrid.plans import lease_terms
from rentgrid.sources.schemas import OPTIONAL_SCHEMAS
from rentgrid.sources.tables import load_tables
from tests.builder import build

FIRST, LAST = dt.date(2025, 1, 1), dt.date(2025, 3, 31)


def day(n):
    return FIRST + dt.timedelta(days=n)


def test_lapses_match_a_count_of_days(spark):
    dice = random.Random(3)
    # Made up for the test: leases and policies with random, missing and reversed dates.
    leases = [dict(start=day(dice.randint(-40, 60)), end=dice.choice([None, day(dice.randint(-10, 120))])) for _ in range(60)]
    policies = [dict(id=i, lease_id=dice.randint(1, 40), effective_date=dice.choice([None, day(dice.randint(-30, 90))]) if i % 9 == 0 else day(dice.randint(-30, 90)),
                     expiration_date=None if i % 11 == 0 else day(dice.randint(-20, 130)), deleted_at=dt.datetime(2025, 1, 1) if i % 13 == 0 else None) for i in range(1, 90)]
    schema = OPTIONAL_SCHEMAS["insurances"]
    table = spark.createDataFrame([tuple(p.get(f.name) for f in schema.fields) for p in policies + policies[:5]], schema)
    t = load_tables(spark, build(spark, {"leases": leases}))
    want = set()
    for number, lease in enumerate(leases, 1):
        for n in range((LAST - FIRST).days + 1):
            held = lease["start"] <= day(n) and (lease["end"] is None or day(n) <= lease["end"])
            insured = any(p["lease_id"] == number and not p["deleted_at"] and (p["effective_date"] or FIRST) <= day(n) <= (p["expiration_date"] or LAST) for p in policies)
            if held and not insured:
                want.add((number, day(n)))
    rows = lease_terms.insurance_lapses(t, table, FIRST, LAST).collect()
    got = [(r.lease_id, r.lapse_start + dt.timedelta(days=n)) for r in rows for n in range(r.days)]
    assert len(got) == len(set(got)) and set(got) == want
    # Stretches are whole: none begins the day after another ends.
    assert not {(r.lease_id, r.lapse_start) for r in rows} & {(r.lease_id, r.lapse_end + dt.timedelta(days=1)) for r in rows}


def test_price_index_month_to_month_choice(spark, sf001):
    t = load_tables(spark, sf001)
    landed = lease_terms.landed_cpi(spark, sf001)

    def charges(**choices):
        return {r.charge_id for r in lease_terms.cpi_adjustments(t, *landed, "2025-06-15", **choices).collect()}

    ended = {r.charge_id for r in t.staged("lease_recurring_charges").where("terminate_date < '2025-06-15'").collect()}
    monthly = {r.charge_id for r in t.staged("lease_recurring_charges").join(t.staged("leases").where("month_to_month"), "lease_id").collect()}
    everything = charges()
    assert everything == {r.charge_id for r in jobs.cpi_adjustments(spark, sf001).collect()}
    # The choice decides on terminated charges only, as the report has always had it.
    assert everything & ended and charges(month_to_month=True) == {c for c in everything if c not in ended or c in monthly}
    assert charges(live_only=True) == everything - ended
    assert charges(live_only=True, month_to_month=True) == (everything - ended) & monthly
