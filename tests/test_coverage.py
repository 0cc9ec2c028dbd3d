"""Every standard job returns rows on the regular tables, and every label a report can show occurs."""

import inspect

import pytest
from pyspark.sql import functions as F

from rentgrid import jobs
from rentgrid.plans import rent_roll
from rentgrid.sources.tables import load_tables

SKIP = {"stage_sources", "publish_staged_views", "validate_sources"}
JOBS = sorted(name for name, fn in inspect.getmembers(jobs, inspect.isfunction)
              if fn.__module__ == jobs.__name__ and not name.startswith("_") and name not in SKIP)


@pytest.mark.parametrize("name", JOBS)
def test_job_returns_rows(spark, sf001, name):
    assert getattr(jobs, name)(spark, sf001).limit(1).count() == 1


def _values(df, column):
    return {r[0] for r in df.select(column).distinct().collect()}


def test_labels_occur(spark, sf001):
    assert _values(jobs.summarized_rent_roll(spark, sf001), "occupancy") == {"OCCUPIED", "VACANT"}
    assert _values(jobs.summarized_rent_roll(spark, sf001), "refundable") >= {"YES", "NO", "MANY"}
    assert _values(jobs.charge_schedule(spark, sf001), "label") >= {"Current", "Future", "Historical"}
    statuses = _values(jobs.missing_sales(spark, sf001).select(F.explode("status").alias("s")), "s")
    assert statuses >= {"CER", "   "}
    assert _values(jobs.unit_prior_occupancy(spark, sf001), "prior_status") == {"OCCUPIED", "VACANT"}
    assert _values(jobs.lease_headers(spark, sf001), "status_label") >= {"Current", "Canceled", "Terminated", "Future"}
    # Leases still marked terminated by the last status run can be in force on the date.
    assert _values(jobs.active_lease_units(spark, sf001), "status") >= {"current", "terminated"}


def test_company_and_entity_scope(spark, sf001):
    t = load_tables(spark, sf001)
    everything = rent_roll.units_in_scope(t).count()
    by_company = sum(rent_roll.units_in_scope(t, company_id=c).count() for c in (1, 2))
    assert by_company == everything
    entity = t.staged("properties").select("entity_id").first()[0]
    scoped = rent_roll.units_in_scope(t, entities=[entity])
    assert 0 < scoped.count() < everything
