"""Staging, view publishing, validation and as-of soft deletion."""

import os

import pytest

from rentgrid import jobs
from rentgrid.plans import staging
from rentgrid.session import scratch_path
from rentgrid.sources.schemas import TABLES
from rentgrid.sources.tables import SchemaMismatch, check_schema
from rentgrid.sql import report_sql
from tests.compare import assert_same, duck


@pytest.mark.parametrize("name,key", [("stage_sources", ["table_name"]), ("publish_staged_views", ["view_name"]),
                                      ("validate_sources", ["table_name", "rule"]),
                                      ("leases_live_as_of", ["id"])])
@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_matches_sql(spark, request, which, name, key):
    location = request.getfixturevalue(which)
    df = getattr(jobs, name)(spark, location)
    assert assert_same(df, report_sql(name, D="2025-06-15"), location, key) > 0


def test_staged_tables_are_renamed_and_idempotent(spark, odd_dir):
    target = scratch_path(spark, "staged-test-a")
    first = {r.table_name: r.staged_rows for r in staging.stage_sources(spark, odd_dir, target).collect()}
    again = {r.table_name: r.staged_rows for r in staging.stage_sources(spark, odd_dir, target).collect()}
    assert first == again
    leases = spark.read.parquet(os.path.join(target, "leases"))
    assert {"lease_id", "lease_start", "primary_tenant_id", "lease_end"} <= set(leases.columns)
    assert leases.count() == first["leases"]
    units = spark.read.parquet(os.path.join(target, "units"))
    assert units.where("floor_plan IS NULL").count() == 0
    assert dict(spark.read.parquet(os.path.join(target, "properties")).dtypes)["company_id"] == "int"


def test_schema_check_fails_on_missing_column(spark, tmp_path):
    path = str(tmp_path / "units.parquet")
    spark.range(3).withColumnRenamed("id", "unit_key").write.parquet(path)
    with pytest.raises(SchemaMismatch):
        check_schema(spark, path, "units")


def test_quarantine_partitions_live_rows(spark, odd_dir):
    target = scratch_path(spark, "validated-test-a")
    staging.validate_sources(spark, odd_dir, target).collect()
    con = duck(odd_dir)
    for table in TABLES:
        passed = spark.read.parquet(os.path.join(target, "passed", table))
        ids = {r.id for r in passed.select("id").collect()}
        qpath = os.path.join(target, "quarantine", table)
        bad = {r.id for r in spark.read.parquet(qpath).select("id").collect()} if os.path.exists(qpath) else set()
        live = {r[0] for r in con.execute(f"SELECT DISTINCT id FROM {table} WHERE deleted_at IS NULL").fetchall()}
        assert ids | bad == live and not ids & bad, table
        assert passed.count() == len(ids), table


def test_counts_come_from_the_quarantine(spark, sf0001):
    target = scratch_path(spark, "validated-test-b")
    counts = staging.validate_sources(spark, sf0001, target)
    # No rule is checked a second time on the sources.
    assert all("/validated-test-b/quarantine/" in name for name in counts.inputFiles())
