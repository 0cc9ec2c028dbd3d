"""Builds a small leasing dataset folder from hand-written rows, for hand-computed test cases."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from rentgrid.sources.schemas import RAW_SCHEMAS

DEFAULTS = {
    "properties": dict(name="Test Plaza", entity_id="E1", company_relation_id="1", property_location_id="PL1",
                       department="D1", class_id="C1", status="Active", property_type="Retail",
                       created_at=dt.datetime(2015, 1, 1)),
    "units": dict(property_id=1, unit_location_id="UL", name="Unit 1", city="Town", floorplan="Inline",
                  unit_class="Retail", total_square_footage=1000.0, status="active", available=dt.date(2015, 1, 1),
                  created_at=dt.datetime(2015, 1, 1)),
    "unit_square_footage_items": dict(square_footage_type="Total", created_at=dt.datetime(2015, 1, 1)),
    "tenants": dict(tenant_id="T", name="Tenant", created_at=dt.datetime(2015, 1, 1)),
    "leases": dict(name="Lease", property_id=1, company_relation_id=1, primaryTenantId=1,
                   created_at=dt.datetime(2015, 1, 1), status="current", month_to_month=False),
    "lease_units": dict(),
    "property_charge_controls": dict(property_id=1),
    "lease_recurring_charges": dict(),
    "lease_recurring_charge_amounts": dict(frequency="Monthly", created_at=dt.datetime(2015, 1, 1)),
    "lease_deposits": dict(company_relation_id="1", type="Security Deposit", created_at=dt.datetime(2015, 1, 1)),
    "rent_percentages": dict(months_frequency=1, item_id="PCT"),
    "sales_entry": dict(created_at=dt.datetime(2024, 1, 1)),
}


def build(spark, tables: dict[str, list[dict]], base: str | None = None) -> str:
    """Write each table (missing ones empty) as Parquet; returns the folder."""
    base = base or tempfile.mkdtemp(prefix="rentgrid-cases-")
    for name, schema in RAW_SCHEMAS.items():
        rows = []
        for i, given in enumerate(tables.get(name, []), 1):
            row = {"id": i, "deleted_at": None, **DEFAULTS[name], **given}
            rows.append(tuple(row.get(f.name) for f in schema.fields))
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("overwrite").parquet(
            os.path.join(base, f"{name}.parquet"))
    return base
