"""Declared schemas of the landed leasing tables and their staged names.

The application database lands one table per folder with raw column names.  Each
table is read with the schema below (never inferred), and staging renames the
columns to the names the reports use.  `STAGED_NAMES` maps raw to staged names;
columns not listed keep their raw name.
"""

from __future__ import annotations

from pyspark.sql import types as T

L, S, D, TS, B, DB, I = (T.LongType(), T.StringType(), T.DateType(), T.TimestampType(),
                         T.BooleanType(), T.DoubleType(), T.IntegerType())


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


RAW_SCHEMAS: dict[str, T.StructType] = {
    "properties": _schema(
        ("id", L), ("name", S), ("entity_id", S), ("company_relation_id", S),
        ("property_location_id", S), ("department", S), ("class_id", S), ("status", S),
        ("property_type", S), ("created_at", TS), ("deleted_at", TS)),
    "units": _schema(
        ("id", L), ("property_id", L), ("unit_location_id", S), ("name", S), ("city", S),
        ("floorplan", S), ("unit_class", S), ("total_square_footage", DB), ("status", S),
        ("available", D), ("actual_move_in_date", D), ("created_at", TS), ("deleted_at", TS)),
    "unit_square_footage_items": _schema(
        ("id", L), ("unit_id", L), ("square_footage_type", S), ("value", DB), ("as_of_date", D),
        ("created_at", TS), ("deleted_at", TS)),
    "tenants": _schema(
        ("id", L), ("tenant_id", S), ("vendor_id", S), ("name", S), ("email", S), ("balance", DB),
        ("created_at", TS), ("deleted_at", TS)),
    "leases": _schema(
        ("id", L), ("name", S), ("property_id", L), ("company_relation_id", I),
        ("primaryTenantId", L), ("created_at", TS), ("start", D), ("end", D), ("move_in", D),
        ("intended_move_out", D), ("actual_move_out", D), ("status", S), ("month_to_month", B),
        ("lease_termination", D), ("reason_for_termination", S), ("deleted_at", TS)),
    "lease_units": _schema(
        ("id", L), ("lease_id", L), ("unit_id", L), ("move_in", D), ("deleted_at", TS)),
    "property_charge_controls": _schema(
        ("id", L), ("property_id", L), ("item_id", S), ("base_rent", B), ("deleted_at", TS)),
    "lease_recurring_charges": _schema(
        ("id", L), ("lease_id", L), ("unit_id", L), ("order_entry_item_id", S),
        ("recovery_control_id", L), ("terminate_date", D), ("deleted_at", TS)),
    "lease_recurring_charge_amounts": _schema(
        ("id", L), ("recurring_charge_id", L), ("amount", DB), ("frequency", S),
        ("effective_date", D), ("created_at", TS), ("deleted_at", TS)),
    "lease_deposits": _schema(
        ("id", L), ("lease_id", L), ("unit_id", L), ("tenant_id", L), ("company_relation_id", S),
        ("type", S), ("refundable", B), ("invoice_number", S), ("letter_of_credit_amount", DB),
        ("letter_of_credit_attachment", S), ("letter_of_credit_bank", S),
        ("letter_of_credit_expiration_date", D), ("created_at", TS), ("deleted_at", TS)),
    "rent_percentages": _schema(
        ("id", L), ("lease_id", L), ("overage_start_date", D), ("overage_end_date", D),
        ("months_frequency", I), ("item_id", S), ("sale_type", S), ("deleted_at", TS)),
    "sales_entry": _schema(
        ("id", L), ("lease_id", L), ("transaction_date", D), ("sales_volume", DB),
        ("created_at", TS), ("deleted_at", TS)),
}

# Raw column -> staged column, per table.  Ids become <entity>_id so joins read plainly.
STAGED_NAMES: dict[str, dict[str, str]] = {
    "properties": {"id": "property_id", "name": "property_name", "company_relation_id": "company_id",
                   "property_location_id": "location_id", "department": "department_id",
                   "status": "property_status"},
    "units": {"id": "unit_id", "name": "unit_name", "floorplan": "floor_plan",
              "total_square_footage": "base_area", "status": "unit_status"},
    "unit_square_footage_items": {"id": "area_item_id", "square_footage_type": "area_type",
                                  "value": "area_value"},
    "tenants": {"id": "tenant_id", "tenant_id": "external_tenant_id", "name": "tenant_name"},
    "leases": {"id": "lease_id", "name": "lease_name", "company_relation_id": "lease_company_id",
               "primaryTenantId": "primary_tenant_id", "created_at": "lease_created_at",
               "start": "lease_start", "end": "lease_end", "status": "lease_status"},
    "lease_units": {"id": "lease_unit_id", "move_in": "unit_move_in"},
    "property_charge_controls": {"id": "control_id"},
    "lease_recurring_charges": {"id": "charge_id", "order_entry_item_id": "item_id"},
    "lease_recurring_charge_amounts": {"id": "amount_id", "recurring_charge_id": "charge_id"},
    "lease_deposits": {"id": "deposit_id", "company_relation_id": "company_id", "type": "deposit_type"},
    "rent_percentages": {"id": "rule_id"},
    "sales_entry": {"id": "sale_id"},
}

# Tables whose landed files may hold exact re-delivered copies of a row (same id).
# The others carry each id once, so staging them needs no de-duplication shuffle.
REDELIVERED = frozenset({
    "unit_square_footage_items", "lease_units", "property_charge_controls",
    "lease_recurring_charge_amounts", "sales_entry",
})

TABLES = tuple(RAW_SCHEMAS)

# Tables the abstracts, clause, insurance, recovery and CPI reports read when they are landed.
OPTIONAL_SCHEMAS: dict[str, T.StructType] = {
    "lease_late_charges": _schema(
        ("id", L), ("description", S), ("minimum_lease_balance", DB), ("suppress_charge_under", DB),
        ("lease_id", L), ("process_by", S), ("created_at", TS), ("deleted_at", TS)),
    "lease_late_charge_steps": _schema(
        ("id", L), ("late_charge_type", S), ("grace_days", DB), ("frequency", S), ("repeat_factor", I),
        ("calculation_type", S), ("flat_amount", DB), ("percentage", DB), ("lease_late_charge_id", L),
        ("created_at", TS), ("deleted_at", TS)),
    "lease_options": _schema(
        ("id", L), ("lease_category", S), ("notification_date", D), ("expiration_date", D),
        ("property_manager_email", S), ("description", S), ("leaseId", L), ("property_id", L), ("unit_id", L),
        ("note", S), ("sent", B), ("created_at", TS), ("deleted_at", TS)),
    "insurances": _schema(
        ("id", L), ("insurance_type", S), ("company", S), ("policy_number", S), ("email_to", S),
        ("effective_date", D), ("expiration_date", D), ("insurance_value", DB), ("lease_id", L),
        ("property_id", L), ("notification_date", D), ("email_cc", S), ("deleted_at", TS)),
    "lease_recovery_control": _schema(
        ("id", L), ("name", S), ("calculation_control_base_amount", DB), ("calculation_control_base_year", S),
        ("deleted_at", TS)),
    "recovery_control_expense_category": _schema(
        ("id", L), ("lease_recovery_control_id", L), ("manual_percent", DB), ("deleted_at", TS)),
    "unit_utilities": _schema(
        ("id", L), ("unit_id", L), ("name", S), ("description", S), ("deleted_at", TS)),
    "lease_recurring_charge_cpi_controls": _schema(
        ("id", L), ("lease_recurring_charge_id", L), ("next_adjustment_date", D), ("index_1", S), ("area_1", S),
        ("floor_percent", DB), ("deleted_at", TS)),
    "cpi_history": _schema(
        ("id", L), ("recurring_charge_id", L), ("created_at", TS), ("charges_detail", S),
        ("calculation_details", S), ("deleted_at", TS)),
}
