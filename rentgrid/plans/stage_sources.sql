SELECT 'properties' AS table_name, count(*) AS raw_rows, count(*) FILTER (WHERE deleted_at IS NOT NULL) AS deleted_rows,
  count(DISTINCT id) FILTER (WHERE deleted_at IS NULL) AS staged_rows FROM properties
UNION ALL
SELECT 'units' AS table_name, count(*) AS raw_rows, count(*) FILTER (WHERE deleted_at IS NOT NULL) AS deleted_rows,
  count(DISTINCT id) FILTER (WHERE deleted_at IS NULL) AS staged_rows FROM units
UNION ALL
SELECT 'unit_square_footage_items' AS table_name, count(*) AS raw_rows, count(*) FILTER (WHERE deleted_at IS NOT NULL) AS deleted_rows,
  count(DISTINCT id) FILTER (WHERE deleted_at IS NULL) AS staged_rows FROM unit_square_footage_items
UNION ALL
SELECT 'tenants' AS table_name, count(*) AS raw_rows, count(*) FILTER (WHERE deleted_at IS NOT NULL) AS deleted_rows,
  count(DISTINCT id) FILTER (WHERE deleted_at IS NULL) AS staged_rows FROM tenants
UNION ALL
SELECT 'leases' AS table_name, count(*) AS raw_rows, count(*) FILTER (WHERE deleted_at IS NOT NULL) AS deleted_rows,
  count(DISTINCT id) FILTER (WHERE deleted_at IS NULL) AS staged_rows FROM leases
UNION ALL
SELECT 'lease_units' AS table_name, count(*) AS raw_rows, count(*) FILTER (WHERE deleted_at IS NOT NULL) AS deleted_rows,
  count(DISTINCT id) FILTER (WHERE deleted_at IS NULL) AS staged_rows FROM lease_units
UNION ALL
SELECT 'property_charge_controls' AS table_name, count(*) AS raw_rows, count(*) FILTER (WHERE deleted_at IS NOT NULL) AS deleted_rows,
  count(DISTINCT id) FILTER (WHERE deleted_at IS NULL) AS staged_rows FROM property_charge_controls
UNION ALL
SELECT 'lease_recurring_charges' AS table_name, count(*) AS raw_rows, count(*) FILTER (WHERE deleted_at IS NOT NULL) AS deleted_rows,
  count(DISTINCT id) FILTER (WHERE deleted_at IS NULL) AS staged_rows FROM lease_recurring_charges
UNION ALL
SELECT 'lease_recurring_charge_amounts' AS table_name, count(*) AS raw_rows, count(*) FILTER (WHERE deleted_at IS NOT NULL) AS deleted_rows,
  count(DISTINCT id) FILTER (WHERE deleted_at IS NULL) AS staged_rows FROM lease_recurring_charge_amounts
UNION ALL
SELECT 'lease_deposits' AS table_name, count(*) AS raw_rows, count(*) FILTER (WHERE deleted_at IS NOT NULL) AS deleted_rows,
  count(DISTINCT id) FILTER (WHERE deleted_at IS NULL) AS staged_rows FROM lease_deposits
UNION ALL
SELECT 'rent_percentages' AS table_name, count(*) AS raw_rows, count(*) FILTER (WHERE deleted_at IS NOT NULL) AS deleted_rows,
  count(DISTINCT id) FILTER (WHERE deleted_at IS NULL) AS staged_rows FROM rent_percentages
UNION ALL
SELECT 'sales_entry' AS table_name, count(*) AS raw_rows, count(*) FILTER (WHERE deleted_at IS NOT NULL) AS deleted_rows,
  count(DISTINCT id) FILTER (WHERE deleted_at IS NULL) AS staged_rows FROM sales_entry
