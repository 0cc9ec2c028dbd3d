SELECT 'stg_properties' AS view_name, count(DISTINCT id) FILTER (WHERE deleted_at IS NULL) AS rows FROM properties
UNION ALL
SELECT 'stg_units' AS view_name, count(DISTINCT id) FILTER (WHERE deleted_at IS NULL) AS rows FROM units
UNION ALL
SELECT 'stg_unit_square_footage_items' AS view_name, count(DISTINCT id) FILTER (WHERE deleted_at IS NULL) AS rows FROM unit_square_footage_items
UNION ALL
SELECT 'stg_tenants' AS view_name, count(DISTINCT id) FILTER (WHERE deleted_at IS NULL) AS rows FROM tenants
UNION ALL
SELECT 'stg_leases' AS view_name, count(DISTINCT id) FILTER (WHERE deleted_at IS NULL) AS rows FROM leases
UNION ALL
SELECT 'stg_lease_units' AS view_name, count(DISTINCT id) FILTER (WHERE deleted_at IS NULL) AS rows FROM lease_units
UNION ALL
SELECT 'stg_property_charge_controls' AS view_name, count(DISTINCT id) FILTER (WHERE deleted_at IS NULL) AS rows FROM property_charge_controls
UNION ALL
SELECT 'stg_lease_recurring_charges' AS view_name, count(DISTINCT id) FILTER (WHERE deleted_at IS NULL) AS rows FROM lease_recurring_charges
UNION ALL
SELECT 'stg_lease_recurring_charge_amounts' AS view_name, count(DISTINCT id) FILTER (WHERE deleted_at IS NULL) AS rows FROM lease_recurring_charge_amounts
UNION ALL
SELECT 'stg_lease_deposits' AS view_name, count(DISTINCT id) FILTER (WHERE deleted_at IS NULL) AS rows FROM lease_deposits
UNION ALL
SELECT 'stg_rent_percentages' AS view_name, count(DISTINCT id) FILTER (WHERE deleted_at IS NULL) AS rows FROM rent_percentages
UNION ALL
SELECT 'stg_sales_entry' AS view_name, count(DISTINCT id) FILTER (WHERE deleted_at IS NULL) AS rows FROM sales_entry
