-- uses: live_lease_deposits, live_lease_recurring_charge_amounts, live_lease_recurring_charges, live_lease_units, live_leases, live_properties, live_rent_percentages, live_sales_entry, live_tenants, live_units
SELECT 'units' AS table_name, 'orphan_property_id' AS rule, count(DISTINCT id) AS violations FROM live_units x
WHERE NOT EXISTS (SELECT 1 FROM live_properties y WHERE y.id = x."property_id")
UNION ALL
SELECT 'leases' AS table_name, 'orphan_property_id' AS rule, count(DISTINCT id) AS violations FROM live_leases x
WHERE NOT EXISTS (SELECT 1 FROM live_properties y WHERE y.id = x."property_id")
UNION ALL
SELECT 'leases' AS table_name, 'orphan_primaryTenantId' AS rule, count(DISTINCT id) AS violations FROM live_leases x
WHERE "primaryTenantId" IS NOT NULL AND NOT EXISTS (SELECT 1 FROM live_tenants y WHERE y.id = x."primaryTenantId")
UNION ALL
SELECT 'lease_units' AS table_name, 'orphan_lease_id' AS rule, count(DISTINCT id) AS violations FROM live_lease_units x
WHERE NOT EXISTS (SELECT 1 FROM live_leases y WHERE y.id = x."lease_id")
UNION ALL
SELECT 'lease_units' AS table_name, 'orphan_unit_id' AS rule, count(DISTINCT id) AS violations FROM live_lease_units x
WHERE NOT EXISTS (SELECT 1 FROM live_units y WHERE y.id = x."unit_id")
UNION ALL
SELECT 'lease_recurring_charges' AS table_name, 'orphan_lease_id' AS rule, count(DISTINCT id) AS violations FROM live_lease_recurring_charges x
WHERE NOT EXISTS (SELECT 1 FROM live_leases y WHERE y.id = x."lease_id")
UNION ALL
SELECT 'lease_recurring_charges' AS table_name, 'orphan_unit_id' AS rule, count(DISTINCT id) AS violations FROM live_lease_recurring_charges x
WHERE NOT EXISTS (SELECT 1 FROM live_units y WHERE y.id = x."unit_id")
UNION ALL
SELECT 'lease_recurring_charge_amounts' AS table_name, 'orphan_recurring_charge_id' AS rule, count(DISTINCT id) AS violations FROM live_lease_recurring_charge_amounts x
WHERE NOT EXISTS (SELECT 1 FROM live_lease_recurring_charges y WHERE y.id = x."recurring_charge_id")
UNION ALL
SELECT 'lease_deposits' AS table_name, 'orphan_lease_id' AS rule, count(DISTINCT id) AS violations FROM live_lease_deposits x
WHERE NOT EXISTS (SELECT 1 FROM live_leases y WHERE y.id = x."lease_id")
UNION ALL
SELECT 'rent_percentages' AS table_name, 'orphan_lease_id' AS rule, count(DISTINCT id) AS violations FROM live_rent_percentages x
WHERE NOT EXISTS (SELECT 1 FROM live_leases y WHERE y.id = x."lease_id")
UNION ALL
SELECT 'sales_entry' AS table_name, 'orphan_lease_id' AS rule, count(DISTINCT id) AS violations FROM live_sales_entry x
WHERE NOT EXISTS (SELECT 1 FROM live_leases y WHERE y.id = x."lease_id")
UNION ALL
SELECT 'lease_recurring_charge_amounts' AS table_name, 'bad_frequency' AS rule, count(DISTINCT id) AS violations
FROM live_lease_recurring_charge_amounts WHERE frequency IS NULL OR frequency NOT IN ('Monthly', 'Weekly', 'Bi-weekly', 'Quarterly', 'Semi-annually', 'Annually', 'One Time')
UNION ALL
SELECT 'leases' AS table_name, 'end_before_start' AS rule, count(DISTINCT id) AS violations FROM live_leases WHERE "end" < start
UNION ALL
SELECT 'sales_entry' AS table_name, 'sale_outside_lease' AS rule, count(DISTINCT s.id) AS violations
FROM live_sales_entry s JOIN live_leases l ON l.id = s.lease_id
WHERE s.transaction_date < l.start OR (l."end" IS NOT NULL AND s.transaction_date > l."end")
