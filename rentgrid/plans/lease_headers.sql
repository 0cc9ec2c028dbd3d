-- uses: live_properties, live_tenants, live_leases
SELECT l.id AS lease_id, l.name AS lease_name, l.property_id, l.start AS lease_start, l."end" AS lease_end, l.move_in,
  CASE l.status WHEN 'current' THEN 'Current' WHEN 'canceled' THEN 'Canceled' WHEN 'terminated' THEN 'Terminated'
                WHEN 'future' THEN 'Future' ELSE 'null' END AS status_label,
  CASE WHEN l.month_to_month THEN 'YES' WHEN NOT l.month_to_month THEN 'NO' END AS month_to_month_label,
  t.name AS tenant, t.email, t.balance
FROM live_leases l JOIN live_properties p ON p.id = l.property_id JOIN live_tenants t ON t.id = l.primaryTenantId
