-- uses: live_properties, live_units, live_tenants, live_leases, live_lease_units
SELECT DISTINCT lu.lease_id, lu.unit_id, u.property_id, l.name AS lease_name, l.status, l.start AS lease_start,
  l."end" AS lease_end, t.name AS tenant, p.name AS property_name, u.name AS unit_name, u.city,
  u.total_square_footage AS base_area
FROM live_lease_units lu JOIN live_leases l ON l.id = lu.lease_id
JOIN live_units u ON u.id = lu.unit_id JOIN live_properties p ON p.id = u.property_id
JOIN live_tenants t ON t.id = l.primaryTenantId
WHERE l.status IN ('current', 'terminated', 'future')
