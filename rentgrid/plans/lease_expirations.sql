-- uses: live_properties, live_units, live_tenants, live_leases, live_lease_units
WITH tot AS (SELECT property_id, sum(total_square_footage) AS s FROM live_units GROUP BY property_id)
SELECT DISTINCT lu.lease_id, lu.unit_id, u.property_id, l.name AS lease_name, t.name AS tenant, u.name AS unit_name,
  l."end" AS lease_end, CAST(year(l."end") AS INTEGER) AS end_year, u.total_square_footage AS base_area,
  CASE WHEN tot.s = 0 THEN NULL ELSE u.total_square_footage * 100.0 / tot.s END AS area_pct
FROM live_lease_units lu JOIN live_leases l ON l.id = lu.lease_id
JOIN live_units u ON u.id = lu.unit_id JOIN live_properties p ON p.id = u.property_id
LEFT JOIN live_tenants t ON t.id = l.primaryTenantId
LEFT JOIN tot ON tot.property_id = u.property_id
WHERE l.status IN ('current', 'terminated', 'future') AND l."end" >= DATE '{XF}' AND l."end" <= DATE '{XT}'
