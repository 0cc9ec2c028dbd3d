-- uses: live_properties, live_units, live_tenants, live_leases, active_lease_units, unit_area_share, normalised_lease_unit_charges, lease_deposit_flags
WITH u AS (
  SELECT u.id AS unit_id, u.property_id, p.name AS property_name, TRY_CAST(p.company_relation_id AS INTEGER) AS company_id,
         u.name AS unit_name, coalesce(u.floorplan, ' ') AS floor_plan, s.area, s.share_pct
  FROM live_units u JOIN live_properties p ON p.id = u.property_id JOIN unit_area_share s ON s.unit_id = u.id),
cnt AS (SELECT unit_id, count(*) AS n FROM active_lease_units GROUP BY unit_id)
SELECT u.company_id, u.property_id, u.property_name, u.unit_id, u.unit_name, u.floor_plan, a.lease_id,
  CASE WHEN a.lease_id IS NULL THEN 'VACANT' ELSE 'OCCUPIED' END AS occupancy,
  t.name AS tenant, l.start AS lease_start, l."end" AS lease_end, u.area,
  CASE WHEN a.lease_id IS NULL THEN u.area ELSE u.area / cnt.n END AS allocated_area, u.share_pct,
  CASE WHEN a.lease_id IS NULL THEN u.share_pct ELSE u.share_pct / cnt.n END AS allocated_share_pct,
  f.has_deposit, f.refundable, c.monthly_rent, c.monthly_other, c.annual_rent, c.annual_other,
  CASE WHEN u.area = 0 THEN 0.0 ELSE c.annual_rent / u.area END AS annual_rent_per_area
FROM u
LEFT JOIN active_lease_units a ON a.unit_id = u.unit_id
LEFT JOIN cnt ON cnt.unit_id = u.unit_id
LEFT JOIN live_leases l ON l.id = a.lease_id
LEFT JOIN live_tenants t ON t.id = l.primaryTenantId
LEFT JOIN lease_deposit_flags f ON f.lease_id = a.lease_id
LEFT JOIN normalised_lease_unit_charges c ON c.lease_id = a.lease_id AND c.unit_id = a.unit_id
