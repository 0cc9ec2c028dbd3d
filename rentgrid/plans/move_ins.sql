-- uses: live_properties, live_units, live_tenants, live_leases, live_lease_units, unit_area_as_of_t, unit_prior_occupancy_f
WITH r AS (
  SELECT DISTINCT lu.lease_id, lu.unit_id, u.property_id, l.name AS lease_name, l.status, t.name AS tenant,
         u.name AS unit_name, l.move_in
  FROM live_lease_units lu JOIN live_leases l ON l.id = lu.lease_id
  JOIN live_units u ON u.id = lu.unit_id JOIN live_properties p ON p.id = u.property_id
  JOIN live_tenants t ON t.id = l.primaryTenantId
  WHERE l.status IN ('current', 'canceled', 'terminated', 'future') AND u.status = 'active'
    AND l.move_in >= DATE '{F}' AND l.move_in < DATE '{T}'),
g AS (
  SELECT r.*, a.area, o.prior_status, o.latest_end, o.open_leases,
    CASE WHEN o.latest_end IS NULL THEN r.move_in - DATE '{F}'
         WHEN o.open_leases >= 1 OR r.move_in < o.latest_end THEN 0
         WHEN r.move_in > o.latest_end THEN r.move_in - o.latest_end END AS days
  FROM r LEFT JOIN unit_area_as_of_t a ON a.unit_id = r.unit_id
  LEFT JOIN unit_prior_occupancy_f o ON o.unit_id = r.unit_id)
SELECT lease_id, unit_id, property_id, lease_name, status, tenant, unit_name, move_in, area, prior_status,
  latest_end AS previous_lease_end,
  CASE WHEN latest_end IS NOT NULL AND open_leases < 1 AND move_in = latest_end THEN NULL
       ELSE CAST(round(days / 30.44) AS BIGINT) END AS gap_months,
  CASE WHEN latest_end IS NOT NULL AND open_leases < 1 AND move_in = latest_end THEN 0.0
       ELSE round(days / 30.44 / 12, 2) END AS gap_years
FROM g
