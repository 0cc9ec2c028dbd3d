-- uses: live_properties, live_units, live_tenants, live_leases, live_lease_units, unit_area_as_of_t
SELECT r.*, a.area, r2.actual_move_out, r2.intended_move_out, r2.lease_end, r2.reason_for_termination
FROM (
  SELECT DISTINCT lu.lease_id, lu.unit_id, u.property_id, l.name AS lease_name, l.status, t.name AS tenant, u.name AS unit_name
  FROM live_lease_units lu JOIN live_leases l ON l.id = lu.lease_id
  JOIN live_units u ON u.id = lu.unit_id JOIN live_properties p ON p.id = u.property_id
  JOIN live_tenants t ON t.id = l.primaryTenantId
  WHERE l.status IN ('current', 'canceled', 'terminated', 'future') AND u.status = 'active'
    AND least(l.actual_move_out, l.intended_move_out, l."end") < DATE '{T}'
    AND greatest(l.actual_move_out, l.intended_move_out, l."end") >= DATE '{F}') r
JOIN (SELECT id, actual_move_out, intended_move_out, "end" AS lease_end, reason_for_termination FROM live_leases) r2 ON r2.id = r.lease_id
LEFT JOIN unit_area_as_of_t a ON a.unit_id = r.unit_id
