-- uses: live_leases, live_lease_units, live_units
SELECT DISTINCT l.status,
  CASE l.status WHEN 'current' THEN 'Current' WHEN 'canceled' THEN 'Canceled' WHEN 'terminated' THEN 'Terminated'
                WHEN 'future' THEN 'Future' ELSE 'null' END AS label
FROM live_leases l WHERE l.status IS NOT NULL
  AND EXISTS (SELECT 1 FROM live_lease_units lu JOIN live_units u ON u.id = lu.unit_id WHERE lu.lease_id = l.id)
