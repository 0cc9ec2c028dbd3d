-- uses: live_leases, live_lease_units
SELECT lu.lease_id, lu.unit_id, l."end" AS lease_end
FROM live_lease_units lu JOIN live_leases l ON l.id = lu.lease_id
WHERE l.status IS NOT NULL AND l.status <> 'canceled'
  AND coalesce(lu.move_in, l.start) <= DATE '{F}'
  AND ((coalesce(l.month_to_month, false) AND (l.lease_termination IS NULL OR l.lease_termination > DATE '{F}'))
       OR l."end" IS NULL OR l."end" > DATE '{F}')
GROUP BY lu.lease_id, lu.unit_id, l."end"
