-- uses: live_leases, live_lease_units
SELECT lu.lease_id, lu.unit_id, l.property_id, l.status, l.start AS lease_start, l."end" AS lease_end,
       coalesce(l.month_to_month, false) AS month_to_month,
       min(coalesce(lu.move_in, l.start)) AS unit_move_in
FROM live_lease_units lu JOIN live_leases l ON l.id = lu.lease_id
WHERE l.status IS NOT NULL AND l.status <> 'canceled'
  AND coalesce(lu.move_in, l.start) <= DATE '{D}'
  AND ((coalesce(l.month_to_month, false) AND (l.lease_termination IS NULL OR l.lease_termination > DATE '{D}'))
       OR l."end" IS NULL OR l."end" > DATE '{D}')
GROUP BY lu.lease_id, lu.unit_id, l.property_id, l.status, l.start, l."end", coalesce(l.month_to_month, false)
