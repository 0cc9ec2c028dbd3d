-- uses: live_leases, live_lease_units
SELECT DISTINCT lu.lease_id, lu.unit_id, l.property_id, l.status, l.move_in AS shown_start, l."end" AS lease_end
FROM live_lease_units lu JOIN live_leases l ON l.id = lu.lease_id
WHERE (l.start <= DATE '{D}' AND (l."end" IS NULL OR l."end" > DATE '{D}'))
   OR (coalesce(l.month_to_month, false) AND l.status = 'current')
