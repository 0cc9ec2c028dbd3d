-- uses: live_units, live_leases, live_lease_units
WITH p AS (SELECT DISTINCT lu.unit_id, l.id AS lease_id, l.start AS lease_start, l."end" AS lease_end
           FROM live_lease_units lu JOIN live_units u ON u.id = lu.unit_id JOIN live_leases l ON l.id = lu.lease_id
           WHERE l.status IS NULL OR l.status <> 'canceled'),
q AS (SELECT *, lag(lease_id) OVER w AS prev_lease_id, lag(lease_end) OVER w AS prev_end
      FROM p WINDOW w AS (PARTITION BY unit_id ORDER BY lease_start, lease_id))
SELECT unit_id, lease_id, lease_start, prev_lease_id, prev_end, (lease_start - prev_end - 1)::BIGINT AS gap_days
FROM q WHERE prev_lease_id IS NOT NULL
