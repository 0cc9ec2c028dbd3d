-- uses: live_units, active_lease_units
SELECT u.id AS unit_id, max(a.lease_end) AS latest_end,
       count(a.lease_id) FILTER (WHERE a.lease_end IS NULL) AS open_leases,
       CASE WHEN max(a.lease_end) IS NOT NULL THEN 'OCCUPIED' ELSE 'VACANT' END AS prior_status
FROM live_units u LEFT JOIN active_lease_units a ON a.unit_id = u.id
GROUP BY u.id
