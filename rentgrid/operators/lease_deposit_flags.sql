-- uses: live_leases, live_lease_deposits
SELECT l.id AS lease_id,
  CASE WHEN count(d.id) > 0 THEN 'YES' ELSE 'NO' END AS has_deposit,
  CASE WHEN bool_or(d.refundable IS TRUE) AND bool_or(d.refundable IS FALSE) THEN 'MANY'
       WHEN bool_or(d.refundable IS TRUE) THEN 'YES' ELSE 'NO' END AS refundable
FROM live_leases l LEFT JOIN live_lease_deposits d ON d.lease_id = l.id
GROUP BY l.id
