-- uses: live_lease_deposits, live_leases
SELECT DISTINCT d.type AS deposit_type, d.refundable FROM live_lease_deposits d
WHERE EXISTS (SELECT 1 FROM live_leases l WHERE l.id = d.lease_id AND l.status IS NOT NULL AND l.status <> 'canceled')
