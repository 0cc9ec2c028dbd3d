-- uses: live_leases, live_lease_recurring_charges
SELECT DISTINCT l.status, l.name AS lease_name FROM live_leases l
WHERE EXISTS (SELECT 1 FROM live_lease_recurring_charges c WHERE c.lease_id = l.id)
