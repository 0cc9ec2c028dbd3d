-- uses: live_leases, live_lease_units, live_units
SELECT DISTINCT CASE WHEN l.month_to_month THEN 'True' ELSE 'False' END AS value
FROM live_leases l
WHERE EXISTS (SELECT 1 FROM live_lease_units lu JOIN live_units u ON u.id = lu.unit_id WHERE lu.lease_id = l.id)
