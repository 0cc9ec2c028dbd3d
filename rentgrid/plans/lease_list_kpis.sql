-- uses: lease_list
SELECT count(DISTINCT property_name) AS properties, count(DISTINCT tenant) AS tenants, count(DISTINCT unit_name) AS units,
  count(DISTINCT lease_name) FILTER (WHERE status = 'current') AS current_leases,
  count(DISTINCT lease_name) FILTER (WHERE status = 'terminated') AS terminated_leases,
  count(DISTINCT lease_name) FILTER (WHERE status = 'future') AS future_leases
FROM lease_list
