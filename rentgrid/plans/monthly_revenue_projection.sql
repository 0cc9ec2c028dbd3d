-- uses: monthly_charge_series, live_leases, live_tenants
WITH s AS (SELECT * FROM monthly_charge_series WHERE year(month) = {YEAR}),
g AS (SELECT property_id, lease_id, item_id,
  coalesce(sum(amount) FILTER (WHERE month(month) = 1), 0) AS m01, coalesce(sum(amount) FILTER (WHERE month(month) = 2), 0) AS m02,
  coalesce(sum(amount) FILTER (WHERE month(month) = 3), 0) AS m03, coalesce(sum(amount) FILTER (WHERE month(month) = 4), 0) AS m04,
  coalesce(sum(amount) FILTER (WHERE month(month) = 5), 0) AS m05, coalesce(sum(amount) FILTER (WHERE month(month) = 6), 0) AS m06,
  coalesce(sum(amount) FILTER (WHERE month(month) = 7), 0) AS m07, coalesce(sum(amount) FILTER (WHERE month(month) = 8), 0) AS m08,
  coalesce(sum(amount) FILTER (WHERE month(month) = 9), 0) AS m09, coalesce(sum(amount) FILTER (WHERE month(month) = 10), 0) AS m10,
  coalesce(sum(amount) FILTER (WHERE month(month) = 11), 0) AS m11, coalesce(sum(amount) FILTER (WHERE month(month) = 12), 0) AS m12
  FROM s GROUP BY property_id, lease_id, item_id)
SELECT g.property_id, g.lease_id, g.item_id, l.name AS lease_name, l.start AS lease_start, l."end" AS lease_end,
  t.name AS tenant, m01, m02, m03, m04, m05, m06, m07, m08, m09, m10, m11, m12,
  m01 + m02 + m03 + m04 + m05 + m06 + m07 + m08 + m09 + m10 + m11 + m12 AS year_total
FROM g LEFT JOIN live_leases l ON l.id = g.lease_id LEFT JOIN live_tenants t ON t.id = l.primaryTenantId
