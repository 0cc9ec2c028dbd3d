-- uses: monthly_charge_series, live_leases, live_tenants
WITH g AS (SELECT property_id, lease_id,
  coalesce(sum(amount) FILTER (WHERE month = DATE '{YEAR}-01-01'), 0) AS first_month,
  coalesce(sum(amount) FILTER (WHERE year(month) = {YEAR}), 0) AS y1,
  coalesce(sum(amount) FILTER (WHERE year(month) = {YEAR} + 1), 0) AS y2,
  coalesce(sum(amount) FILTER (WHERE year(month) = {YEAR} + 2), 0) AS y3,
  coalesce(sum(amount) FILTER (WHERE year(month) = {YEAR} + 3), 0) AS y4,
  coalesce(sum(amount) FILTER (WHERE year(month) = {YEAR} + 4), 0) AS y5
  FROM monthly_charge_series GROUP BY property_id, lease_id)
SELECT g.property_id, g.lease_id, l.name AS lease_name, t.name AS tenant, l.start AS lease_start, l."end" AS lease_end,
  first_month, y1 AS y2026, y2 AS y2027, y3 AS y2028, y4 AS y2029, y5 AS y2030, y1 + y2 + y3 + y4 + y5 AS total
FROM g LEFT JOIN live_leases l ON l.id = g.lease_id LEFT JOIN live_tenants t ON t.id = l.primaryTenantId
