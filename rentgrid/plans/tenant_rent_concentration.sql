-- uses: summarized_rent_roll, live_leases, live_tenants
WITH r AS (SELECT s.*, l.primaryTenantId AS tid FROM summarized_rent_roll s JOIN live_leases l ON l.id = s.lease_id),
tot AS (SELECT sum(monthly_rent) AS total FROM r),
pt AS (SELECT tid, sum(monthly_rent) AS monthly_rent, count(DISTINCT lease_id) AS leases FROM r WHERE tid IS NOT NULL GROUP BY tid)
SELECT pt.tid AS tenant_id, t.name AS tenant_name, pt.leases, pt.monthly_rent,
  CASE WHEN tot.total = 0 THEN NULL ELSE pt.monthly_rent * 100.0 / tot.total END AS share_pct,
  rank() OVER (ORDER BY pt.monthly_rent DESC) AS rank
FROM pt CROSS JOIN tot LEFT JOIN live_tenants t ON t.id = pt.tid
