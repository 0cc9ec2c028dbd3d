-- uses: live_sales_entry, live_rent_percentages, live_leases, live_lease_units, live_units
WITH k AS (SELECT i AS k, (DATE '{D}' - INTERVAL (i) MONTH)::DATE AS day FROM range(13) r(i)),
s AS (SELECT lease_id, date_trunc('month', transaction_date)::DATE AS month, sum(sales_volume) AS v
      FROM live_sales_entry WHERE transaction_date >= (DATE '{D}' - INTERVAL 12 MONTH)::DATE AND transaction_date <= DATE '{D}'
      GROUP BY ALL),
lu AS (SELECT x.lease_id, count(*) AS n, string_agg(x.name, '/' ORDER BY x.name) AS units, max(x.base) AS area
       FROM (SELECT DISTINCT lu.lease_id, u.id, u.name, u.total_square_footage AS base
             FROM live_lease_units lu JOIN live_units u ON u.id = lu.unit_id) x
       GROUP BY x.lease_id),
r AS (SELECT rp.* FROM live_rent_percentages rp JOIN live_leases l ON l.id = rp.lease_id
      WHERE rp.lease_id IN (SELECT lease_id FROM s)),
cells AS (
  SELECT r.id AS rule_id, k.k, s.v * lu.n AS sv, k.day, r.overage_start_date AS st, r.overage_end_date AS en
  FROM r CROSS JOIN k LEFT JOIN s ON s.lease_id = r.lease_id AND s.month = date_trunc('month', k.day)::DATE
  LEFT JOIN lu ON lu.lease_id = r.lease_id)
SELECT r.id AS rule_id, r.lease_id, r.item_id, lu.units, lu.area,
  list(c.sv ORDER BY c.k) AS sales,
  list(CASE WHEN c.day <= c.st OR c.day > c.en THEN '   '
            WHEN c.day > c.st AND c.day <= c.en AND c.sv > 0 THEN 'CER'
            WHEN c.day > c.st AND c.day <= c.en AND (c.sv IS NULL OR c.sv = 0) THEN ' * '
            ELSE 'Not_end' END ORDER BY c.k) AS status
FROM r LEFT JOIN lu ON lu.lease_id = r.lease_id JOIN cells c ON c.rule_id = r.id
GROUP BY r.id, r.lease_id, r.item_id, lu.units, lu.area
