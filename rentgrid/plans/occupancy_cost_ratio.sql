-- uses: live_leases, live_rent_percentages, live_sales_entry, summarized_rent_roll
WITH l AS (SELECT id AS lease_id FROM live_leases WHERE id IN (SELECT lease_id FROM live_rent_percentages)),
s AS (SELECT lease_id, sum(sales_volume) AS s FROM live_sales_entry
      WHERE transaction_date > DATE '{D}' - INTERVAL 12 MONTH AND transaction_date <= DATE '{D}' GROUP BY lease_id),
r AS (SELECT lease_id, sum(annual_rent) AS a FROM summarized_rent_roll WHERE lease_id IS NOT NULL GROUP BY lease_id)
SELECT l.lease_id, coalesce(s.s, 0) AS sales_12m, coalesce(r.a, 0) AS annual_rent,
  CASE WHEN coalesce(s.s, 0) > 0 THEN coalesce(r.a, 0) / s.s END AS ratio
FROM l LEFT JOIN s ON s.lease_id = l.lease_id LEFT JOIN r ON r.lease_id = l.lease_id
