-- uses: live_sales_entry, live_leases
SELECT s.lease_id, date_trunc('month', s.transaction_date)::DATE AS month, sum(s.sales_volume) AS sales,
  count(DISTINCT s.id) AS entries
FROM live_sales_entry s WHERE s.lease_id IN (SELECT id FROM live_leases)
GROUP BY s.lease_id, date_trunc('month', s.transaction_date)::DATE
