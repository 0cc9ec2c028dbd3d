-- uses: live_leases, live_rent_percentages
WITH e AS (
  SELECT *, date_trunc('month', transaction_date)::DATE AS month, date_trunc('month', transaction_date) + INTERVAL 2 MONTH AS closed
  FROM (SELECT DISTINCT * FROM sales_entry)),
k AS (SELECT *, created_at < closed AND (deleted_at IS NULL OR deleted_at >= closed) AS then_known, deleted_at IS NULL AS now_known FROM e),
g AS (
  SELECT lease_id, month, coalesce(sum(sales_volume) FILTER (then_known), 0) AS closed_sales,
         coalesce(sum(sales_volume) FILTER (now_known), 0) AS current_sales,
         count(*) FILTER (now_known AND created_at >= closed) AS late_entries,
         count(*) FILTER (then_known AND NOT now_known) AS withdrawn_entries
  FROM k GROUP BY lease_id, month)
SELECT lease_id, month, closed_sales, current_sales, round(current_sales - closed_sales, 2) AS revision, late_entries, withdrawn_entries,
       EXISTS (SELECT 1 FROM live_rent_percentages r WHERE r.lease_id = g.lease_id AND r.overage_start_date <= last_day(g.month)
               AND (r.overage_end_date IS NULL OR r.overage_end_date >= g.month)) AS has_rule
FROM g WHERE late_entries + withdrawn_entries > 0 AND lease_id IN (SELECT id FROM live_leases)
