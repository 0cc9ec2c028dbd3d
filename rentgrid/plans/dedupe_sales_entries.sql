SELECT lease_id, transaction_date, sales_volume, list_sort(list(DISTINCT id)) AS ids, count(*) AS copies,
  count(DISTINCT id) AS distinct_ids
FROM sales_entry WHERE deleted_at IS NULL
GROUP BY lease_id, transaction_date, sales_volume HAVING count(*) > 1
