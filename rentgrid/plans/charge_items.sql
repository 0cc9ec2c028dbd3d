-- uses: live_lease_recurring_charges
SELECT DISTINCT order_entry_item_id AS item_id FROM live_lease_recurring_charges
WHERE terminate_date IS NULL OR terminate_date >= DATE '{D}'
