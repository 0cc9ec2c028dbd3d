-- uses: live_lease_recurring_charges, live_lease_recurring_charge_amounts, live_units, live_property_charge_controls, active_lease_units
WITH ctl AS (SELECT property_id, item_id, bool_or(coalesce(base_rent, false)) AS is_rent
             FROM live_property_charge_controls GROUP BY property_id, item_id),
s AS (
  SELECT DISTINCT c.lease_id, c.unit_id, a.recurring_charge_id AS charge_id, a.effective_date, a.amount, a.frequency
  FROM live_lease_recurring_charge_amounts a
  JOIN live_lease_recurring_charges c ON c.id = a.recurring_charge_id
  JOIN live_units u ON u.id = c.unit_id
  JOIN ctl ON ctl.property_id = u.property_id AND ctl.item_id = c.order_entry_item_id AND ctl.is_rent
  WHERE a.effective_date > DATE '{D}' AND a.frequency IS NOT NULL AND a.frequency <> 'One Time'
    AND (c.terminate_date IS NULL OR c.terminate_date > DATE '{D}')
    AND EXISTS (SELECT 1 FROM active_lease_units x WHERE x.lease_id = c.lease_id AND x.unit_id = c.unit_id))
SELECT s.*, count(*) OVER (PARTITION BY lease_id, unit_id) AS step_count FROM s
