-- uses: live_properties, live_units, live_property_charge_controls, live_lease_recurring_charges, live_lease_recurring_charge_amounts, live_leases, live_lease_units, active_lease_units, current_charge_amounts
WITH p AS (
  SELECT a.lease_id, a.unit_id, u.property_id FROM active_lease_units a
  JOIN live_units u ON u.id = a.unit_id JOIN live_properties q ON q.id = u.property_id),
cand AS (
  SELECT ch.id AS charge_id, ch.lease_id, ch.unit_id, ch.order_entry_item_id AS item_id, a.amount, a.frequency, a.effective_date
  FROM live_lease_recurring_charges ch JOIN live_lease_recurring_charge_amounts a ON a.recurring_charge_id = ch.id
  WHERE a.effective_date <= DATE '{D}' AND (ch.terminate_date IS NULL OR ch.terminate_date >= DATE '{D}')
    AND (a.frequency <> 'One Time' OR (DATE '{D}' - a.effective_date) BETWEEN 1 AND 30)),
last AS (SELECT DISTINCT * FROM cand QUALIFY effective_date = max(effective_date) OVER (PARTITION BY charge_id)),
total AS (SELECT charge_id, lease_id, unit_id, item_id, sum(amount) AS amount FROM last GROUP BY ALL),
broken AS (
  SELECT 'empty_rent' AS rule, charge_id FROM current_charge_amounts WHERE is_rent AND coalesce(amount, 0) <= 0
  UNION SELECT 'unknown_frequency', charge_id FROM current_charge_amounts
        WHERE frequency NOT IN ('Monthly', 'Weekly', 'Bi-weekly', 'Quarterly', 'Semi-annually', 'Annually', 'One Time')
  UNION SELECT 'no_control', charge_id FROM total JOIN live_units u ON u.id = total.unit_id
        WHERE NOT EXISTS (SELECT 1 FROM live_property_charge_controls c WHERE c.property_id = u.property_id AND c.item_id = total.item_id))
SELECT b.rule, p.lease_id, p.unit_id, t.charge_id, t.item_id, t.amount
FROM broken b JOIN total t USING (charge_id) JOIN p ON p.lease_id = t.lease_id AND p.unit_id = t.unit_id
UNION ALL
SELECT 'no_rent', p.lease_id, p.unit_id, NULL, NULL, NULL FROM p
WHERE NOT EXISTS (SELECT 1 FROM current_charge_amounts c WHERE c.is_rent AND c.lease_id = p.lease_id AND c.unit_id = p.unit_id)
