-- uses: live_lease_recurring_charges, live_lease_recurring_charge_amounts, live_units, live_property_charge_controls
WITH cand AS (
  SELECT a.recurring_charge_id AS charge_id, a.amount, a.frequency, a.effective_date
  FROM live_lease_recurring_charge_amounts a
  JOIN live_lease_recurring_charges c ON c.id = a.recurring_charge_id
  WHERE a.effective_date <= DATE '{D}'
    AND (c.terminate_date IS NULL OR c.terminate_date >= DATE '{D}')
    AND a.frequency IS NOT NULL
    AND (a.frequency <> 'One Time' OR (DATE '{D}' - a.effective_date) BETWEEN 1 AND 30)),
latest AS (SELECT charge_id, max(effective_date) AS d FROM cand GROUP BY charge_id),
kept AS (SELECT DISTINCT cand.* FROM cand JOIN latest ON latest.charge_id = cand.charge_id AND cand.effective_date = latest.d),
ctl AS (SELECT property_id, item_id, bool_or(coalesce(base_rent, false)) AS is_rent
        FROM live_property_charge_controls GROUP BY property_id, item_id)
SELECT k.charge_id, c.lease_id, c.unit_id, u.property_id, c.order_entry_item_id AS item_id,
       k.amount, k.frequency, k.effective_date, ctl.is_rent
FROM kept k
JOIN live_lease_recurring_charges c ON c.id = k.charge_id
JOIN live_units u ON u.id = c.unit_id
JOIN ctl ON ctl.property_id = u.property_id AND ctl.item_id = c.order_entry_item_id
