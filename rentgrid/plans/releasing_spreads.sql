-- uses: live_units, live_leases, live_lease_units, live_property_charge_controls, live_lease_recurring_charges, live_lease_recurring_charge_amounts, unit_vacancy_gaps
WITH a AS (
  SELECT ch.id AS charge_id, ch.lease_id, ch.unit_id, a.effective_date AS d,
         a.amount * CASE a.frequency WHEN 'Monthly' THEN 12 WHEN 'Weekly' THEN 52 WHEN 'Bi-weekly' THEN 26
                                     WHEN 'Quarterly' THEN 4 WHEN 'Semi-annually' THEN 2 WHEN 'Annually' THEN 1 END AS y
  FROM live_lease_recurring_charge_amounts a
  JOIN live_lease_recurring_charges ch ON ch.id = a.recurring_charge_id
  JOIN live_units u ON u.id = ch.unit_id
  WHERE EXISTS (SELECT 1 FROM live_property_charge_controls c
                WHERE c.property_id = u.property_id AND c.item_id = ch.order_entry_item_id AND c.base_rent)),
o AS (SELECT g.unit_id, g.lease_id, a.y, row_number() OVER (PARTITION BY g.unit_id, g.lease_id, a.charge_id ORDER BY a.d DESC, a.y DESC) AS rn
      FROM unit_vacancy_gaps g JOIN a ON a.unit_id = g.unit_id AND a.lease_id = g.prev_lease_id
      WHERE a.y IS NOT NULL AND (g.prev_end IS NULL OR a.d <= g.prev_end)),
n AS (SELECT g.unit_id, g.lease_id, a.y, row_number() OVER (PARTITION BY g.unit_id, g.lease_id, a.charge_id ORDER BY a.d, a.y DESC) AS rn
      FROM unit_vacancy_gaps g JOIN a ON a.unit_id = g.unit_id AND a.lease_id = g.lease_id WHERE a.y IS NOT NULL),
os AS (SELECT unit_id, lease_id, sum(y) AS old_rent FROM o WHERE rn = 1 GROUP BY ALL),
ns AS (SELECT unit_id, lease_id, sum(y) AS new_rent FROM n WHERE rn = 1 GROUP BY ALL)
SELECT g.unit_id, g.lease_id, g.prev_lease_id, g.gap_days, coalesce(l.primaryTenantId = p.primaryTenantId, false) AS renewal,
       old_rent, new_rent, CASE WHEN old_rent > 0 THEN (new_rent - old_rent) / old_rent * 100 END AS spread_pct
FROM unit_vacancy_gaps g JOIN os USING (unit_id, lease_id) JOIN ns USING (unit_id, lease_id)
JOIN live_leases l ON l.id = g.lease_id JOIN live_leases p ON p.id = g.prev_lease_id
